"""Multivariate anomaly detection on monthly site KPIs, with attribution to measures and source rows."""

from datetime import datetime
from statistics import NormalDist

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitegauge.operators.facts import (
    filter_has_site_and_month,
    build_lot_facts,
    build_order_facts,
)
from sitegauge.operators.lookup import Lookup
from sitegauge.operators.measures import with_month_label
from sitegauge.operators.ordered import top_n_per_key
from sitegauge.operators.quantiles import compute_weighted_quantiles
from sitegauge.sources.tables import EXTRACTED_AT, read_orders_and_lots
from sitegauge.storage import checkpoint

# Measure names and their per-row SQL expressions. All are monthly means except volume, which is a count.
VOLUME_MEASURE = "orders_count"
ORDER_MEASURES = {
    VOLUME_MEASURE: "if(order_id IS NULL, NULL, 1)",
    "avg_cost": "cents / 100",
    "avg_lead_days": "lead_days",
    "completion_rate": "completed_ts IS NOT NULL",
}
LOT_MEASURES = {
    "defects_per_lot": "defects",
    "avg_percent_complete": "percent_complete",
}

# Weight of the company-wide prior in a site's baseline, as a pseudo-count of rows.
COMPANY_PRIOR_WEIGHT = 2

# Lower bound on the residual scale, for measures with near-zero variance.
MIN_SCALE = 0.05

# Completion rate and lead time are final only once this multiple of the site's median lead time has passed
# since month end.
LAGGING_MEASURES = ("avg_lead_days", "completion_rate")
MATURITY_LEAD_TIME_FACTOR = 2.5

_CELL_KEYS = ["site", "month", "measure"]


def _build_observations(orders: DataFrame, lots: DataFrame) -> DataFrame:
    """Unpivot orders and lots to one row per record and measure, with ``row_id`` and ``row_value``."""

    def unpivot_measures(
        facts: DataFrame, id_col: str, measures: dict[str, str]
    ) -> DataFrame:
        stack_args = ", ".join(
            f"'{name}', double({expr})" for name, expr in measures.items()
        )
        stack_expr = f"stack({len(measures)}, {stack_args}) AS (measure, row_value)"
        return filter_has_site_and_month(facts).selectExpr(
            "site", "month", f"{id_col} AS row_id", stack_expr
        )

    order_rows = unpivot_measures(build_order_facts(orders), "order_id", ORDER_MEASURES)
    return order_rows.union(
        unpivot_measures(build_lot_facts(lots), "prod_id", LOT_MEASURES)
    ).filter("row_value IS NOT NULL")


def _aggregate_monthly_measures(observations: DataFrame) -> DataFrame:
    """Aggregate the row count (``rows``) and ``actual`` value per site, month and measure.

    Volume is zero-filled for months without orders, from the site's first month to one month after its last, so a
    site that becomes inactive is detected once. No month is added beyond the latest month company-wide.
    """
    actual = F.expr(
        f"if(measure = '{VOLUME_MEASURE}', count(*), avg(row_value)) AS actual"
    )
    monthly = checkpoint(
        observations.groupBy(*_CELL_KEYS).agg(F.count("*").alias("rows"), actual)
    )
    site_ranges = monthly.groupBy("site").agg(
        F.min("month").alias("first"), F.max("month").alias("last")
    )
    month_spine = site_ranges.withColumn(
        "end", monthly.agg(F.max("month")).scalar()
    ).selectExpr(
        "site",
        "explode(sequence(first, least(add_months(last, 1), end), INTERVAL 1 MONTH)) AS month",
    )
    zero_volumes = month_spine.selectExpr(
        "*", f"'{VOLUME_MEASURE}' AS measure", "0L AS rows", "0D AS actual"
    )
    return monthly.unionByName(zero_volumes.join(monthly, _CELL_KEYS, "left_anti"))


def _with_site_levels(cells: DataFrame, as_of: datetime) -> DataFrame:
    """Add the asinh-scaled ``level``, the baseline ``site_level``, the ``weight`` and any ``unscored`` reason.

    A site's monthly median is shrunk towards the company median, more strongly when its other months have few
    rows. The weight is an effective sample size that accounts for sampling noise in both the cell and the baseline.
    """
    site_window = "OVER (PARTITION BY site, measure)"
    median_lead_days = "max(if(measure = 'avg_lead_days', sinh(own_level), 0)) OVER (PARTITION BY site)"
    age_days = f"datediff(DATE '{as_of.date()}', last_day(month))"
    unscored = f"""CASE WHEN measure IN {LAGGING_MEASURES} AND {age_days} < {MATURITY_LEAD_TIME_FACTOR} * {median_lead_days}
                        THEN 'not_settled'
                        WHEN measure = '{VOLUME_MEASURE}' AND other_rows = 0 THEN 'no_other_orders' END"""
    cells = cells.withColumn("level", F.asinh("actual"))
    company_medians = compute_weighted_quantiles(
        cells, ["measure"], "level", {"middle": "total / 2"}
    )
    shrunk_level = f"(other_rows * own_level + {COMPANY_PRIOR_WEIGHT} * company_level) / (other_rows + {COMPANY_PRIOR_WEIGHT})"
    weight = f"rows * (other_rows + {COMPANY_PRIOR_WEIGHT}) / (rows + other_rows + {COMPANY_PRIOR_WEIGHT})"
    # Safe to broadcast: one company median per measure.
    return (
        cells.join(
            F.broadcast(
                company_medians.selectExpr("measure", "value AS company_level")
            ),
            "measure",
        )
        .selectExpr(
            "*",
            f"coalesce(median(if(rows > 0, level, NULL)) {site_window}, 0) AS own_level",
            f"sum(rows) {site_window} - rows AS other_rows",
        )
        .selectExpr(
            *_CELL_KEYS,
            "actual",
            "level",
            f"if(measure = '{VOLUME_MEASURE}', own_level, {shrunk_level}) AS site_level",
            f"if(measure = '{VOLUME_MEASURE}', sinh(own_level), {weight}) AS weight",
            f"{unscored} AS unscored",
        )
    )


def compute_measure_deviations(observations: DataFrame, as_of: datetime) -> DataFrame:
    """Compute ``actual``, ``expected`` and a robust z-score (``deviation``) per site, month and measure.

    Cells that cannot be scored have the reason in ``unscored``. On the asinh scale, the expected value is the site
    baseline plus a seasonal effect: the weighted median shift across all sites in that month. Residuals of means
    are multiplied by the square root of their weight, and volumes use the Anscombe transform, so that small sites
    are not flagged for sampling noise alone.
    """
    cells = checkpoint(
        _with_site_levels(_aggregate_monthly_measures(observations), as_of)
    )
    scored = cells.filter("unscored IS NULL")
    season_keys = ["month", "measure"]
    shifts = compute_weighted_quantiles(
        scored,
        season_keys,
        "level - site_level",
        {"middle": "total / 2"},
        "ceil(sqrt(weight))",
    )
    # Require several sites per month; a single site would be compared with itself.
    shifts = shifts.selectExpr(*season_keys, "value AS shift").join(
        scored.groupBy(*season_keys).count(), season_keys
    )
    residual = f"""if(measure = '{VOLUME_MEASURE}', 2 * (sqrt(actual + 0.375) - sqrt(expected + 0.375)),
                      (level - asinh(expected)) * sqrt(weight))"""
    residuals = checkpoint(
        scored.join(shifts.filter("count >= 3"), season_keys, "left")
        .withColumn("expected", F.expr("sinh(site_level + coalesce(shift, 0))"))
        .withColumn(
            "expected",
            F.expr(
                f"if(measure = '{VOLUME_MEASURE}', greatest(expected, 0), expected)"
            ),
        )
        .withColumn("residual", F.expr(residual))
    )
    # The fitted medians bias small residuals towards 0, so estimate the scale from the 90th percentile.
    scales = compute_weighted_quantiles(
        residuals,
        ["measure"],
        "abs(residual)",
        {"usual": "total * 0.9"},
        "ceil(sqrt(weight))",
    )
    scales = scales.selectExpr(
        "measure",
        f"greatest(value / {NormalDist().inv_cdf(0.95)}D, {MIN_SCALE}D) AS scale",
    )
    # Safe to broadcast: one scale per measure.
    deviations = residuals.join(F.broadcast(scales), "measure").selectExpr(
        *_CELL_KEYS, "actual", "expected", "residual / scale AS deviation"
    )
    unscored = cells.filter("unscored IS NOT NULL").select(
        *_CELL_KEYS, "actual", "unscored"
    )
    return deviations.unionByName(unscored, allowMissingColumns=True)


def _with_month_scores(deviations: DataFrame) -> DataFrame:
    """Add each site-month's count of scored ``measures``, sum of squared deviations and ``anomaly_score``."""
    month_window = "OVER (PARTITION BY site, month)"
    # The Wilson-Hilferty transformation of a chi-square variable.
    score = (
        "(cbrt(squares / measures) - 1 + 2 / (9 * measures)) / sqrt(2 / (9 * measures))"
    )
    return deviations.selectExpr(
        "*",
        f"sum(deviation * deviation) {month_window} AS squares",
        f"count(deviation) {month_window} AS measures",
    ).selectExpr("*", f"if(measures > 0, {score}, NULL) AS anomaly_score")


def compute_anomaly_scores(
    orders: DataFrame, lots: DataFrame, as_of: datetime = EXTRACTED_AT
) -> DataFrame:
    """Return each site-month's ``anomaly_score``, scored measure count, and unscored measures with their reasons."""
    scores = _with_month_scores(
        compute_measure_deviations(_build_observations(orders, lots), as_of)
    )
    return (
        with_month_label(scores)
        .groupBy("site", "year_month")
        .agg(
            F.max("anomaly_score").alias("anomaly_score"),
            F.max("measures").alias("scored_measures"),
            F.expr(
                "array_join(sort_array(collect_list(measure || ': ' || unscored)), ', ') AS unscored"
            ),
        )
    )


def explain_anomalies(
    orders: DataFrame,
    lots: DataFrame,
    min_score: float = 4,
    max_examples: int = 3,
    as_of: datetime = EXTRACTED_AT,
) -> DataFrame:
    """Return anomalous site-months, with one row per contributing measure and example order or lot.

    ``anomaly_score`` converts a month's sum of squared deviations to a z-score, so months with different
    numbers of measures are comparable. ``contribution`` is a measure's share of that sum. A measure is
    reported if its share is at least average or it would be anomalous on its own. The examples are the
    most extreme rows in the direction of the deviation; volume has no examples.

    These rows have ``finding`` set to ``unusual``. An unscored measure gets a row with the reason instead:
    ``not_settled`` while its orders are still being completed, or ``no_other_orders`` if there is no baseline.
    """
    observations = _build_observations(orders, lots)
    scores = checkpoint(
        _with_month_scores(compute_measure_deviations(observations, as_of))
    )
    contributors = Lookup(
        scores.filter(f"anomaly_score >= {min_score}")
        .filter(
            f"deviation * deviation * measures >= squares OR abs(deviation) >= {min_score}"
        )
        .withColumn(
            "contribution", F.expr("try_divide(deviation * deviation, squares)")
        ),
        _CELL_KEYS,
    )
    signed_value = F.expr("row_value * sign(deviation)")
    candidates = contributors.join(
        observations.filter(f"measure <> '{VOLUME_MEASURE}'")
    ).withColumn("pull", signed_value)
    explanations = (
        top_n_per_key(
            candidates,
            _CELL_KEYS,
            [F.desc("pull"), F.asc_nulls_last("row_id")],
            max_examples,
        )
        .unionByName(
            contributors.rows.filter(f"measure = '{VOLUME_MEASURE}'"),
            allowMissingColumns=True,
        )
        .unionByName(scores.filter("unscored IS NOT NULL"), allowMissingColumns=True)
    )
    return with_month_label(explanations).select(
        "site",
        "year_month",
        F.expr("coalesce(unscored, 'unusual') AS finding"),
        "anomaly_score",
        "measure",
        "actual",
        "expected",
        "deviation",
        "contribution",
        F.col("place").alias("example_no"),
        "row_id",
        "row_value",
    )


def anomaly_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute anomaly scores for all site-months, including those without orders, and list unscored measures."""
    return compute_anomaly_scores(*read_orders_and_lots(spark, data_dir))


def anomaly_explanation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find site-months whose KPIs are jointly anomalous, and report the contributing measures and rows."""
    return explain_anomalies(*read_orders_and_lots(spark, data_dir))
