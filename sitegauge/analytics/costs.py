"""Order cost distributions per site."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitegauge.functions.dates import month_label
from sitegauge.functions.numbers import signed_log, to_cents
from sitegauge.operators.facts import (
    build_order_creation_facts,
    filter_has_site_and_month,
    filter_priced_orders,
)
from sitegauge.operators.lookup import Lookup
from sitegauge.operators.ordered import top_n_per_key, with_running_aggregates, total
from sitegauge.operators.quantiles import exact_median, compute_weighted_quantiles
from sitegauge.sinks.files import write_and_read_back
from sitegauge.sources.tables import read_orders
from sitegauge.storage import cached, new_scratch_path

# Scales a median absolute deviation (MAD) to the standard deviation of normally distributed values.
MAD_SCALE_FACTOR = 1.4826

# The two-sample Kolmogorov-Smirnov coefficient for a significance level of 1%.
KS_CRITICAL_COEFFICIENT = 1.63

# Histogram bins per natural-log unit of cost, and the maximum orders per bin to sort in a single task.
DRIFT_HISTOGRAM_BINS = 64
WHOLE_CELL_ROWS = 50_000


def get_top_cost_orders(orders: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the most expensive orders per site and month, with their share of the group's positive costs."""
    keys = ["site", "month"]
    facts = filter_has_site_and_month(
        build_order_creation_facts(filter_priced_orders(orders).filter("cost > 0"))
    )
    totals = facts.groupBy(*keys).agg((F.sum("cents") / 100).alias("month_cost"))
    order_by = [F.desc("cost"), F.asc_nulls_last("order_id")]
    top_orders = top_n_per_key(
        facts.select(*keys, "order_id", "cost"), keys, order_by, top_n
    )
    year_month = month_label(F.col("month")).alias("year_month")
    cost_share = F.expr("cost / month_cost AS cost_share")
    return top_orders.join(totals, keys).select(
        "site", year_month, "place", "order_id", "cost", cost_share
    )


def with_cost_class(
    orders: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Return the orders that have a site and a positive cost, with an ABC ``cost_class`` column.

    An order is in class A if strictly higher costs at its site sum to less than ``a_percent`` of the site
    total, in B if less than ``b_percent``, and in C otherwise. Two cost thresholds per site therefore
    classify every order, which avoids sorting each site's orders.
    """
    eligible_orders = filter_priced_orders(orders).filter("cost > 0")
    target_weights = {
        "A": f"total * {a_percent} / 100",
        "B": f"total * {b_percent} / 100",
    }
    quantiles = compute_weighted_quantiles(
        eligible_orders.withColumn("cents", to_cents(F.col("cost"))),
        ["site"],
        "-cost",
        target_weights,
        "cents",
    )
    thresholds = quantiles.groupBy("site").agg(
        F.expr("-min(value) AS least_a"), F.expr("-max(value) AS least_b")
    )
    cost_class_expr = "CASE WHEN cost >= least_a THEN 'A' WHEN cost >= least_b THEN 'B' ELSE 'C' END AS cost_class"
    return (
        Lookup(thresholds, ["site"])
        .join(eligible_orders)
        .selectExpr(*orders.columns, cost_class_expr)
    )


def summarize_cost_classes(classified_orders: DataFrame) -> DataFrame:
    """Compute order count, total cost, minimum cost and share of site cost per site and class."""
    class_totals = classified_orders.groupBy("site", "cost_class").agg(
        F.count("*").alias("order_count"),
        F.sum(to_cents(F.col("cost"))).alias("cents"),
        F.min("cost").alias("min_cost"),
    )
    share_expr = "cents / sum(cents) OVER (PARTITION BY site) AS cost_share"
    return class_totals.selectExpr(
        "site",
        "cost_class",
        "order_count",
        "cents / 100 AS cost_total",
        "min_cost",
        share_expr,
    )


def detect_cost_outliers(orders: DataFrame, score_threshold: float = 5) -> DataFrame:
    """Return orders whose cost is more than ``score_threshold`` scaled MADs from their site's exact median."""
    priced_orders = filter_priced_orders(orders).select("order_id", "site", "cost")
    with cached(priced_orders.drop("order_id")) as costs:
        median_lookup = Lookup(
            exact_median(costs, ["site"], "cost", "site_median").drop("value_count"),
            ["site"],
        )
        site_mads = exact_median(
            median_lookup.join(costs),
            ["site", "site_median"],
            "abs(cost - site_median)",
            "site_mad",
        )
        mad_lookup = Lookup(site_mads.filter("site_mad > 0"), ["site"])
    score_expr = f"(cost - site_median) / ({MAD_SCALE_FACTOR}D * site_mad) AS score"
    scored = mad_lookup.join(priced_orders).selectExpr(
        "order_id", "site", "cost", "site_median", "site_mad", score_expr
    )
    return scored.filter(F.abs("score") > score_threshold)


def compute_cost_drift(orders: DataFrame) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between each site's costs in consecutive years.

    Histograms give the CDF distance at each bin edge and an upper bound within each bin. Individual costs
    are compared only in bins whose upper bound is at least the maximum distance at any edge.
    """
    comparison_keys = ["site", "order_year"]
    bin_keys = [*comparison_keys, "cell"]
    # Each order is in two comparisons: in the current sample for its own year and in the baseline for the next.
    comparisons_expr = "stack(2, year(month), 1, 0, year(month) + 1, 0, 1) AS (order_year, this_year, last_year)"
    costs = (
        filter_has_site_and_month(
            build_order_creation_facts(filter_priced_orders(orders))
        )
        .withColumn("cell", F.floor(signed_log(F.col("cost")) * DRIFT_HISTOGRAM_BINS))
        .selectExpr("site", "cell", "cost", comparisons_expr)
    )
    count_aggs = [
        F.sum("this_year").alias("this_year"),
        F.sum("last_year").alias("last_year"),
    ]

    comparison_window = Window.partitionBy(*comparison_keys)
    preceding_bins_window = comparison_window.orderBy("cell").rowsBetween(
        Window.unboundedPreceding, -1
    )
    histogram = (
        costs.groupBy(*bin_keys)
        .agg(*count_aggs)
        .withColumns(
            {
                "n": F.sum("this_year").over(comparison_window),
                "m": F.sum("last_year").over(comparison_window),
                "this_below": F.zeroifnull(
                    F.sum("this_year").over(preceding_bins_window)
                ),
                "last_below": F.zeroifnull(
                    F.sum("last_year").over(preceding_bins_window)
                ),
            }
        )
    )

    def cdf_distance(current_count_expr: str, previous_count_expr: str) -> Column:
        """Return the distance between the two empirical CDFs at the given cumulative counts within a bin."""
        return F.expr(
            f"abs((this_below + {current_count_expr}) / n - (last_below + {previous_count_expr}) / m)"
        )

    candidate_bins = (
        histogram.filter("n > 0 AND m > 0")
        .withColumn(
            "at_edges",
            F.max(cdf_distance("this_year", "last_year")).over(comparison_window),
        )
        .filter(
            F.greatest(cdf_distance("this_year", "0"), cdf_distance("0", "last_year"))
            >= F.col("at_edges")
        )
        .selectExpr(
            *bin_keys,
            "n",
            "m",
            "this_below",
            "last_below",
            "this_year + last_year AS size",
        )
    )
    candidate_bins = Lookup(
        candidate_bins, bin_keys, largest=F.expr("coalesce(max(size), 0)")
    )
    cost_counts = (
        candidate_bins.join(costs)
        .groupBy(*candidate_bins.rows.columns, "cost")
        .agg(*count_aggs)
    )
    preceding_aggs = {
        "this_cheaper": total("this_year"),
        "last_cheaper": total("last_year"),
    }
    return (
        with_running_aggregates(
            cost_counts,
            bin_keys,
            ["cost"],
            before=preceding_aggs,
            split=candidate_bins.measured["largest"] > WHOLE_CELL_ROWS,
        )
        .groupBy(*comparison_keys, "n", "m")
        .agg(
            F.max(
                cdf_distance("this_cheaper + this_year", "last_cheaper + last_year")
            ).alias("distance")
        )
        .selectExpr(
            *comparison_keys,
            "n AS order_count",
            "m AS previous_count",
            "distance",
            f"distance > {KS_CRITICAL_COEFFICIENT}D * sqrt((n + m) / (double(n) * m)) AS drifted",
        )
    )


def top_cost_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drill down from each site's monthly cost total to its five most expensive orders."""
    return get_top_cost_orders(read_orders(spark, data_dir))


def cost_classes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the orders with their ABC class and return a summary per site and class."""
    classified_orders = with_cost_class(read_orders(spark, data_dir))
    return summarize_cost_classes(
        write_and_read_back(classified_orders, new_scratch_path(spark, "cost-classes"))
    )


def cost_outliers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag orders whose cost is an outlier for their site, such as data entry errors."""
    return detect_cost_outliers(read_orders(spark, data_dir))


def cost_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect year-over-year drift in each site's order cost distribution."""
    return compute_cost_drift(read_orders(spark, data_dir))
