"""Progress and defect metrics for production lots."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitegauge.functions.dates import elapsed_days, month_label, time_literal
from sitegauge.operators.facts import (
    filter_has_site_and_month,
    build_lot_facts,
    build_order_facts,
)
from sitegauge.sources.tables import EXTRACTED_AT, read_lots, read_orders_and_lots

PROGRESS_BAND_EXPR = """CASE WHEN percent_complete IS NULL THEN 'unknown'
                        WHEN percent_complete NOT BETWEEN 0 AND 100 THEN 'invalid'
                        WHEN percent_complete = 0 THEN 'not_started'
                        WHEN percent_complete < 50 THEN 'early'
                        WHEN percent_complete < 100 THEN 'advanced'
                        ELSE 'finished' END"""


def build_defect_control_chart(lots: DataFrame) -> DataFrame:
    """Build each site's u-chart of monthly defects per lot, with a three-sigma Poisson upper control limit."""
    monthly = (
        filter_has_site_and_month(build_lot_facts(lots.filter("defects >= 0")))
        .groupBy("site", "month")
        .agg(F.count("*").alias("lot_count"), F.sum("defects").alias("defects_total"))
    )
    site_window = Window.partitionBy("site")
    return (
        monthly.select(
            "site",
            month_label(F.col("month")).alias("year_month"),
            "lot_count",
            "defects_total",
            F.expr("defects_total / lot_count AS defects_per_lot"),
            (
                F.sum("defects_total").over(site_window)
                / F.sum("lot_count").over(site_window)
            ).alias("site_rate"),
        )
        .selectExpr("*", "site_rate + 3 * sqrt(site_rate / lot_count) AS upper_limit")
        .selectExpr("*", "defects_per_lot - upper_limit > 1e-6 AS out_of_control")
    )


def summarize_lot_progress_bands(
    lots: DataFrame, as_of: datetime = EXTRACTED_AT
) -> DataFrame:
    """Aggregate lots by site and progress band, with total defects and mean age at ``as_of``."""
    band_stats = (
        build_lot_facts(lots.filter("site IS NOT NULL"))
        .groupBy("site", F.expr(PROGRESS_BAND_EXPR).alias("band"))
        .agg(
            F.count("*").alias("lot_count"),
            F.zeroifnull(F.sum("defects")).alias("defects_total"),
            F.avg(elapsed_days(F.col("start_ts"), time_literal(as_of))).alias(
                "avg_age_days"
            ),
        )
    )
    share_expr = "lot_count / sum(lot_count) OVER (PARTITION BY site) AS lot_share"
    return band_stats.selectExpr(
        "site", "band", "lot_count", share_expr, "defects_total", "avg_age_days"
    )


def correlate_defects_with_lead_time(
    orders: DataFrame, lots: DataFrame, max_lag: int = 3, min_pairs: int = 6
) -> DataFrame:
    """Correlate monthly defects per lot with mean lead time 0 to ``max_lag`` months later, per site and lag."""
    lead_times = (
        build_order_facts(orders)
        .filter("completed_ts >= created_ts")
        .select("site", "month", "lead_days")
    )
    defects = build_lot_facts(lots.filter("defects >= 0")).select(
        "site", "month", "defects"
    )
    monthly = (
        filter_has_site_and_month(
            lead_times.unionByName(defects, allowMissingColumns=True)
        )
        .groupBy("site", "month")
        .agg(F.avg("defects").alias("defects"), F.avg("lead_days").alias("lead_days"))
    )
    monthly_window = Window.partitionBy("site").orderBy(
        F.expr("year(month) * 12 + month(month)")
    )
    lead_times_by_lag = [
        F.max("lead_days").over(monthly_window.rangeBetween(lag, lag))
        for lag in range(max_lag + 1)
    ]
    # Spark's corr raises an error instead of returning null when either column has zero variance.
    pearson_expr = """if(min(defects) < max(defects) AND min(lead) < max(lead),
                    try_divide(covar_pop(defects, lead), stddev_pop(defects) * stddev_pop(lead)), NULL)"""
    return (
        monthly.withColumn("later_leads", F.array(*lead_times_by_lag))
        .selectExpr("site", "defects", "posexplode(later_leads) AS (lag_months, lead)")
        .filter("defects IS NOT NULL AND lead IS NOT NULL")
        .groupBy("site", "lag_months")
        .agg(
            F.count("*").alias("pair_count"), F.expr(pearson_expr).alias("correlation")
        )
        .filter(F.col("pair_count") >= min_pairs)
    )


def defect_control_chart_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly defects per lot with each site's control limit to flag out-of-control months."""
    return build_defect_control_chart(read_lots(spark, data_dir))


def lot_progress_bands_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report work in progress as lot counts per site and progress band."""
    return summarize_lot_progress_bands(read_lots(spark, data_dir))


def defects_lead_correlation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether high monthly defect rates coincide with or precede long lead times at each site."""
    return correlate_defects_with_lead_time(*read_orders_and_lots(spark, data_dir))
