"""Order lead time distributions. Lead times are whole days, so their histograms are small and exact."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitegauge.functions.dates import elapsed_days, month_label, time_literal
from sitegauge.operators.facts import (
    filter_has_site_and_month,
    build_order_facts,
    build_order_lifetimes,
)
from sitegauge.sources.tables import EXTRACTED_AT, read_orders


def compute_completion_cohorts(
    orders: DataFrame,
    horizons: Sequence[int] = (30, 60, 90, 120),
    as_of: datetime = EXTRACTED_AT,
) -> DataFrame:
    """Compute the on-time completion rate per site, month and horizon, for orders whose deadline has passed."""
    durations = (
        build_order_lifetimes(orders)
        .withColumn("age", time_literal(as_of) - F.col("created_ts"))
        .selectExpr("site", "month", "age", "completed_ts - created_ts AS lead")
    )
    outcome_exprs = [
        f"struct({days} AS horizon_days, count_if(age >= INTERVAL {days} DAYS) AS eligible_count, "
        f"count_if(age >= INTERVAL {days} DAYS AND lead <= INTERVAL {days} DAYS) AS completed_count)"
        for days in horizons
    ]
    return (
        durations.groupBy("site", "month")
        .agg(F.array(*map(F.expr, outcome_exprs)).alias("outcomes"))
        .select(
            "site",
            month_label(F.col("month")).alias("year_month"),
            F.inline("outcomes"),
        )
        .filter("eligible_count > 0")
        .selectExpr("*", "completed_count / eligible_count AS completed_share")
    )


def compute_lead_time_percentiles(orders: DataFrame) -> DataFrame:
    """Compute exact interpolated lead time percentiles by month, per site and company-wide (null site)."""
    completed_orders = filter_has_site_and_month(build_order_facts(orders)).filter(
        "completed_ts IS NOT NULL"
    )
    histogram = completed_orders.groupBy("site", "month", "lead_days").count()
    return (
        histogram.withColumn("site", F.expr("explode(array(site, NULL))"))
        .groupBy("site", month_label(F.col("month")).alias("year_month"))
        .agg(
            F.sum("count").alias("order_count"),
            F.min("lead_days").alias("min_days"),
            F.percentile("lead_days", [0.5, 0.9, 0.99], F.col("count")).alias("days"),
            F.max("lead_days").alias("max_days"),
        )
        .selectExpr(
            "site",
            "year_month",
            "order_count",
            "min_days",
            "days[0] AS p50_days",
            "days[1] AS p90_days",
            "days[2] AS p99_days",
            "max_days",
        )
    )


def estimate_lead_time_survival(
    orders: DataFrame, as_of: datetime = EXTRACTED_AT
) -> DataFrame:
    """Estimate each site's Kaplan-Meier survival curve: the share of orders still open by days since creation."""
    as_of_ts = time_literal(as_of)
    duration = elapsed_days(F.col("created_ts"), F.least("completed_ts", as_of_ts))
    histogram = (
        build_order_lifetimes(orders)
        .filter(F.col("created_ts") < as_of_ts)
        .groupBy("site", duration.alias("duration_days"))
        .agg(
            F.count("*").alias("orders"),
            F.count_if(F.col("completed_ts") < as_of_ts).alias("completed_count"),
        )
    )
    site_window = Window.partitionBy("site")
    at_risk = F.sum("orders").over(site_window.orderBy(F.desc("duration_days")))
    open_share = F.product(F.expr("1 - completed_count / at_risk")).over(
        site_window.orderBy("duration_days")
    )
    return (
        histogram.select(
            "site", "duration_days", at_risk.alias("at_risk"), "completed_count"
        )
        .filter("completed_count > 0")
        .withColumn("open_share", open_share)
    )


def completion_cohorts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of each month's orders completed within 30, 60, 90 and 120 days."""
    return compute_completion_cohorts(read_orders(spark, data_dir))


def lead_time_percentiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact median and tail lead times by month, per site and company-wide."""
    return compute_lead_time_percentiles(read_orders(spark, data_dir))


def lead_time_survival_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lead time survival curves, including the open (right-censored) orders that a mean excludes."""
    return estimate_lead_time_survival(read_orders(spark, data_dir))
