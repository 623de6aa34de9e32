"""Metrics for late and out-of-order records in the change feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitegauge.functions.dates import elapsed_micros
from sitegauge.operators.changes import CHANGE_ORDER
from sitegauge.operators.ordered import with_running_aggregates, min_aggregate
from sitegauge.operators.skew import has_skewed_key
from sitegauge.sources.tables import read_tables


def compute_feed_lateness(
    order_changes: DataFrame, lot_changes: DataFrame
) -> DataFrame:
    """Summarize redeliveries, delays and out-of-order arrivals within an id, per feed and change date."""
    keys = ["feed", "id"]
    timing_columns = [*CHANGE_ORDER, "received_at"]
    deliveries = order_changes.selectExpr(
        "'order_changes' AS feed", "order_id AS id", *timing_columns
    ).union(lot_changes.selectExpr("'lot_changes'", "prod_id", *timing_columns))
    is_skewed = has_skewed_key(deliveries, keys)
    # If no id is skewed, the duplicate count and the window reuse a single shuffle by id.
    changes = (
        (deliveries if is_skewed else deliveries.repartition(*keys))
        .groupBy(*keys, *timing_columns)
        .count()
    )
    return (
        with_running_aggregates(
            changes,
            keys,
            CHANGE_ORDER,
            after={"successor_arrival": min_aggregate("received_at")},
            split=is_skewed,
        )
        .withColumn(
            "delay_seconds",
            elapsed_micros(F.col("changed_at"), F.col("received_at")) / 1e6,
        )
        .groupBy("feed", F.expr("date(changed_at) AS change_date"))
        .agg(
            F.expr("count(*) AS change_count"),
            F.expr("sum(count - 1) AS redelivered_count"),
            F.expr("count_if(delay_seconds > 3600) AS late_hour_count"),
            F.expr("count_if(delay_seconds > 86400) AS late_day_count"),
            F.expr("floor(max(delay_seconds)) AS max_delay_seconds"),
            F.expr(
                "count_if(id IS NOT NULL AND successor_arrival < received_at) AS overtaken_count"
            ),
        )
    )


def feed_lateness_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure late and out-of-order changes to help decide when a period can be closed."""
    return compute_feed_lateness(
        *read_tables(spark, data_dir, "order_changes", "lot_changes")
    )
