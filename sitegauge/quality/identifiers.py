"""Detect duplicate order ids and gaps in the order and lot id sequences."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitegauge.functions.numbers import split_cents, from_cents, to_cents
from sitegauge.operators.ordered import with_running_aggregates, min_aggregate
from sitegauge.quality.checks import find_duplicate_order_ids
from sitegauge.sources.tables import read_orders, read_orders_and_lots


def summarize_duplicate_orders(orders: DataFrame) -> DataFrame:
    """Return the row count, distinct version count, conflicting columns and excess cost per duplicated order id.

    Only ids are shuffled to find duplicates; full rows are compared only for the duplicated ids.
    """
    value_cols = [name for name in orders.columns if name != "order_id"]
    versions = (
        find_duplicate_order_ids(orders)
        .join(orders, "left_semi")
        .groupBy(*orders.columns)
        .count()
    )
    # Wrapping in a struct makes min and max include nulls, so they differ if and only if the values do.
    diff_exprs = [
        F.expr(f"if(min(struct({name})) = max(struct({name})), NULL, '{name}')")
        for name in value_cols
    ]
    max_parts = split_cents(F.max("cents"))
    excess = sum(
        F.sum(part * F.col("count")) - max_parts[name]
        for name, part in split_cents(F.col("cents")).items()
    )
    return (
        versions.withColumn("cents", to_cents(F.col("cost")))
        .groupBy("order_id")
        .agg(
            F.sum("count").alias("row_count"),
            F.count("*").alias("version_count"),
            F.concat_ws(",", *diff_exprs).alias("differing"),
            from_cents(excess).alias("excess_cost"),
        )
    )


def find_id_gaps(ids: DataFrame) -> DataFrame:
    """Return the missing ranges between the minimum and maximum ``id`` of each ``table_name``.

    Ids are packed into 64-bit bitmaps before the shuffle and compared as runs of consecutive values, so
    duplicates and large gaps add no extra work.
    """
    bitmaps = (
        ids.filter("id IS NOT NULL")
        .groupBy("table_name", F.expr("id & ~63 AS base"))
        .agg(F.expr("bit_or(shiftleft(1L, int(id & 63))) AS bits"))
    )

    def build_boundary_expr(shift_fn: str) -> str:
        return f"filter(sequence(0, 63), place -> getbit(bits & ~{shift_fn}(bits, 1), place) = 1)"

    runs = (
        bitmaps.selectExpr(
            "*",
            f"{build_boundary_expr('shiftleft')} AS first",
            f"{build_boundary_expr('shiftrightunsigned')} AS last",
        )
        .selectExpr("table_name", "base", "inline(arrays_zip(first, last))")
        .selectExpr("table_name", "base + first AS first_id", "base + last AS last_id")
    )
    keys, order_by = ["table_name"], ["first_id"]
    runs = with_running_aggregates(
        runs, keys, order_by, after={"next_id": min_aggregate("first_id")}
    )
    return runs.filter("next_id - 1 > last_id").selectExpr(
        "table_name",
        "last_id + 1 AS gap_start",
        "next_id - 1 AS gap_end",
        "try_subtract(next_id - 1, last_id) AS missing_count",
    )


def duplicate_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicated order ids and the cost they add to the KPIs, distinguishing exact duplicates from conflicts."""
    return summarize_duplicate_orders(read_orders(spark, data_dir))


def id_gaps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the order and lot id sequences to check that the extract is complete."""
    orders, lots = read_orders_and_lots(spark, data_dir)
    order_ids = orders.selectExpr("'work_orders' AS table_name", "order_id AS id")
    return find_id_gaps(
        order_ids.union(lots.selectExpr("'production_lots'", "prod_id"))
    )
