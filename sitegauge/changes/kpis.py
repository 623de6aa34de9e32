"""Monthly backfills and restatement reports for published order KPIs."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitegauge.operators.changes import apply_changes, apply_changes_with_history
from sitegauge.operators.measures import build_order_terms, sum_terms, with_month_label
from sitegauge.plans.mart import MART_KEY, order_kpis
from sitegauge.session import run_concurrently
from sitegauge.sinks.files import write_and_read_back, swap_in_parquet
from sitegauge.sources.tables import read_tables
from sitegauge.storage import checkpoint, new_scratch_path


def publish_order_kpis(orders: DataFrame, path: str) -> DataFrame:
    """Write the order KPIs partitioned by month, so that individual months can be backfilled."""
    return write_and_read_back(
        order_kpis(orders).withColumn("rebuilt", F.lit(False)),
        path,
        partition_by=["year_month"],
    )


def backfill_months(orders: DataFrame, months: Sequence[str], path: str) -> DataFrame:
    """Rebuild the given ``yyyy-MM`` partitions of the table at ``path`` from ``orders`` and return the full table."""
    # Date strings sort chronologically, so this range filter is pushed down to the scan and skips other months.
    candidates = orders.filter(
        F.col("created_at").cast("string").between(min(months), f"{max(months)}-99")
    )
    kpis = checkpoint(order_kpis(candidates).withColumn("rebuilt", F.lit(True)))

    # Dynamic partition overwrite would leave stale rows in a month that no longer has any orders.
    def overwrite_partition(month: str) -> None:
        swap_in_parquet(
            kpis.filter(F.col("year_month") == month).drop("year_month"),
            f"{path}/year_month={month}",
        )

    spark = orders.sparkSession
    run_concurrently(
        spark, *[partial(overwrite_partition, month) for month in set(months)]
    )
    return spark.read.schema(kpis.schema).parquet(path).select(*kpis.columns)


def find_kpi_restatements(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the old and new order metrics for each site-month that ``changes`` add, remove or modify."""
    side_flags = {"old": "is_original", "new": "is_current"}
    metric_terms = {
        "orders": "orders_count",
        "completed": "completed_count",
        "cost": "cost_cents",
    }
    order_versions = apply_changes_with_history(orders, changes, "order_id").filter(
        "site IS NOT NULL"
    )
    sums = sum_terms(
        build_order_terms(order_versions, keep=list(side_flags.values())),
        "site",
        "month",
        *side_flags.values(),
    )
    aggregates = {
        f"{side}_{metric}": F.expr(f"sum(if({flag}, {term}, NULL))")
        for metric, term in metric_terms.items()
        for side, flag in side_flags.items()
    }
    change_kind = """CASE WHEN old_orders IS NULL THEN 'added'
                          WHEN new_orders IS NULL THEN 'removed'
                          WHEN old_orders <> new_orders OR old_completed <> new_completed
                               OR abs(old_cost - new_cost) > 0.005 THEN 'changed' END"""
    return (
        with_month_label(sums)
        .groupBy(*MART_KEY)
        .agg(*[aggregate.alias(name) for name, aggregate in aggregates.items()])
        .withColumns({name: F.col(name) / 100 for name in ("old_cost", "new_cost")})
        .selectExpr(*MART_KEY, f"{change_kind} AS change_kind", *aggregates)
        .filter("change_kind IS NOT NULL")
    )


def month_backfill_job(
    spark: SparkSession,
    data_dir: str,
    months: Sequence[str] = ("2025-10", "2025-11", "2025-12"),
) -> DataFrame:
    """Publish the order KPIs, then backfill only the given months from corrected orders."""
    orders, changes = read_tables(spark, data_dir, "work_orders", "order_changes")
    path = new_scratch_path(spark, "order-kpis")
    _, corrected_orders = run_concurrently(
        spark,
        partial(publish_order_kpis, orders, path),
        partial(apply_changes, orders, changes, "order_id"),
    )
    return backfill_months(corrected_orders, months, path)


def kpi_restatements_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which published monthly order metrics were changed by late, corrected or deleted orders."""
    return find_kpi_restatements(
        *read_tables(spark, data_dir, "work_orders", "order_changes")
    )
