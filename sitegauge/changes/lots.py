"""Point-in-time snapshots of production lots."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitegauge.operators.changes import CHANGE_ORDER, NOT_DELETED
from sitegauge.operators.lookup import SelectiveLookup
from sitegauge.operators.ordered import last_row_per_key
from sitegauge.sources.tables import read_tables
from sitegauge.storage import checkpoint

MONTH_CLOSE_DATES = (
    date(2026, 1, 1),
    date(2026, 2, 1),
    date(2026, 3, 1),
    date(2026, 4, 1),
)


def compute_lot_progress_as_of(
    lots: DataFrame, changes: DataFrame, close_dates: Sequence[date] = MONTH_CLOSE_DATES
) -> DataFrame:
    """Compute each site's production metrics as of the start of each day in ``close_dates``.

    Each lot version is valid for a range of close dates, so one pass over the lots covers all of them.
    """
    date_literals = [f"DATE '{day}'" for day in sorted(set(close_dates))]
    first_close_sql = " + ".join(
        f"int(date(changed_at) >= {day})" for day in date_literals
    )
    lot_columns = ["prod_id", "site", "percent_complete", "defects"]
    indexed_changes = changes.filter(
        f"prod_id IS NOT NULL AND date(changed_at) < {date_literals[-1]}"
    ).selectExpr(*lot_columns, "op", *CHANGE_ORDER, f"{first_close_sql} AS first_close")
    end_index = F.lead("first_close", default=len(date_literals)).over(
        Window.partitionBy("prod_id").orderBy("first_close")
    )
    versions = checkpoint(
        last_row_per_key(
            indexed_changes, ["prod_id", "first_close"], CHANGE_ORDER
        ).withColumn("end", end_index)
    )

    first_changes = SelectiveLookup(
        versions.groupBy("prod_id").agg(F.min("first_close").alias("end")), ["prod_id"]
    )
    initial_versions = first_changes.join(lots.select(*lot_columns), "left").fillna(
        {"end": len(date_literals)}
    )
    sums = (
        versions.filter(NOT_DELETED)
        .select(*lot_columns, "first_close", "end")
        .unionByName(initial_versions.withColumn("first_close", F.lit(0)))
        .filter("site IS NOT NULL")
        .groupBy("site", "first_close", "end")
        .agg(
            F.count("prod_id").alias("lots"),
            F.expr("count_if(percent_complete < 100) AS unfinished"),
            F.expr("sum(double(percent_complete)) AS percent_sum"),
            F.count("percent_complete").alias("percent_count"),
            F.sum("defects").alias("defects"),
        )
    )
    return (
        sums.selectExpr(
            "*",
            f"explode(slice(array({', '.join(date_literals)}), first_close + 1, end - first_close)) AS as_of",
        )
        .groupBy("as_of", "site")
        .agg(
            F.expr("sum(lots) AS production_count"),
            F.expr("sum(unfinished) AS unfinished_count"),
            F.expr(
                "coalesce(try_divide(sum(percent_sum), sum(percent_count)), 0) AS avg_percent_complete"
            ),
            F.expr("coalesce(sum(defects), 0) AS defects_total"),
        )
    )


def lot_progress_as_of_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each site's production KPIs as of each monthly close."""
    return compute_lot_progress_as_of(
        *read_tables(spark, data_dir, "production_lots", "lot_changes")
    )
