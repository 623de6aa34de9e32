"""Data profiling for the raw tables: column statistics, date string validity and unusually frequent costs."""

import math
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, IntegralType, StructField

from sitegauge.functions.numbers import is_finite, nan_to_null
from sitegauge.operators.facts import with_timestamp
from sitegauge.session import SHUFFLE_PARTITIONS_KEY, clone_session
from sitegauge.sources.tables import read_orders, read_table, read_tables

PROFILED_TABLES = (
    "work_orders",
    "production_lots",
    "site_teams",
    "staff",
    "supplier_list",
)

# Keep profiling tasks small: each holds all of its distinct values in memory, at many times their on-disk size.
PROFILE_TASK_SIZE = "16m"
VALUES_PER_TASK = 2_000_000

DATE_COLUMNS = {
    "work_orders": ("created_at", "completed_at"),
    "production_lots": ("start_date",),
    "order_changes": ("created_at", "completed_at"),
    "lot_changes": ("start_date",),
}

# A malformed value in this column only leaves an order open; in other date columns it fails the reporting run.
LENIENT_DATE_COLUMN = "completed_at"


def _to_typed_slots(column_no: int, field: StructField) -> Column:
    """Wrap a column's value in a struct with one slot per type, so that all columns can share one aggregation."""
    slots = {"whole": "bigint", "fraction": "double", "text": "string"}
    value = F.col(f"`{field.name}`")
    if isinstance(field.dataType, IntegralType):
        target_slot = "whole"
    elif isinstance(field.dataType, FractionalType):
        target_slot, value = "fraction", nan_to_null(value)
    else:
        target_slot = "text"
    values = [
        (value if slot == target_slot else F.lit(None)).cast(dtype).alias(slot)
        for slot, dtype in slots.items()
    ]
    return F.struct(F.lit(column_no).alias("column_no"), *values)


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute each column's null count, exact distinct count, top frequency, range and maximum length.

    Each table is scanned once. Read large tables through :func:`create_profiling_session` to bound per-task memory.
    """
    # Tag values with a column index, which is much smaller than the table and column names.
    columns = [
        (name, column) for name, table in tables.items() for column in table.columns
    ]
    table_name, column_name = [
        F.lit(list(names))[F.col("column_no")] for names in zip(*columns)
    ]

    def unpivot_table(name: str, table: DataFrame) -> DataFrame:
        indices = [columns.index((name, column)) for column in table.columns]
        values = table.select(
            F.inline(F.array(*map(_to_typed_slots, indices, table.schema))),
            F.lit(1).alias("weight"),
        )
        # Add a zero-weight row per column so that empty tables still appear in the profile.
        placeholders = table.sparkSession.range(1, numPartitions=1).select(
            F.explode(F.lit(indices)).alias("column_no"), F.lit(0).alias("weight")
        )
        return values.unionByName(placeholders, allowMissingColumns=True)

    values = reduce(
        DataFrame.union, [unpivot_table(name, table) for name, table in tables.items()]
    )
    return (
        values.groupBy("column_no", "whole", "fraction", "text")
        .agg(F.sum("weight").alias("rows"))
        .withColumn(
            "is_null", F.expr("whole IS NULL AND fraction IS NULL AND text IS NULL")
        )
        .groupBy("column_no")
        .agg(
            F.expr("sum(rows) AS row_count"),
            F.expr("sum(if(is_null, rows, 0)) AS null_count"),
            F.expr("count_if(NOT is_null) AS distinct_count"),
            F.expr("max(if(is_null, 0, rows)) AS top_count"),
            F.expr("min(coalesce(double(whole), fraction)) AS min_value"),
            F.expr("max(coalesce(double(whole), fraction)) AS max_value"),
            F.expr("bigint(max(length(text))) AS max_length"),
        )
        .select(table_name.alias("table_name"), column_name.alias("column_name"), "*")
        .drop("column_no")
    )


def create_profiling_session(
    spark: SparkSession, tables: Iterable[DataFrame]
) -> SparkSession:
    """Create a session whose partition count scales with the size of ``tables``, keeping task size bounded."""
    value_count = sum(table.count() * len(table.columns) for table in tables)
    num_partitions = max(
        spark.sparkContext.defaultParallelism, math.ceil(value_count / VALUES_PER_TASK)
    )
    settings = {
        "spark.sql.files.maxPartitionBytes": PROFILE_TASK_SIZE,
        SHUFFLE_PARTITIONS_KEY: str(num_partitions),
        # AQE would coalesce partitions by compressed size, which is a poor estimate of memory use here.
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    return clone_session(spark, settings)


def audit_date_text(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the null, empty, valid and malformed values in each date column of ``tables``."""

    def audit_column(table_name: str, column: str) -> DataFrame:
        counts = with_timestamp(
            tables[table_name].selectExpr(f"{column} AS text"), "text", "moment"
        ).selectExpr(
            f"'{table_name}' AS table_name",
            f"'{column}' AS column_name",
            "count_if(text IS NULL) AS null_count",
            "count_if(text = '') AS empty_count",
            "count(moment) AS valid_count",
            "count_if(text <> '' AND moment IS NULL) AS malformed_count",
            "min(moment) AS earliest",
            "max(moment) AS latest",
        )
        return counts.selectExpr(
            "*",
            f"malformed_count > 0 AND column_name <> '{LENIENT_DATE_COLUMN}' AS blocks_run",
        )

    return reduce(
        DataFrame.union,
        [
            audit_column(name, column)
            for name in tables
            for column in DATE_COLUMNS[name]
        ],
    )


def find_frequent_costs(orders: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return the costs that occur in more than ``min_share`` of the orders with a finite cost. Counts are exact."""
    costs = orders.select("cost").filter(is_finite(F.col("cost")))
    return (
        costs.groupBy("cost")
        .agg(F.count("*").alias("count_estimate"))
        .withColumn("total_count", costs.agg(F.count("*")).scalar())
        .filter(F.col("count_estimate") > F.col("total_count") * min_share)
    )


def read_dated_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the input tables that have date string columns, keyed by table name."""
    return {name: read_table(spark, data_dir, name) for name in DATE_COLUMNS}


def column_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the source tables for the data dictionary."""
    session = create_profiling_session(
        spark, read_tables(spark, data_dir, *PROFILED_TABLES)
    )
    return profile_columns(
        {name: read_table(session, data_dir, name) for name in PROFILED_TABLES}
    )


def date_text_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every date string column before a run, and flag those that would cause it to fail."""
    return audit_date_text(read_dated_tables(spark, data_dir))


def frequent_costs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unusually frequent costs, such as placeholders and flat rates."""
    return find_frequent_costs(read_orders(spark, data_dir))
