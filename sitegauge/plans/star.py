"""Warehouse star schema: order and lot fact tables with shared site and date dimensions.

Surrogate keys are derived from the natural keys, so facts are written without a join or a shuffle, and site keys
are stable across loads.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitegauge.functions.dates import month_label
from sitegauge.functions.numbers import nan_to_null
from sitegauge.operators.facts import build_lot_facts, build_order_facts
from sitegauge.operators.lookup import Lookup
from sitegauge.session import run_concurrently
from sitegauge.sources.stores import FolderStore, TableStore
from sitegauge.sources.tables import read_tables
from sitegauge.storage import checkpoint_with_metrics, new_scratch_path

MISSING_DAY_KEY = 0


def _site_key() -> Column:
    return F.xxhash64(F.isnull("site"), "site").alias("site_key")


def _day_key(date_col: str, alias: str) -> Column:
    """Return the date as a ``yyyyMMdd`` integer key, or ``MISSING_DAY_KEY`` if it is null."""
    key_expr = f"year({date_col}) * 10000 + month({date_col}) * 100 + day({date_col})"
    return F.expr(f"coalesce({key_expr}, {MISSING_DAY_KEY}) AS {alias}")


def load_star_schema(
    orders: DataFrame, lots: DataFrame, staff: DataFrame, warehouse: TableStore
) -> None:
    """Overwrite ``dim_site``, ``dim_day``, ``fact_orders`` and ``fact_production``, and validate their keys.

    No order or lot rows are dropped. Both dimensions have a member for nulls, and the date dimension has no gaps.
    """
    spark = warehouse.spark
    orders = build_order_facts(orders)
    lots = build_lot_facts(lots)
    site_records = (
        orders.selectExpr(
            "site", "0 AS employees", "created_ts AS one", "completed_ts AS other"
        )
        .union(lots.selectExpr("site", "0", "start_ts", "NULL"))
        .union(staff.selectExpr("site", "int(site IS NOT NULL)", "NULL", "NULL"))
        .union(spark.sql("SELECT NULL, 0, NULL, NULL"))
    )
    sites, date_range = checkpoint_with_metrics(
        site_records.groupBy("site").agg(
            F.sum("employees").alias("employee_count"),
            F.expr("unix_date(date(min(least(one, other)))) AS first_day"),
            F.expr("unix_date(date(max(greatest(one, other)))) AS last_day"),
        ),
        start=F.expr("coalesce(min(first_day), 0)"),
        end=F.expr("coalesce(max(last_day) + 1, 0)"),
    )
    days = spark.range(date_range["start"], date_range["end"]).selectExpr(
        "date_from_unix_date(int(id)) AS day"
    )
    tables = {
        "dim_site": sites.select(_site_key(), "site", "employee_count"),
        "dim_day": days.union(spark.sql("SELECT NULL")).select(
            _day_key("day", "day_key"),
            "day",
            month_label(F.col("day")).alias("year_month"),
            F.year("day").alias("year"),
            F.quarter("day").alias("quarter"),
            (F.weekday("day") + 1).alias("iso_weekday"),
        ),
        "fact_orders": orders.select(
            "order_id",
            _site_key(),
            _day_key("created_ts", "start_day_key"),
            _day_key("completed_ts", "completed_day_key"),
            "lead_days",
            nan_to_null(F.col("cost")).alias("cost"),
        ),
        "fact_production": lots.select(
            "prod_id",
            _site_key(),
            _day_key("start_ts", "start_day_key"),
            "percent_complete",
            "defects",
        ),
    }
    run_concurrently(
        spark, *[partial(warehouse.replace, name, df) for name, df in tables.items()]
    )
    validate_keys(warehouse)


def _union_facts(warehouse: TableStore) -> DataFrame:
    orders, lots = [
        warehouse.read(f"fact_{name}")
        .withColumnRenamed(key, "row_id")
        .withColumn("fact_table", F.lit(name))
        for name, key in (("orders", "order_id"), ("production", "prod_id"))
    ]
    return orders.unionByName(
        lots.withColumn("completed_day_key", F.lit(MISSING_DAY_KEY)),
        allowMissingColumns=True,
    )


def validate_keys(warehouse: TableStore) -> None:
    """Raise ``ValueError`` if a dimension key is duplicated or a fact's foreign key has no dimension row."""
    stack_expr = "stack(3, 'site', site_key, 'day', bigint(start_day_key), 'day', bigint(completed_day_key))"
    keys = _union_facts(warehouse).selectExpr(
        f"{stack_expr} AS (dimension, key)", "0 AS members"
    )
    for name in ("site", "day"):
        keys = keys.union(
            warehouse.read(f"dim_{name}").selectExpr(f"'{name}'", f"{name}_key", "1")
        )
    violation = (
        keys.groupBy("dimension", "key")
        .agg(F.sum("members").alias("members"))
        .filter("members <> 1")
        .first()
    )
    if violation:
        raise ValueError(
            f"The {violation.dimension} key {violation.key} finds {violation.members} members"
        )


def join_facts_to_dimensions(warehouse: TableStore) -> DataFrame:
    """Union both fact tables and join them to the site and date dimensions."""
    days = warehouse.read("dim_day")
    facts = _union_facts(warehouse)
    for dimension in (
        warehouse.read("dim_site"),
        days.selectExpr("day_key AS start_day_key", "day AS start_day", "year_month"),
        days.selectExpr("day_key AS completed_day_key", "day AS completed_day"),
    ):
        facts = Lookup(dimension, dimension.columns[:1]).join(facts)
    return facts.select(
        *(
            "fact_table",
            "row_id",
            "site_key",
            "site",
            "employee_count",
            "start_day",
            "year_month",
            "completed_day",
        ),
        *("lead_days", "cost", "percent_complete", "defects"),
    )


def star_schema_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load orders and lots into a star schema for reporting tools, and return the denormalized facts."""
    warehouse = FolderStore(spark, new_scratch_path(spark, "star"))
    load_star_schema(
        *read_tables(spark, data_dir, "work_orders", "production_lots", "staff"),
        warehouse,
    )
    return join_facts_to_dimensions(warehouse)
