"""The KPI mart: one row per site and month in which an order was created or a lot started."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitegauge.functions.dates import time_literal
from sitegauge.operators.measures import (
    LOT_KPIS,
    ORDER_KPIS,
    build_kpi_columns,
    build_lot_terms,
    build_order_terms,
    compute_site_month_sums,
    sum_by_site_month,
)
from sitegauge.sources.tables import (
    PEOPLE_SCHEMA,
    SUPPLIERS_SCHEMA,
    read_lots,
    read_optional,
    read_orders,
    read_orders_and_lots,
    read_table,
    read_tables,
)

log = logging.getLogger(__name__)

MART_KEY = ("site", "year_month")


def order_kpis(orders: DataFrame) -> DataFrame:
    """Compute order volume, completions, lead time and cost per site and creation month."""
    sums = sum_by_site_month(build_order_terms(orders.filter("site IS NOT NULL")))
    return sums.select(*MART_KEY, *build_kpi_columns(ORDER_KPIS))


def compute_production_kpis(lots: DataFrame) -> DataFrame:
    """Compute progress, defects and lot count per site and start month."""
    sums = sum_by_site_month(build_lot_terms(lots.filter("site IS NOT NULL")))
    return sums.select(*MART_KEY, *build_kpi_columns(LOT_KPIS))


def compute_monthly_kpis(
    orders: DataFrame, lots: DataFrame, strict: bool = False
) -> DataFrame:
    """Compute order and production KPIs per site and month. If ``strict``, a malformed start date fails the job."""
    return compute_site_month_sums(orders, lots, strict).select(
        *MART_KEY, *build_kpi_columns()
    )


def with_run_time(df: DataFrame, run_time: datetime | None = None) -> DataFrame:
    """Add ``generated_at`` as a literal, so every output of the run has the same timestamp."""
    return df.withColumn("generated_at", time_literal(run_time or datetime.now()))


def site_headcount(staff: DataFrame) -> DataFrame:
    """Count staff rows per site, including duplicates and null ids. Returns no rows if the site column is missing."""
    if "site" not in staff.columns:
        log.warning("Side source not loaded: the staff table has no site column")
        staff = staff.selectExpr("string(NULL) AS site")
    return (
        staff.filter("site IS NOT NULL")
        .groupBy("site")
        .agg(F.count("*").alias("employee_count"))
    )


def with_headcount(df: DataFrame, staff: DataFrame) -> DataFrame:
    """Add ``employee_count`` to rows already aggregated by site, defaulting to 0 for sites without staff."""
    return df.join(site_headcount(staff), "site", "left").fillna({"employee_count": 0})


def with_reference_counts(
    df: DataFrame, staff: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Add the per-site ``employee_count`` and company-wide ``supplier_count``. Neither is additive across months."""
    return with_headcount(df, staff).withColumn(
        "supplier_count", suppliers.agg(F.count("*")).scalar()
    )


def with_optional_reference_counts(
    df: DataFrame, staff_path: str, suppliers_path: str
) -> DataFrame:
    """Apply :func:`with_reference_counts` using two Parquet tables. A missing table is logged and counts as 0."""
    spark = df.sparkSession
    staff = read_optional(spark, spark.read.parquet, staff_path, PEOPLE_SCHEMA)
    suppliers = read_optional(
        spark, spark.read.parquet, suppliers_path, SUPPLIERS_SCHEMA
    )
    return with_reference_counts(df, staff, suppliers)


def build_base_mart(
    orders: DataFrame,
    lots: DataFrame,
    run_time: datetime | None = None,
    strict: bool = True,
) -> DataFrame:
    """Build the eleven-column KPI mart, which requires no reference tables."""
    return with_run_time(compute_monthly_kpis(orders, lots, strict), run_time)


def build_kpi_mart(
    orders: DataFrame,
    lots: DataFrame,
    staff: DataFrame,
    suppliers: DataFrame,
    run_time: datetime | None = None,
    strict: bool = True,
) -> DataFrame:
    """Build the fourteen-column KPI mart. If ``strict``, a malformed start date fails the job."""
    sums = compute_site_month_sums(orders, lots, strict)
    kpis = sums.select(
        *MART_KEY, *build_kpi_columns(), F.col("month").alias("year_month_date")
    )
    return with_reference_counts(with_run_time(kpis, run_time), staff, suppliers)


def preview_kpis(kpis: DataFrame, num_rows: int = 3) -> DataFrame:
    """Return the first ``num_rows`` KPI rows in export order, with a 1-based ``row_no``."""
    value_columns = [name for name in kpis.columns if name not in MART_KEY]
    preview = (
        kpis.orderBy(*MART_KEY)
        .limit(num_rows)
        .agg(F.sort_array(F.collect_list(F.struct(*MART_KEY, *value_columns))))
    )
    return (
        preview.toDF("rows")
        .selectExpr("posexplode(rows)")
        .selectExpr("pos + 1 AS row_no", "col.*")
    )


def kpi_mart_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fourteen-column KPI mart per site and month from orders, lots, staff and suppliers."""
    return build_kpi_mart(
        *read_tables(
            spark, data_dir, "work_orders", "production_lots", "staff", "supplier_list"
        )
    )


def base_mart_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the eleven-column KPI mart per site and month from orders and lots only."""
    return build_base_mart(*read_orders_and_lots(spark, data_dir))


def kpi_preview_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a run by returning the first three KPI rows in export order."""
    return preview_kpis(compute_monthly_kpis(*read_orders_and_lots(spark, data_dir)))


def order_kpis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order volume, completions, lead time and cost per site and month."""
    return order_kpis(read_orders(spark, data_dir))


def production_kpis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute progress, defects and lot count per site and month."""
    return compute_production_kpis(read_lots(spark, data_dir))


def site_headcount_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute headcount per site from the central staff table."""
    return site_headcount(read_table(spark, data_dir, "staff"))
