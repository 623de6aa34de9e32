"""Source-to-target reconciliation for the KPI table, the staff roster and uploaded files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitegauge.functions.dates import MISSING_MONTH_LABEL
from sitegauge.functions.numbers import to_cents
from sitegauge.operators.measures import build_kpi_terms
from sitegauge.operators.ordered import last_row_per_key
from sitegauge.plans.mart import compute_monthly_kpis
from sitegauge.sinks.files import write_and_read_back
from sitegauge.sources.staff_csv import (
    RECORD_ORDER,
    decode_rosters,
    parse_roster_records,
)
from sitegauge.sources.tables import read_orders_and_lots, read_tables
from sitegauge.sources.uploads import get_file_statuses
from sitegauge.sources.workbooks import decode_workbooks
from sitegauge.storage import new_scratch_path

# Maps each additive KPI to the column it sums and a scale factor (column units per KPI unit).
ADDITIVE_KPIS = {
    "orders_count": ("orders_count", 1),
    "completed_count": ("completed_count", 1),
    "cost_total": ("cost_cents", 100),
    "production_count": ("production_count", 1),
    "defects_total": ("defects_total", 1),
}

# Maps each control total to the predicate that selects its rows.
_TOTALS = {
    "source_total": "is_source",
    "no_site_total": "is_source AND site IS NULL",
    "undated_total": f"year_month = '{MISSING_MONTH_LABEL}'",
    "dated_total": f"year_month <> '{MISSING_MONTH_LABEL}'",
}


def reconcile_mart(kpis: DataFrame, orders: DataFrame, lots: DataFrame) -> DataFrame:
    """For each additive KPI, check that the stored ``kpis`` plus the null-site rows sum to the source total."""
    source = build_kpi_terms(orders, lots).withColumn("is_source", F.lit(True))
    combined = source.unionByName(
        kpis.withColumn("cost_cents", to_cents(F.col("cost_total"))),
        allowMissingColumns=True,
    )

    def build_totals_expr(measure: str) -> str:
        column, scale = ADDITIVE_KPIS[measure]
        sums = [
            f"coalesce(sum(if({predicate}, {column}, 0)), 0) / {scale} AS {name}"
            for name, predicate in _TOTALS.items()
        ]
        return f"struct('{measure}' AS measure, {', '.join(sums)})"

    difference = "abs(source_total - no_site_total - undated_total - dated_total)"
    return (
        combined.selectExpr(
            f"array({', '.join(map(build_totals_expr, ADDITIVE_KPIS))}) AS measures"
        )
        .selectExpr("inline(measures)")
        .selectExpr(
            "*",
            f"{difference} <= greatest(0.01D, abs(source_total) * 1e-9) AS balanced",
        )
    )


def reconcile_roster(staff: DataFrame, uploads: DataFrame) -> DataFrame:
    """Return employees missing from either roster, or whose latest uploaded site differs from the central one."""
    central = (
        staff.filter("emp_id IS NOT NULL")
        .groupBy("emp_id")
        .agg(F.min("site").alias("central_site"))
    )
    uploaded = last_row_per_key(
        uploads.filter("emp_id IS NOT NULL").drop("name"), ["emp_id"], RECORD_ORDER
    )
    finding = """CASE WHEN is_uploaded IS NULL THEN 'only_central'
                      WHEN is_central IS NULL THEN 'only_uploaded'
                      WHEN NOT central_site <=> uploaded_site THEN 'moved' END"""
    return (
        central.withColumn("is_central", F.lit(True))
        .join(
            uploaded.selectExpr(
                "emp_id", "site AS uploaded_site", "true AS is_uploaded"
            ),
            "emp_id",
            "full",
        )
        .selectExpr("emp_id", f"{finding} AS finding", "central_site", "uploaded_site")
        .filter("finding IS NOT NULL")
    )


def audit_uploaded_files(
    staff_files: DataFrame, supplier_workbooks: DataFrame
) -> DataFrame:
    """Return the ``folder``, size, load ``status`` and data row count of every uploaded file."""
    rosters = get_file_statuses(decode_rosters(staff_files)).selectExpr(
        "'staff' AS folder", "*"
    )
    return rosters.union(
        get_file_statuses(decode_workbooks(supplier_workbooks)).selectExpr(
            "'suppliers'", "*"
        )
    )


def mart_reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the KPI table and reconcile it with its sources, accounting for rows with no site or date."""
    orders, lots = read_orders_and_lots(spark, data_dir)
    return reconcile_mart(
        write_and_read_back(
            compute_monthly_kpis(orders, lots), new_scratch_path(spark, "kpis")
        ),
        orders,
        lots,
    )


def staff_roster_reconcile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """List discrepancies between the central staff roster and the uploaded rosters."""
    staff, files = read_tables(spark, data_dir, "staff", "staff_files")
    return reconcile_roster(staff, parse_roster_records(decode_rosters(files)))


def side_file_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every upload with its load status, so that a corrupt file is not mistaken for an empty one."""
    return audit_uploaded_files(
        *read_tables(spark, data_dir, "staff_files", "supplier_workbooks")
    )
