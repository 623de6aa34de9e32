"""Incremental updates to the KPI table from the order and lot streams."""

from pyspark.sql import DataFrame, SparkSession

from sitegauge.operators.measures import KPIS, build_columns_ddl
from sitegauge.plans.mart import MART_KEY, compute_monthly_kpis, with_reference_counts
from sitegauge.sources.tables import read_orders_and_lots, read_tables
from sitegauge.storage import new_scratch_path
from sitegauge.streaming.job import StreamJob, replay


class KpiStream(StreamJob):
    """Runs the batch KPI aggregation on streams. Its state is one row of sums per site and month.

    A row's staff and supplier counts are as of the micro-batch that last updated it.
    """

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, folder: str, staff: DataFrame, suppliers: DataFrame
    ) -> None:
        super().__init__(spark, folder)
        self.staff = staff
        self.suppliers = suppliers
        counts_ddl = "employee_count bigint, supplier_count bigint"
        self.kpis = self.table(
            "kpis",
            f"site string, year_month string, {build_columns_ddl(KPIS)}, {counts_ddl}",
            MART_KEY,
        )

    def transform(self, orders: DataFrame, lots: DataFrame) -> DataFrame:
        return compute_monthly_kpis(orders, lots)

    def store(self, batch: DataFrame, version: int) -> None:
        self.kpis.upsert(
            with_reference_counts(batch, self.staff, self.suppliers), version
        )

    def result(self) -> DataFrame:
        return self.kpis.read()


def kpi_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream orders and lots into the site-by-month KPI table, and return it."""
    job = KpiStream(
        spark,
        new_scratch_path(spark, "kpi-stream"),
        *read_tables(spark, data_dir, "staff", "supplier_list"),
    )
    return replay(job, *read_orders_and_lots(spark, data_dir), arrived_at=None)
