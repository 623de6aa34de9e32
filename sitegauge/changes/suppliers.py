"""The supplier master table: one row per supplier, upserted from uploaded workbooks."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitegauge.operators.ordered import last_row_per_key
from sitegauge.session import run_concurrently
from sitegauge.sinks.keyed_table import KeyedTable
from sitegauge.sources.tables import read_tables
from sitegauge.sources.uploads import report_rejected
from sitegauge.sources.workbooks import (
    SUPPLIER_SHEET_SCHEMA,
    decode_workbooks,
    parse_sheet_rows,
)
from sitegauge.storage import checkpoint, new_scratch_path

# When a supplier has several uploaded rows, the last one in this sort order determines its name.
UPLOAD_SORT_COLUMNS = ("modified_at", "path", "row_no")

_MASTER_SCHEMA = (
    "supplier_id bigint, name string, was_listed boolean, listed_name string, "
    "modified_at timestamp_ntz, path string, row_no bigint"
)


class SupplierMaster:
    """The master table under ``base_dir``. Each row records its source upload, so files can be merged in any order."""

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self.folder = base_dir
        self.table = KeyedTable(
            spark, f"{base_dir}/master", _MASTER_SCHEMA, ["supplier_id"]
        )

    def load(self, supplier_list: DataFrame) -> None:
        """Initialize from the central list, keeping the name that sorts first per id. No-op if already initialized."""
        listed_suppliers = (
            supplier_list.filter("supplier_id IS NOT NULL")
            .groupBy("supplier_id")
            .agg(F.min("name").alias("name"))
        )
        self.table.replace(
            listed_suppliers.selectExpr(
                "*", "true AS was_listed", "name AS listed_name"
            ),
            version=0,
        )

    def merge(self, workbooks: DataFrame, batch_no: int) -> None:
        """Upsert workbook batch ``batch_no`` (1-based) and report unreadable files."""
        decoded = checkpoint(decode_workbooks(workbooks))
        uploads = (
            parse_sheet_rows(decoded, SUPPLIER_SHEET_SCHEMA)
            .drop("listed_on")
            .dropna(subset=["supplier_id", "name"])
        )
        baseline = self.table.read().select("supplier_id", "was_listed", "listed_name")
        latest = last_row_per_key(uploads, ["supplier_id"], UPLOAD_SORT_COLUMNS).join(
            baseline, "supplier_id", "left"
        )
        run_concurrently(
            self.table.spark,
            partial(self.table.upsert_latest, latest, UPLOAD_SORT_COLUMNS, batch_no),
            partial(
                report_rejected,
                decoded,
                f"{self.folder}/rejected_files/batch_no={batch_no}",
            ),
        )

    def current(self) -> DataFrame:
        """Return each supplier's current name, merge outcome and source upload path."""
        outcome = """CASE WHEN was_listed IS NULL THEN 'inserted'
                          WHEN name <=> listed_name THEN 'unchanged'
                          ELSE 'updated' END"""
        return self.table.read().selectExpr(
            "supplier_id", "name", f"{outcome} AS outcome", "path AS source_path"
        )


def supplier_master_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the uploaded supplier workbooks into a master table with one row per supplier."""
    supplier_list, workbooks = read_tables(
        spark, data_dir, "supplier_list", "supplier_workbooks"
    )
    master = SupplierMaster(spark, new_scratch_path(spark, "suppliers"))
    master.load(supplier_list)
    master.merge(workbooks, batch_no=1)
    return master.current()
