"""Input table schemas and readers. The source systems enforce no constraints, so every column is nullable."""

import logging
from collections.abc import Callable
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from sitegauge.storage import exists

log = logging.getLogger(__name__)

# Extraction timestamp of the orders and lots, and the default as-of time for jobs that need one.
EXTRACTED_AT = datetime(2026, 1, 1)

_ORDER_VALUES = "site string, created_at string, completed_at string, cost double"
_LOT_VALUES = "site string, start_date string, percent_complete bigint, defects bigint"
_CDC_FIELDS = "op string, changed_at timestamp_ntz, received_at timestamp_ntz"

ORDERS_SCHEMA = f"order_id bigint, {_ORDER_VALUES}"
LOTS_SCHEMA = f"prod_id bigint, {_LOT_VALUES}"
PEOPLE_SCHEMA = "emp_id bigint, name string, site string"
SUPPLIERS_SCHEMA = "supplier_id bigint, name string"
UPLOADS_SCHEMA = "path string, modified_at timestamp_ntz, content binary"

DATE_TEXT_COLUMNS = ("created_at", "completed_at", "start_date")

SCHEMAS = {
    "work_orders": ORDERS_SCHEMA,
    "production_lots": LOTS_SCHEMA,
    "site_teams": PEOPLE_SCHEMA,
    "staff": PEOPLE_SCHEMA,
    "supplier_list": SUPPLIERS_SCHEMA,
    "staff_files": UPLOADS_SCHEMA,
    "supplier_workbooks": UPLOADS_SCHEMA,
    "order_changes": f"change_id bigint, order_id bigint, {_CDC_FIELDS}, {_ORDER_VALUES}",
    "lot_changes": f"change_id bigint, prod_id bigint, {_CDC_FIELDS}, {_LOT_VALUES}",
}


def table_path(base_dir: str, table_name: str) -> str:
    """Return the path of a table under ``base_dir``."""
    return f"{str(base_dir).rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema. Raises if the table does not exist."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read multiple input tables and return them in the order given."""
    return [read_table(spark, data_dir, table_name) for table_name in table_names]


def read_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the work orders extract."""
    return read_table(spark, data_dir, "work_orders")


def read_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the production lots extract."""
    return read_table(spark, data_dir, "production_lots")


def read_orders_and_lots(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read both fact tables: work orders and production lots."""
    return read_orders(spark, data_dir), read_lots(spark, data_dir)


def file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader that picks up every new file, regardless of age.

    By default, Spark skips files more than a week older than the newest one.
    """
    return spark.readStream.option("maxFileAge", "36500d").option(
        "recursiveFileLookup", True
    )


def read_inbox(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that arrive in ``landing_dir`` or its subdirectories.

    Each micro-batch reads all new files, or at most ``files_per_batch`` to process a large backlog incrementally.
    """
    reader = file_stream_reader(spark).schema(schema)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(landing_dir)


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


def read_optional(
    spark: SparkSession, read_fn: Callable[[str], DataFrame], path: str, schema: str
) -> DataFrame:
    """Read an optional source, or log a warning and return an empty DataFrame if ``path`` is missing or empty.

    Any other failure is raised, so that it is not mistaken for an empty source.
    """
    try:
        if exists(spark, path):
            return read_fn(path)
    except AnalysisException as error:
        # Spark raises UNABLE_TO_INFER_SCHEMA for an empty directory.
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
    log.warning("Side source not loaded: nothing found at %s", path)
    return create_empty_df(spark, schema)
