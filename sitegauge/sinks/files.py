"""Parquet, CSV and named-file exports. All use Spark's writers and overwrite the previous export."""

import posixpath
import re
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sitegauge.storage import (
    list_names,
    make_folder,
    observe_metrics,
    rename,
    rename_files,
)

# Maximum rows per file for user-facing exports.
ROWS_PER_FILE = 250_000

# Escape quotes by doubling them, preserve whitespace and keep microsecond precision in timestamps.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Matches Spark writer output: part files, hidden metadata and partition directories.
_WRITER_OUTPUT_PATTERN = re.compile(r"part-\d|_|\..*\.crc$|\.spark-staging|\w+=")


def create_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return a writer that fully overwrites ``path``, regardless of the session's partition overwrite mode.

    To prevent data loss from a misconfigured path, raises ``FileExistsError`` if it contains anything but Spark output.
    """
    _check_safe_to_overwrite(df.sparkSession, path)
    return df.write.mode("overwrite").option("partitionOverwriteMode", "static")


def _check_safe_to_overwrite(spark: SparkSession, path: str) -> None:
    unexpected_names = [
        name
        for name in list_names(spark, path)
        if not _WRITER_OUTPUT_PATTERN.match(name)
    ]
    if unexpected_names:
        raise FileExistsError(
            f"{path} holds {unexpected_names[0]}, which is not part of an earlier output"
        )


def write_parquet(df: DataFrame, path: str) -> int:
    """Overwrite the Parquet table at ``path`` and return the number of rows written."""
    df, observation = observe_metrics(df)
    create_overwrite_writer(df, path).parquet(path)
    return observation.get["row_count"]


def swap_in_parquet(df: DataFrame, path: str) -> int:
    """Like :func:`write_parquet`, but stage the write so the existing table stays readable until it completes.

    The old table then moves to the sibling directory ``_replaced`` for rollback, until a retention policy expires it.
    """
    spark = df.sparkSession
    _check_safe_to_overwrite(spark, path)
    parent, name = posixpath.split(path.rstrip("/"))
    staging_path, backup_path = [
        posixpath.join(parent, subdir, f"{name}-{uuid.uuid4().hex}")
        for subdir in ("_staged", "_replaced")
    ]
    row_count = write_parquet(df, staging_path)
    if name in list_names(spark, parent or "."):
        make_folder(spark, posixpath.dirname(backup_path))
        rename(spark, path, backup_path)
    rename(spark, staging_path, path)
    return row_count


def write_and_read_back(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and return a DataFrame that reads from it."""
    create_overwrite_writer(df, path).parquet(
        path, partitionBy=list(partition_by) or None
    )
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def _format_plain_decimal(col_name: str) -> Column:
    """Format a double as a string. Spark would write 12345678.9 as 1.23456789E7, which some reporting tools misread."""
    decimal_sql = rf"regexp_replace(string(cast(`{col_name}` AS decimal(38, 12))), r'(\.\d+?)0+$', '$1')"
    return F.expr(
        f"if(abs(`{col_name}`) BETWEEN 1e7 AND 1e25, {decimal_sql}, string(`{col_name}`))"
    )


def write_csv(df: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Overwrite the directory ``path`` with CSV files, each with a header. File name order preserves row order."""
    formatted_cols = {
        name: _format_plain_decimal(name)
        for name, dtype in df.dtypes
        if dtype == "double"
    }
    create_overwrite_writer(df.withColumns(formatted_cols), path).options(
        **CSV_DIALECT, maxRecordsPerFile=rows_per_file
    ).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read the output of :func:`write_csv`, treating an empty field as null and ``""`` as an empty string."""
    # The default nullValue is the empty string, which would make Spark read "" as null too.
    return spark.read.options(**CSV_DIALECT, multiLine=True, nullValue="\0null\0").csv(
        path, schema
    )


def repartition_by_file(df: DataFrame, file_col: str) -> DataFrame:
    """Repartition rows by their output file.

    The cost is per file rather than per byte, so the partition count is explicit to prevent AQE from coalescing.
    """
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, file_col)


def write_file_per_row(df: DataFrame, path: str, extension: str) -> None:
    """Overwrite the directory ``path`` with one file per row, containing its ``content`` and a trailing newline.

    With a ``name`` column, each file is written to ``name=<name>/<name>.<extension>``; otherwise files are numbered
    in row order. Spark's text writer is used so that lost or retried tasks leave no orphaned files on any file
    system. The only post-processing is renaming the part files.
    """
    has_name_col = "name" in df.columns
    writer = create_overwrite_writer(
        df.withColumn("content", F.col("content").cast("string")), path
    )
    writer = (
        writer.partitionBy("name")
        if has_name_col
        else writer.option("maxRecordsPerFile", 1)
    )
    writer.text(path, compression="none", lineSep="\n")

    def build_file_name(dir_name: str, part_name: str) -> str:
        if has_name_col:
            return f"{dir_name.removeprefix('name=')}.{extension}"
        partition_id, file_index = re.fullmatch(
            r"part-(\d+)-.*-c(\d+)\.txt", part_name
        ).groups()
        return f"part-{partition_id}-{file_index:0>5}.{extension}"

    rename_files(df.sparkSession, path, build_file_name)
