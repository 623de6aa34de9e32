"""Ingest staff rosters uploaded as CSV files with varying schemas."""

import csv
import io
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitegauge.session import run_concurrently
from sitegauge.sinks.files import write_and_read_back
from sitegauge.sources.tables import read_table
from sitegauge.sources.uploads import (
    IS_USABLE,
    cell,
    decode_uploads,
    explode_records,
    report_rejected,
)
from sitegauge.storage import checkpoint, new_scratch_path

# Field values that are treated as null.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "#N/A", "NULL", "null", "NaN", "nan")

# Sort order for deduplication: the last record per employee is the current one.
RECORD_ORDER = ("modified_at", "path", "record_no")

INTEGER_PATTERN = r"\A[+-]?\d+\z"
DECIMAL_PATTERN = r"\A[+-]?(\d++\.?\d*|\.\d+)([eE][+-]?\d+)?\z"

# csv.reader would end a record at a bare carriage return, so substitute a surrogate, which cannot occur in UTF-8.
_BARE_CR_PLACEHOLDER = "\ud800"


def split_roster(content: bytes) -> tuple[str | None, list[str], list[list[str]]]:
    """Parse a roster file into its rejection reason, header and records.

    The reason is ``unreadable``, ``no_site``, ``malformed``, or None for a valid file.
    """
    try:
        text = content.decode("utf-8-sig")
    except UnicodeDecodeError:
        return "unreadable", [], []
    csv.field_size_limit(max(csv.field_size_limit(), len(text) + 2))
    text, bare_cr_count = re.subn("\r(?!\n)", _BARE_CR_PLACEHOLDER, text)
    # Append a blank line to detect unclosed quotes: it parses as an empty record unless a quote is still open.
    rows = list(csv.reader(io.StringIO(text + "\n\n", newline="")))
    if bare_cr_count:
        rows = [
            [field.replace(_BARE_CR_PLACEHOLDER, "\r") for field in row] for row in rows
        ]
    header, *records = [row for row in rows if row] or [[]]
    if "site" not in header:
        return "no_site", [], []
    if rows[-1] or any(len(record) > len(header) for record in records):
        return "malformed", [], []
    return None, header, records


def decode_rosters(files_df: DataFrame) -> DataFrame:
    """Decode roster files into chunks of string records; see :func:`~sitegauge.sources.uploads.decode_uploads`."""
    return decode_uploads(files_df, split_roster, "string")


def nullify_missing(column: Column) -> Column:
    """Replace values in ``NULL_TOKENS`` with null."""
    return F.when(~column.isin(*NULL_TOKENS), column)


def _parse_integer(column: Column) -> Column:
    return F.when(column.rlike(INTEGER_PATTERN), column.try_cast("bigint"))


def infer_narrowest_type(column: Column) -> Column:
    """Return an aggregate expression for the narrowest type that fits all values: ``bigint``, ``double`` or ``string``.

    Defaults to ``double`` if there are no non-null values.
    """
    non_null_count = F.count(column)
    return (
        F.when(
            (non_null_count > 0) & (F.count(_parse_integer(column)) == non_null_count),
            "bigint",
        )
        .when(F.count_if(column.rlike(DECIMAL_PATTERN)) == non_null_count, "double")
        .otherwise("string")
    )


def parse_roster_records(decoded_df: DataFrame) -> DataFrame:
    """Parse valid rosters into typed records, each with its source file's ``path`` and ``modified_at``."""
    return explode_records(decoded_df).select(
        "path",
        "modified_at",
        "record_no",
        _parse_integer(cell("emp_id")).alias("emp_id"),
        nullify_missing(cell("name")).alias("name"),
        nullify_missing(cell("site")).alias("site"),
    )


def ingest_rosters(files_df: DataFrame, output_dir: str) -> DataFrame:
    """Write the typed roster and the rejected files report under ``output_dir``, and return the roster."""
    decoded_df = checkpoint(decode_rosters(files_df))
    roster_df, _ = run_concurrently(
        files_df.sparkSession,
        lambda: write_and_read_back(
            parse_roster_records(decoded_df).drop("modified_at"), f"{output_dir}/roster"
        ),
        lambda: report_rejected(decoded_df, f"{output_dir}/rejected_files"),
    )
    return roster_df


def infer_roster_schema(files_df: DataFrame) -> DataFrame:
    """Infer the narrowest type of each column in the valid rosters, along with its file, value and null counts."""
    cells_df = (
        decode_rosters(files_df)
        .filter(IS_USABLE)
        .selectExpr(
            "header",
            "records",
            "records_before",
            "explode(array_distinct(header)) AS column_name",
        )
        .selectExpr(
            "column_name",
            "records_before",
            "posexplode_outer(transform(records, r -> get(r, int(array_position(header, column_name)) - 1)))",
        )
    )
    value = nullify_missing(F.col("col"))
    return cells_df.groupBy("column_name").agg(
        infer_narrowest_type(value).alias("inferred_type"),
        F.expr("count_if(records_before + coalesce(pos, 0) = 0) AS file_count"),
        F.count(value).alias("value_count"),
        (F.count("pos") - F.count(value)).alias("null_count"),
    )


def staff_csv_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all uploaded staff files into one typed roster, skipping and reporting invalid files."""
    return ingest_rosters(
        read_table(spark, data_dir, "staff_files"), new_scratch_path(spark, "roster")
    )


def staff_csv_schema_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a merged schema across all staff files and report how many files contain each column."""
    return infer_roster_schema(read_table(spark, data_dir, "staff_files"))
