"""Read folders of uploaded files and decode them on the executors, with a load status for every file.

Spark's CSV reader assumes one layout for all files and cannot reject a file as a whole, and there is no
reader for workbooks. Each file is therefore parsed into a header and records of cells within a task.
Column mapping, type casting and all later steps use regular DataFrame operations.
"""

import logging
from collections.abc import Callable, Iterator
from datetime import datetime, timedelta

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sitegauge.sinks.files import write_parquet
from sitegauge.sources.tables import UPLOADS_SCHEMA, file_stream_reader
from sitegauge.storage import list_skipped_files

log = logging.getLogger(__name__)

# Parses a file's bytes into (error status, header, records). The error status is None if the file is usable.
Decoder = Callable[[bytes], tuple[str | None, list, list[list]]]

IS_USABLE = "status IN ('ok', 'empty')"
RECORDS_PER_CHUNK = 5_000

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def read_uploads(
    spark: SparkSession, location: str, streaming: bool = False
) -> DataFrame:
    """Read files as rows of ``path``, ``modified_at`` and ``content``.

    ``location`` is a file, a folder or a glob. If it ends in ``.parquet`` it is read as a table of such rows.
    A file whose name starts with ``_`` or ``.`` is not opened, and has a null ``content``. Streaming reads skip
    these hidden files, which excludes uploads in progress. They also skip empty files.
    """
    reader = file_stream_reader(spark) if streaming else spark.read
    if location.endswith(".parquet"):
        return reader.schema(UPLOADS_SCHEMA).parquet(location)
    files = (
        reader.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", True)
        .load(location)
    )
    # Use UTC so that uploads stay in order when daylight saving time ends.
    modified_at = "TIMESTAMP_NTZ '1970-01-01' + INTERVAL '0.000001' SECOND * unix_micros(modificationTime)"
    files = files.selectExpr("path", f"{modified_at} AS modified_at", "content")
    skipped_files = [
        (
            path,
            datetime(1970, 1, 1) + timedelta(milliseconds=modified_ms),
            None if size else b"",
        )
        for path, size, modified_ms in (
            [] if streaming else list_skipped_files(spark, location)
        )
        if not path.endswith("/_SUCCESS")
    ]
    return (
        files.union(spark.createDataFrame(skipped_files, UPLOADS_SCHEMA).coalesce(1))
        if skipped_files
        else files
    )


def decode_uploads(files: DataFrame, decoder: Decoder, cell_type: str) -> DataFrame:
    """Decode each file into one or more chunks of ``records``, with its ``status``, ``row_count`` and ``header``.

    ``records_before`` is the chunk's record offset within its file, so it is 0 for exactly one chunk per file.
    """
    schema = StructType.fromDDL(
        "path string, modified_at timestamp_ntz, byte_count bigint, status string, row_count bigint, "
        f"header array<string>, records_before bigint, records array<array<{cell_type}>>"
    )
    arrow_schema = to_arrow_schema(schema)

    def iter_chunks(file: dict) -> Iterator[dict]:
        content = file.pop("content")
        error, header, records = (
            ("hidden", [], []) if content is None else decoder(content)
        )
        status = error or ("ok" if records else "empty")
        byte_count = None if content is None else len(content)
        file |= {
            "byte_count": byte_count,
            "status": status,
            "row_count": len(records),
            "header": header,
        }
        for offset in range(0, max(len(records), 1), RECORDS_PER_CHUNK):
            yield file | {
                "records_before": offset,
                "records": records[offset : offset + RECORDS_PER_CHUNK],
            }

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_size = [], 0
        for chunk in (
            chunk
            for batch in batches
            for file in batch.to_pylist()
            for chunk in iter_chunks(file)
        ):
            buffer.append(chunk)
            buffer_size += len(chunk["records"]) + 1
            if buffer_size >= RECORDS_PER_CHUNK:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffer_size = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return _repartition_for_decoding(
        files.select("path", "modified_at", "content")
    ).mapInArrow(decode_batches, schema)


def _repartition_for_decoding(files: DataFrame) -> DataFrame:
    """Repartition the files if the scan has too few partitions, since decoding costs far more than reading."""
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    if files.isStreaming or 2 * files.rdd.getNumPartitions() >= parallelism:
        return files
    return files.repartition(parallelism, "path")


def get_file_statuses(decoded: DataFrame) -> DataFrame:
    """Return one row per decoded file with its size, status and record count."""
    return decoded.where("records_before = 0").select(
        "path", "byte_count", "status", "row_count"
    )


def rejected_files(decoded: DataFrame) -> DataFrame:
    """Return the path and error status of each unusable file."""
    return get_file_statuses(decoded).where(f"NOT {IS_USABLE}").select("path", "status")


def report_rejected(decoded: DataFrame, path: str) -> None:
    """Write the list of rejected files to a table at ``path``, and log a warning if there are any."""
    rejected_count = write_parquet(rejected_files(decoded), path)
    if rejected_count:
        log.warning(
            "Skipped %d unusable files; they are listed in %s", rejected_count, path
        )


def explode_records(decoded: DataFrame) -> DataFrame:
    """Return one row per record, with a 1-based ``record_no``, its ``cells`` and its file's ``header``."""
    records = decoded.selectExpr(
        "path", "modified_at", "header", "records_before", "posexplode(records)"
    )
    return records.selectExpr(
        "path",
        "modified_at",
        "records_before + pos + 1 AS record_no",
        "header",
        "col AS cells",
    )


def cell(column_name: str) -> Column:
    """Return a record's cell in the first column named ``column_name``, or null if the column or cell is missing."""
    return F.get("cells", (F.array_position("header", column_name) - 1).cast("int"))
