"""Materialize intermediate results to shared storage, where they survive executor loss and shuffle file cleanup."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from sitegauge.operators.lookup import Lookup
from sitegauge.session import release_native_memory, apply_default_settings
from sitegauge.storage import materialize, materialize_with_metrics

SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 4 MiB, unless the session sets its own limit. Results are unaffected.

    The operators process slices of at most that size. Spark's much larger default batches would only take up
    off-heap buffer memory in the JVM and in every Python worker.
    """
    apply_default_settings(spark, {ARROW_BATCH_BYTES_KEY: "4m"})


def store(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to a table and return a DataFrame that reads from it."""
    set_default_arrow_batch_size(rows.sparkSession)
    with _cleanup_after_write(rows.sparkSession):
        return materialize(rows)


def store_measured(
    rows: DataFrame, **measures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows``, computing ``row_count`` and the given aggregates in the same pass."""
    set_default_arrow_batch_size(rows.sparkSession)
    with _cleanup_after_write(rows.sparkSession):
        return materialize_with_metrics(rows, **measures)


def compact_partitions(rows: DataFrame) -> DataFrame:
    """Repartition to one partition per core, to avoid many small files when a wide shuffle produces little output."""
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism)


def build_compact_lookup(rows: DataFrame, keys: Sequence[str]) -> Lookup:
    """Build a lookup table from a small aggregation result, compacting its partitions first."""
    return Lookup(compact_partitions(rows), keys)


@contextmanager
def _cleanup_after_write(spark: SparkSession) -> Iterator[None]:
    """Free shuffle files and unused native memory after a write, so that neither accumulates across steps."""
    previous_setting = spark.conf.get(SHUFFLE_CLEANUP_KEY, "false")
    spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_KEY, previous_setting)
    release_native_memory(spark)
