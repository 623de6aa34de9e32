"""Base class for streaming jobs with exactly-once table writes, and a helper to replay stored feeds."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sitegauge.operators.changes import REPLAY_BATCHES, assign_arrival_batch
from sitegauge.session import (
    SHUFFLE_PARTITIONS_KEY,
    STATE_STORE_SETTINGS,
    run_concurrently,
    apply_default_settings,
    get_shuffle_partitions,
)
from sitegauge.sinks.keyed_table import KeyedTable
from sitegauge.sources.tables import read_inbox
from sitegauge.storage import (
    checkpoint,
    list_names,
    make_folder,
    new_scratch_path,
    rename,
)

_START_LOCK = threading.Lock()


class StreamJob(ABC):
    """A streaming query that stores its tables and checkpoint under ``folder``.

    On restart, Spark reruns the interrupted micro-batch with the same batch ID. Table writes are idempotent
    per batch ID, so restarting a job on the same folder neither loses nor duplicates rows. There are
    no watermarks, so late data is never dropped.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def transform(self, *feeds: DataFrame) -> DataFrame:
        """Build the streaming DataFrame from the job's input feeds."""

    @abstractmethod
    def store(self, batch: DataFrame, version: int) -> None:
        """Write one output micro-batch to the job's tables as ``version``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the current result from the job's tables."""

    def table(
        self,
        name: str,
        schema: str,
        keys: Sequence[str] = (),
        sorted_by: Sequence[str] = (),
    ) -> KeyedTable:
        """Return the table ``name`` under the job's folder."""
        return KeyedTable(self.spark, f"{self.folder}/{name}", schema, keys, sorted_by)

    def start(
        self, *feeds: DataFrame, state_partitions: int | None = None, **trigger: Any
    ) -> StreamingQuery:
        """Start or resume the query on ``feeds``. Without a ``trigger``, it processes all available data and stops.

        ``state_partitions`` defaults to the session's shuffle partitions and cannot change after the first start.
        State is stored in RocksDB unless the session configures another provider.
        """
        apply_default_settings(self.spark, STATE_STORE_SETTINGS)
        writer = (
            self.transform(*feeds)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**(trigger or {"availableNow": True}))
            .foreachBatch(self._take_batch)
        )
        # A query copies the session config on start, which is the only way to set its state partition count.
        with _START_LOCK:
            original_partitions = get_shuffle_partitions(self.spark)
            self.spark.conf.set(
                SHUFFLE_PARTITIONS_KEY, state_partitions or original_partitions
            )
            try:
                return writer.start()
            finally:
                self.spark.conf.set(SHUFFLE_PARTITIONS_KEY, original_partitions)

    def _take_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Spark commits a batch's state only when its rows are consumed, so evaluate it exactly once even if it
        # was already written to the tables. Version 0 is reserved for a table's initial load.
        self.store(checkpoint(batch), batch_id + 1)


def replay(
    job: StreamJob,
    *feeds: DataFrame,
    arrived_at: str | None,
    num_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay stored ``feeds`` through a new ``job`` in arrival order, and return its result.

    Each feed is split into ``num_batches`` by the timestamp column ``arrived_at``. Batches are moved to an inbox
    folder one at a time; for each, the job resumes from its checkpoint, processes the new data and stops.
    """
    spark = job.spark
    folders = [new_scratch_path(spark, "feed") for _ in feeds]

    def stage_feed(feed: DataFrame, folder: str) -> list[str]:
        batched_feed = feed.withColumn(
            "delivery", assign_arrival_batch(feed, arrived_at, num_batches)
        )
        batched_feed.write.parquet(f"{folder}/pending", partitionBy="delivery")
        make_folder(spark, f"{folder}/inbox")
        return list_names(spark, f"{folder}/pending")

    pending = run_concurrently(
        spark,
        *[partial(stage_feed, feed, folder) for feed, folder in zip(feeds, folders)],
    )
    streams = [
        read_inbox(spark, f"{folder}/inbox", feed.schema)
        for feed, folder in zip(feeds, folders)
    ]
    # Adaptive query execution cannot coalesce state partitions, and each writes files in every batch, so
    # scale their count to the input size.
    state_partitions = min(
        get_shuffle_partitions(spark),
        2 + 2 * sum(feed.rdd.getNumPartitions() for feed in feeds),
    )
    for batch_index in range(num_batches):
        partition_name = f"delivery={batch_index}"
        ready_folders = [
            folder for folder, names in zip(folders, pending) if partition_name in names
        ]
        for folder in ready_folders:
            rename(
                spark,
                f"{folder}/pending/{partition_name}",
                f"{folder}/inbox/{batch_index}",
            )
        if ready_folders:
            job.start(*streams, state_partitions=state_partitions).awaitTermination()
    return job.result()
