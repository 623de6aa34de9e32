"""Data quality and stalled lot alerts from the change streams."""

import logging
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitegauge.functions.dates import time_literal
from sitegauge.operators.changes import (
    CHANGE_METADATA_SCHEMA,
    CHANGE_ORDER,
    NOT_DELETED,
)
from sitegauge.quality.checks import NEGATIVE_COST, PERCENT_OUT_OF_RANGE
from sitegauge.session import run_concurrently
from sitegauge.sinks.keyed_table import APPENDS_BEFORE_COMPACTION
from sitegauge.sources.tables import read_table, read_tables
from sitegauge.storage import checkpoint, new_scratch_path
from sitegauge.streaming.job import StreamJob, replay

log = logging.getLogger(__name__)


class QualityMonitor(StreamJob):
    """Counts invalid changes per feed in 24-hour windows sliding by 6 hours; alerts on rates above ``1 / one_in``."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str, one_in: int = 50) -> None:
        super().__init__(spark, folder)
        self.one_in = one_in
        counts_ddl = "change_count bigint, null_ids bigint, null_starts bigint, bad_values bigint, bad_count bigint"
        schema = f"feed string, window_start timestamp_ntz, {counts_ddl}, alert boolean"
        self.windows = self.table("windows", schema, ["feed", "window_start"])

    def transform(self, order_changes: DataFrame, lot_changes: DataFrame) -> DataFrame:
        def flag_violations(
            changes: DataFrame,
            feed: str,
            key_col: str,
            start_col: str,
            invalid_sql: str,
        ) -> DataFrame:
            return changes.filter(NOT_DELETED).selectExpr(
                f"'{feed}' AS feed",
                *CHANGE_ORDER,
                f"{key_col} IS NULL AS null_id",
                f"{start_col} IS NULL AS null_start",
                f"{invalid_sql} AS bad_value",
            )

        return (
            flag_violations(
                order_changes, "order_changes", "order_id", "created_at", NEGATIVE_COST
            )
            .union(
                flag_violations(
                    lot_changes,
                    "lot_changes",
                    "prod_id",
                    "start_date",
                    PERCENT_OUT_OF_RANGE,
                )
            )
            .dropDuplicates(["feed", "change_id"])
            .groupBy("feed", F.window("changed_at", "24 hours", "6 hours"))
            .agg(
                F.count("*").alias("change_count"),
                F.count_if("null_id").alias("null_ids"),
                F.count_if("null_start").alias("null_starts"),
                F.count_if("bad_value").alias("bad_values"),
                F.expr("count_if(null_id OR null_start OR bad_value) AS bad_count"),
            )
            .selectExpr(
                "*",
                "window.start AS window_start",
                f"{self.one_in} * bad_count > change_count AS alert",
            )
        )

    def store(self, batch: DataFrame, version: int) -> None:
        self.windows.upsert(batch, version)
        alert_count = batch.filter("alert").count()
        if alert_count:
            log.warning(
                "Data quality: too many bad changes in %d periods; see %s",
                alert_count,
                self.windows.path,
            )

    def result(self) -> DataFrame:
        return self.windows.read()


class StalledLots(StreamJob):
    """Alerts on unfinished lots that have no changes for more than ``silent_days``.

    Event time is bucketed into spans of that length. A longer gap cannot fit inside one span, so the state only
    needs a lot's first and last change per span, however often it changes. A late change updates its span and
    retracts the alert for any gap that it closes.

    Each batch evaluates only the lots it contains and those whose deadline has just passed in event time.
    """

    output_mode = "update"

    # Changes with a null ID also advance event time; they are grouped as a single unidentified lot.
    LOT = ("prod_id", "is_identified")

    def __init__(self, spark: SparkSession, folder: str, silent_days: int = 14) -> None:
        super().__init__(spark, folder)
        self.silent_days = silent_days
        state_ddl = "site string, percent_complete bigint"
        span_ddl = f"is_identified boolean, prod_id bigint, span bigint, first_at timestamp_ntz, {CHANGE_METADATA_SCHEMA}, {state_ddl}"
        alert_ddl = (
            f"change_id bigint, prod_id bigint, {state_ddl}, silent_since timestamp_ntz"
        )
        outcome_ddl = "resumed_at timestamp_ntz, is_alert boolean"
        self.spans = self.table(
            "spans", f"{span_ddl}, {outcome_ddl}", [*self.LOT, "span"]
        )
        self.alerts = self.table(
            "alerts", f"{alert_ddl}, {outcome_ddl}, span bigint", ["prod_id", "span"]
        )
        self.deadlines = self.table(
            "deadlines",
            "deadline timestamp_ntz, prod_id bigint",
            sorted_by=["deadline"],
        )
        self.clock = self.table("clock", "changed_at timestamp_ntz")

    def transform(self, changes: DataFrame) -> DataFrame:
        latest_change = F.max(F.struct(*CHANGE_ORDER, "op", "site", "percent_complete"))
        return (
            changes.groupBy(
                F.expr("prod_id IS NOT NULL AS is_identified"),
                F.expr("coalesce(prod_id, 0) AS prod_id"),
                F.expr(
                    f"floor(unix_date(date(changed_at)) / {self.silent_days}) AS span"
                ),
            )
            .agg(F.min("changed_at").alias("first_at"), latest_change.alias("last"))
            .select(*self.spans.keys, "first_at", "last.*")
        )

    def store(self, batch: DataFrame, version: int) -> None:
        clock = self.clock.read(before=version)
        times = clock.selectExpr("changed_at", "changed_at AS earlier").unionByName(
            batch.select("changed_at"), True
        )
        previous_time, event_time = times.agg(
            F.max("earlier"), F.max("changed_at")
        ).first()
        if event_time is None:
            return
        expired = self.deadlines.read(before=version).filter(
            F.col("deadline") < time_literal(event_time)
        )
        expired = expired.filter(
            F.col("deadline") >= time_literal(previous_time or event_time)
        ).selectExpr("prod_id", "true")
        stored_spans = self.spans.rows_with(
            batch.select(*self.LOT).union(expired), before=version
        )
        changed_spans = checkpoint(
            self._changed_spans(stored_spans, batch, time_literal(event_time))
        )

        alerts = changed_spans.filter("is_alert OR was_alert").withColumnRenamed(
            "changed_at", "silent_since"
        )
        pending_deadlines = changed_spans.filter(
            "deadline IS NOT NULL AND resumed_at IS NULL AND NOT is_alert"
        )
        run_concurrently(
            self.spark,
            partial(self.spans.upsert, changed_spans, version),
            partial(self.alerts.upsert, alerts, version),
            partial(self.deadlines.append, pending_deadlines, version),
            partial(
                self.clock.replace,
                self.spark.range(1).select(
                    time_literal(event_time).alias("changed_at")
                ),
                version,
            ),
        )
        self.deadlines.compact(APPENDS_BEFORE_COMPACTION)

    def result(self) -> DataFrame:
        return (
            self.alerts.read()
            .filter("is_alert")
            .select(*self.alerts.schema.names)
            .drop("is_alert", "span")
        )

    def _changed_spans(
        self, stored_spans: DataFrame, batch: DataFrame, event_time: Column
    ) -> DataFrame:
        """Return the spans in ``batch``, plus any ``stored_spans`` whose ``resumed_at`` or ``is_alert`` has changed."""
        combined = stored_spans.withColumn("is_new", F.lit(False)).unionByName(
            batch.withColumn("is_new", F.lit(True)), True
        )
        value_cols = [name for name in batch.columns if name not in self.spans.keys]
        is_unfinished = f"is_identified AND {NOT_DELETED} AND percent_complete < 100"
        return (
            combined.repartition(*self.LOT)
            .groupBy(*self.spans.keys)
            .agg(
                F.max(F.struct("is_new", *value_cols)).alias("latest"),
                F.max("resumed_at").alias("was_resumed_at"),
                F.max("is_alert").alias("was_alert"),
            )
            .select(*self.spans.keys, "latest.*", "was_resumed_at", "was_alert")
            .withColumn(
                "resumed_at",
                F.lead("first_at").over(Window.partitionBy(*self.LOT).orderBy("span")),
            )
            .withColumn(
                "deadline",
                F.expr(
                    f"if({is_unfinished}, changed_at + INTERVAL {self.silent_days} DAYS, NULL)"
                ),
            )
            .withColumn(
                "is_alert",
                (F.coalesce("resumed_at", event_time) > F.col("deadline")).eqNullSafe(
                    True
                ),
            )
            .filter(
                "is_new OR is_alert <> was_alert OR NOT resumed_at <=> was_resumed_at"
            )
        )


def quality_monitor_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both change feeds through the quality monitor, and return its counts and alerts."""
    job = QualityMonitor(spark, new_scratch_path(spark, "quality-monitor"))
    return replay(
        job,
        *read_tables(spark, data_dir, "order_changes", "lot_changes"),
        arrived_at="received_at",
    )


def stalled_lots_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the lot changes and alert on unfinished lots that have no changes for more than 14 days."""
    job = StalledLots(spark, new_scratch_path(spark, "stalled-lots"))
    return replay(
        job, read_table(spark, data_dir, "lot_changes"), arrived_at="received_at"
    )
