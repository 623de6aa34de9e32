"""Streaming jobs on the order change feed: ingestion, open order backlog, and lead times."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitegauge.functions.numbers import CENT_PARTS, split_cents, from_cents
from sitegauge.operators.changes import (
    CHANGE_METADATA_SCHEMA,
    CHANGE_ORDER,
    NOT_DELETED,
)
from sitegauge.operators.facts import build_order_facts
from sitegauge.operators.lookup import Lookup
from sitegauge.quality.checks import NEGATIVE_COST
from sitegauge.session import run_concurrently
from sitegauge.sinks.keyed_table import APPENDS_BEFORE_COMPACTION
from sitegauge.sources.tables import SCHEMAS, read_table, read_tables
from sitegauge.storage import checkpoint, new_scratch_path
from sitegauge.streaming.job import StreamJob, replay

CHANGE_STATUS = f"""CASE WHEN (op IN ('I', 'U', 'D')) IS NOT TRUE THEN 'bad_op'
                         WHEN order_id IS NULL THEN 'null_id'
                         WHEN op = 'D' THEN 'accepted'
                         WHEN created_ts IS NULL THEN 'bad_created'
                         WHEN {NEGATIVE_COST} THEN 'negative_cost'
                         ELSE 'accepted' END"""


class ChangeIngest(StreamJob):
    """Deduplicates order changes and writes each to ``accepted`` (typed) or ``quarantine`` (with its raw values)."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        timestamps_ddl = "created_ts timestamp_ntz, completed_ts timestamp_ntz"
        change_ddl = "change_id bigint, order_id bigint, op string, changed_at timestamp_ntz, site string"
        self.accepted = self.table(
            "accepted", f"{change_ddl}, {timestamps_ddl}, cost double, status string"
        )
        self.quarantine = self.table(
            "quarantine", f"{SCHEMAS['order_changes']}, {timestamps_ddl}, status string"
        )

    def transform(self, changes: DataFrame) -> DataFrame:
        return build_order_facts(changes.dropDuplicates(["change_id"])).withColumn(
            "status", F.expr(CHANGE_STATUS)
        )

    def store(self, batch: DataFrame, version: int) -> None:
        run_concurrently(
            self.spark,
            partial(self.accepted.append, batch.filter("status = 'accepted'"), version),
            partial(
                self.quarantine.append, batch.filter("status <> 'accepted'"), version
            ),
        )

    def result(self) -> DataFrame:
        accepted = self.accepted.read()
        return accepted.union(self.quarantine.read().select(*accepted.columns))


class OpenBacklog(StreamJob):
    """Maintains a view of open orders per site, handling completions, reopenings, transfers and deletes.

    Only open orders are loaded from the initial snapshot, since each change contains the full row. Each batch adds
    opened orders to the view and subtracts closed ones. When a site's oldest order closes, its minimum creation time
    must be recomputed, so a journal of count deltas per site and creation time is read for the affected sites only.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        site_created_ddl = "site string, created_ts timestamp_ntz"
        order_ddl = (
            f"order_id bigint, {site_created_ddl}, cents double, is_open boolean"
        )
        cents_ddl = ", ".join(f"{part} double" for part in CENT_PARTS)
        self.orders = self.table(
            "orders", f"{order_ddl}, {CHANGE_METADATA_SCHEMA}", ["order_id"]
        )
        self.journal = self.table(
            "journal", f"{site_created_ddl}, open_count bigint", sorted_by=["site"]
        )
        self.view = self.table(
            "view",
            f"{site_created_ddl}, open_count bigint, priced_count bigint, {cents_ddl}",
        )

    def load(self, orders: DataFrame) -> None:
        """Initialize the tables from a snapshot of orders, unless already initialized."""
        self.orders.replace(self.transform(orders).filter("is_open"), version=0)
        if not self.view.has(0):
            self._book(self.orders.read().withColumn("sign", F.lit(1)), version=0)

    def transform(self, changes: DataFrame) -> DataFrame:
        return build_order_facts(changes).withColumn(
            "is_open", F.expr("site IS NOT NULL AND completed_ts IS NULL")
        )

    def store(self, batch: DataFrame, version: int) -> None:
        self.orders.upsert_latest(batch, CHANGE_ORDER, version)
        self._book(self.orders.effect_of(version), version)

    def result(self) -> DataFrame:
        cents = F.expr(f"if(priced_count > 0, {' + '.join(CENT_PARTS)}, 0)")
        oldest_created = F.col("created_ts").alias("oldest_created")
        return self.view.read().select(
            "site", "open_count", from_cents(cents).alias("open_cost"), oldest_created
        )

    def _book(self, changes: DataFrame, version: int) -> None:
        """Apply order additions and retractions, as indicated by ``sign``, to the journal and the view."""
        measures = {
            "open_count": F.lit(1),
            "priced_count": F.isnotnull("cents").cast("int"),
            **split_cents(F.col("cents")),
        }
        sums = [
            F.zeroifnull(F.sum(F.col("sign") * measure)).alias(name)
            for name, measure in measures.items()
        ]
        deltas = checkpoint(
            changes.filter(f"is_open AND {NOT_DELETED}")
            .groupBy("site", "created_ts")
            .agg(*sums)
        )
        self.journal.append(deltas.filter("open_count <> 0"), version)
        self.journal.compact(APPENDS_BEFORE_COMPACTION)

        closed = deltas.filter("open_count < 0").selectExpr(
            "site", "created_ts", "true AS lost_oldest"
        )
        previous_view = checkpoint(
            self.view.read(before=version).join(closed, ["site", "created_ts"], "left")
        )
        history = self.journal.rows_with(
            previous_view.filter("lost_oldest").select("site")
        )
        open_counts = history.groupBy("site", "created_ts").agg(
            F.sum("open_count").alias("left_open")
        )
        updated_view = (
            previous_view.withColumn(
                "created_ts", F.expr("if(lost_oldest, NULL, created_ts)")
            )
            .unionByName(
                deltas.withColumn(
                    "created_ts", F.expr("if(open_count > 0, created_ts, NULL)")
                ),
                True,
            )
            .unionByName(open_counts.filter("left_open > 0"), True)
            .groupBy("site")
            .agg(
                F.min("created_ts").alias("created_ts"),
                *[F.sum(name).alias(name) for name in measures],
            )
        )
        self.view.replace(updated_view.filter("open_count > 0"), version)


class OrderCompletions(StreamJob):
    """Matches each order's first insert with the first completion event at or after it.

    A late insert can make an earlier completion event eligible, so all inserts and completion events are retained.
    Matches are recomputed only for the orders in each batch.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        milestone_ddl = f"order_id bigint, {CHANGE_METADATA_SCHEMA}, is_report boolean, site string, lead_days bigint"
        match_ddl = "order_id bigint, site string, entered_at timestamp_ntz, reported_at timestamp_ntz, lead_days bigint"
        self.milestones = self.table(
            "milestones", milestone_ddl, sorted_by=["order_id"]
        )
        self.matches = self.table("matches", match_ddl, ["order_id"])

    def transform(self, changes: DataFrame) -> DataFrame:
        facts = build_order_facts(
            changes.filter(f"order_id IS NOT NULL AND {NOT_DELETED}")
        )
        return facts.withColumn("is_report", F.col("completed_ts").isNotNull()).filter(
            "op = 'I' OR is_report"
        )

    def store(self, batch: DataFrame, version: int) -> None:
        self.milestones.append(batch, version)
        self.milestones.compact(APPENDS_BEFORE_COMPACTION)
        milestones = checkpoint(self.milestones.rows_with(batch.select("order_id")))
        sort_key = F.struct(*CHANGE_ORDER)
        inserts = milestones.filter("op = 'I'")
        first_inserts = Lookup(
            inserts.groupBy("order_id").agg(F.min(sort_key).alias("entry")),
            ["order_id"],
        )
        matches = (
            first_inserts.join(milestones.filter("is_report"))
            .filter(sort_key >= F.col("entry"))
            .groupBy("order_id", F.col("entry.changed_at").alias("entered_at"))
            .agg(F.min(F.struct(*CHANGE_ORDER, "site", "lead_days")).alias("report"))
            .selectExpr(
                "order_id", "entered_at", "report.*", "report.changed_at AS reported_at"
            )
        )
        self.matches.upsert(matches, version)

    def result(self) -> DataFrame:
        return self.matches.read()


def change_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the order change stream exactly once, parsing dates and quarantining invalid changes."""
    job = ChangeIngest(spark, new_scratch_path(spark, "change-ingest"))
    return replay(
        job, read_table(spark, data_dir, "order_changes"), arrived_at="received_at"
    )


def open_backlog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the order changes into a live view of each site's open orders, and return it."""
    orders, changes = read_tables(spark, data_dir, "work_orders", "order_changes")
    job = OpenBacklog(spark, new_scratch_path(spark, "open-backlog"))
    job.load(orders)
    return replay(job, changes, arrived_at="received_at")


def order_completions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the order changes and match each new order with its first completion event."""
    job = OrderCompletions(spark, new_scratch_path(spark, "order-completions"))
    return replay(
        job, read_table(spark, data_dir, "order_changes"), arrived_at="received_at"
    )
