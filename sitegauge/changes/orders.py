"""Upserts into the orders table and SCD Type 2 order history."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitegauge.functions.dates import add_days, format_date, time_literal
from sitegauge.operators.changes import (
    CHANGE_METADATA_SCHEMA,
    CHANGE_ORDER,
    NOT_DELETED,
    in_arrival_batches,
    update_where,
)
from sitegauge.operators.facts import as_timestamp
from sitegauge.operators.ordered import (
    with_running_aggregates,
    max_aggregate,
    min_aggregate,
    total,
)
from sitegauge.operators.skew import has_skewed_key
from sitegauge.sinks.files import write_and_read_back
from sitegauge.sinks.keyed_table import KeyedTable
from sitegauge.sources.tables import ORDERS_SCHEMA, read_orders, read_table, read_tables
from sitegauge.storage import new_scratch_path, observe_metrics

log = logging.getLogger(__name__)

ORDER_VALUE_COLUMNS = ("site", "created_at", "completed_at", "cost")


class OrdersTable:
    """The orders table at ``path``, initialized from an extract and updated by merging change batches."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = KeyedTable(
            spark, path, f"{ORDERS_SCHEMA}, {CHANGE_METADATA_SCHEMA}", ["order_id"]
        )

    def load(self, orders: DataFrame) -> None:
        """Initialize the table from an extract. No-op if already initialized."""
        self.table.replace(orders, version=0)

    def merge(self, changes: DataFrame, batch_no: int) -> None:
        """Upsert batch ``batch_no`` (1-based). Stale and redelivered changes have no effect."""
        self.table.upsert_latest(changes, CHANGE_ORDER, batch_no, keep_replaced=False)

    def current(self) -> DataFrame:
        """Return the current orders, excluding deleted ones."""
        return (
            self.table.read()
            .filter(NOT_DELETED)
            .select("order_id", *ORDER_VALUE_COLUMNS)
        )


def close_stale_orders(
    orders: DataFrame,
    created_before: datetime = datetime(2025, 1, 1),
    lead_days: int = 120,
) -> DataFrame:
    """Set null ``completed_at`` to the creation date plus ``lead_days`` for orders older than ``created_before``."""
    created_at = as_timestamp(orders, "created_at")
    is_stale = F.col("completed_at").isNull() & (
        created_at < time_literal(created_before)
    )
    return update_where(
        orders,
        is_stale,
        "completed_at",
        format_date(add_days(created_at, F.lit(lead_days))),
    )


def order_history(changes: DataFrame) -> DataFrame:
    """Return one row per order version (SCD Type 2), valid until the next change that modifies or deletes it."""
    keys = ["order_id"]
    changes = changes.filter("order_id IS NOT NULL").select(
        *keys, *CHANGE_ORDER, "op", *ORDER_VALUE_COLUMNS
    )
    is_skewed = has_skewed_key(changes, keys)
    # If no order id is skewed, deduplication and both windows reuse a single shuffle by order id.
    deduplicated = (changes if is_skewed else changes.repartition(*keys)).distinct()

    state = F.when(F.expr(NOT_DELETED), F.struct(*ORDER_VALUE_COLUMNS))
    previous_aggregate = {
        "previous": max_aggregate(F.struct(*CHANGE_ORDER, state.alias("state")))
    }
    with_previous = with_running_aggregates(
        deduplicated, keys, CHANGE_ORDER, before=previous_aggregate, split=is_skewed
    )
    versions = with_running_aggregates(
        with_previous.filter(~state.eqNullSafe(F.col("previous.state"))).drop(
            "previous"
        ),
        keys,
        CHANGE_ORDER,
        before={"earlier_versions": total(F.expr(f"int({NOT_DELETED})"))},
        after={"valid_to": min_aggregate("changed_at")},
        split=is_skewed,
    )
    return versions.filter(NOT_DELETED).selectExpr(
        "order_id",
        "earlier_versions + 1 AS version_no",
        *ORDER_VALUE_COLUMNS,
        "changed_at AS valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
    )


def orders_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the orders, upsert the change feed in batches by arrival time, and return the table."""
    orders, changes = read_tables(spark, data_dir, "work_orders", "order_changes")
    target = OrdersTable(spark, new_scratch_path(spark, "orders"))
    target.load(orders)
    for batch_no, batch in enumerate(in_arrival_batches(changes), 1):
        target.merge(batch, batch_no)
    return target.current()


def close_stale_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close orders left open for over a year, write the result and log how many were updated."""
    updated, observation = observe_metrics(
        close_stale_orders(read_orders(spark, data_dir)),
        closed=F.count_if("was_updated"),
    )
    result = write_and_read_back(updated, new_scratch_path(spark, "orders"))
    log.info("Closed %(closed)d of %(row_count)d orders", observation.get)
    return result


def order_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the order change feed as an SCD Type 2 history table with a validity period for each version."""
    return write_and_read_back(
        order_history(read_table(spark, data_dir, "order_changes")),
        new_scratch_path(spark, "order-history"),
    )
