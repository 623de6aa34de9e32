"""Change data capture (CDC): applying inserts, updates and deletes to a table.

Each change carries the full after-image of its row. Changes to a key are applied in order of ``changed_at``, then
``change_id``, regardless of arrival order. Changes with a null key are ignored.
"""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitegauge.functions.dates import time_literal
from sitegauge.operators.lookup import SelectiveLookup
from sitegauge.operators.ordered import last_row_per_key
from sitegauge.storage import checkpoint

CHANGE_ORDER = ("changed_at", "change_id")

# Metadata stored with each row about the change that wrote it. Deleted keys are kept as tombstones (op D), so
# a late-arriving older change cannot reinsert them.
CHANGE_METADATA_SCHEMA = "op string, changed_at timestamp_ntz, change_id bigint"
NOT_DELETED = "NOT op <=> 'D'"

# Default number of batches for replaying a stored change feed.
REPLAY_BATCHES = 3


def apply_changes_with_history(
    rows: DataFrame, changes: DataFrame, key: str
) -> DataFrame:
    """Return the rows before and after ``changes`` in one scan, flagged ``is_original`` and ``is_current``.

    The latest change for a key replaces all its rows with a single row, or deletes them if its op is ``D``.
    """
    keyed_changes = changes.filter(F.col(key).isNotNull()).select(
        *rows.columns, "op", *CHANGE_ORDER
    )
    latest = checkpoint(last_row_per_key(keyed_changes, [key], CHANGE_ORDER))
    original = SelectiveLookup(latest.selectExpr(key, "true AS _changed"), [key]).join(
        rows, "left"
    )
    upserts = latest.filter(NOT_DELETED).selectExpr(
        *rows.columns, "false AS is_original", "true AS is_current"
    )
    return upserts.union(original.selectExpr(*rows.columns, "true", "_changed IS NULL"))


def apply_changes(rows: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Return ``rows`` with ``changes`` applied; see :func:`apply_changes_with_history`."""
    return (
        apply_changes_with_history(rows, changes, key)
        .filter("is_current")
        .select(*rows.columns)
    )


def update_where(
    rows: DataFrame, condition: Column, column: str, value: Column
) -> DataFrame:
    """Set ``column`` to ``value`` on rows matching ``condition``, and flag them with ``was_updated``."""
    flagged = rows.withColumn("was_updated", condition.eqNullSafe(True))
    return flagged.withColumn(
        column, F.when(F.col("was_updated"), value).otherwise(F.col(column))
    )


def assign_arrival_batch(
    rows: DataFrame, arrival_column: str | None, batches: int
) -> Column:
    """Return a zero-based batch number per row by splitting ``arrival_column`` into equal intervals, oldest first.

    If ``arrival_column`` is None, rows are assigned to batches by a hash of all their columns.
    """
    if arrival_column is None:
        return F.pmod(F.xxhash64(*rows.columns), batches)
    return sum(
        (
            flag.cast("int")
            for flag in _build_span_start_flags(rows, arrival_column, batches)
        ),
        F.lit(0),
    )


def in_arrival_batches(
    changes: DataFrame, batches: int = REPLAY_BATCHES
) -> list[DataFrame]:
    """Split a stored change feed into equal ``received_at`` intervals. Each batch scans only its own interval."""
    start_flags = [
        F.lit(True),
        *_build_span_start_flags(changes, "received_at", batches),
        F.lit(False),
    ]
    return [
        changes.filter(started & ~next_started)
        for started, next_started in pairwise(start_flags)
    ]


def _build_span_start_flags(
    rows: DataFrame, arrival_column: str, num_spans: int
) -> list[Column]:
    """Return a predicate for each interval after the first, true for rows that arrived at or after its start."""
    min_ts, max_ts = rows.agg(F.min(arrival_column), F.max(arrival_column)).first()
    if min_ts == max_ts:
        return [F.lit(False)] * (num_spans - 1)
    return [
        F.col(arrival_column)
        >= time_literal(min_ts + (max_ts - min_ts) * i / num_spans)
        for i in range(1, num_spans)
    ]
