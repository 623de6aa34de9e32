"""Change data capture by diffing two full extracts, for sources without a change feed."""

import math
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitegauge.operators.lookup import SelectiveLookup
from sitegauge.operators.skew import SPLITS_PER_TASK, has_skewed_key
from sitegauge.storage import materialize_with_metrics, observe_metrics

# Target rows per task for the checksum and value comparison stages. Each task holds its rows in memory.
SUMMED_ROWS_PER_TASK = 1_000_000
COMPARED_ROWS_PER_TASK = 100_000


def diff_extracts(
    old: DataFrame,
    new: DataFrame,
    key: str,
    store_changes: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return ``op``, ``old_rows``, ``new_rows`` and ``changed_columns`` per ``key`` whose values or row count differ.

    ``op`` is ``I``, ``D`` or ``U``; for updates, ``changed_columns`` lists the columns whose distinct values differ.
    Values are compared exactly, null and NaN each equal themselves, and rows with a null key are ignored.
    Only counts and a checksum per key are shuffled; full rows are compared only for updated keys.

    ``store_changes`` writes the output of :func:`build_change_table` and returns the stored table. The new rows of
    the updated keys are then read from that table, which saves a scan of ``new``.
    """
    value_columns = [name for name in old.columns if name != key]
    combined = _union_with_sign(old, new).dropna(subset=key)
    # xxhash64 skips nulls, so include a null flag for each column.
    row_hashes = combined.select(
        key,
        "_sign",
        F.xxhash64(*map(F.isnull, value_columns), *value_columns).alias("_digest"),
    )
    row_count, is_skewed = _get_size_and_skew(combined, key)
    if not is_skewed:
        # Map-side aggregation would not reduce the shuffle, and would hold every key of an input split in memory.
        row_hashes = row_hashes.repartition(
            _compute_num_partitions(combined, row_count, SUMMED_ROWS_PER_TASK), key
        )
    checksum_diff = F.expr(
        "sum(_sign * cast(_digest AS decimal(20, 0))) AS _difference"
    )
    row_counts = F.expr("count_if(_sign < 0) AS old_rows"), F.expr(
        "count_if(_sign > 0) AS new_rows"
    )
    op = F.expr(
        "CASE WHEN old_rows = 0 THEN 'I' WHEN new_rows = 0 THEN 'D' ELSE 'U' END AS op"
    )
    changed_keys, metrics = materialize_with_metrics(
        row_hashes.groupBy(key)
        .agg(checksum_diff, *row_counts)
        .filter("_difference <> 0")
        .select(key, op, "old_rows", "new_rows"),
        total=F.expr("coalesce(sum(if(op = 'U', old_rows + new_rows, 0)), 0)"),
        largest=F.expr("coalesce(max(if(op = 'U', old_rows + new_rows, 0)), 0)"),
    )

    updated_keys = SelectiveLookup(changed_keys.filter("op = 'U'").select(key), [key])
    if store_changes is None:
        updated = updated_keys.join(combined, "left_semi")
    else:
        new_rows = (
            store_changes(build_change_table(changed_keys, new, key))
            .filter("op = 'U'")
            .drop("op")
        )
        updated = _union_with_sign(
            updated_keys.join(old.dropna(subset=key), "left_semi"), new_rows
        )
    num_partitions = _compute_num_partitions(
        combined, metrics["total"], COMPARED_ROWS_PER_TASK
    )
    # If no key is skewed, both aggregations below reuse a single shuffle by key.
    is_balanced = (
        metrics["largest"] * SPLITS_PER_TASK * num_partitions <= metrics["total"]
    )
    updated = (
        updated.repartition(num_partitions, key)
        if is_balanced
        else updated.repartition(num_partitions)
    )

    # Explode each row into one entry for the row count (null index) and one entry per column value.
    column_index = F.explode(F.lit([None, *range(len(value_columns))])).alias("_place")
    masked_values = [
        F.when(F.col("_place") == index, F.col(name))
        for index, name in enumerate(value_columns)
    ]
    value_counts = (
        updated.select("*", column_index)
        .groupBy(key, "_place", *masked_values)
        .agg(*row_counts)
    )
    summary = value_counts.groupBy(key).agg(
        *[
            F.expr(f"sum(if(_place IS NULL, {side}, 0)) AS {side}")
            for side in ("old_rows", "new_rows")
        ],
        F.expr(
            "sort_array(collect_set(if(old_rows = 0 OR new_rows = 0, _place, NULL))) AS _places"
        ),
    )
    changed_columns = F.array_join(
        F.transform("_places", lambda index: F.lit(value_columns)[index]), ","
    )
    updates = summary.select(
        key, op, "old_rows", "new_rows", changed_columns.alias("changed_columns")
    )
    return updates.unionByName(
        changed_keys.filter("op <> 'U'"), allowMissingColumns=True
    )


def _union_with_sign(old: DataFrame, new: DataFrame) -> DataFrame:
    return old.withColumn("_sign", F.lit(-1)).unionByName(
        new.withColumn("_sign", F.lit(1))
    )


def _get_size_and_skew(df: DataFrame, key: str) -> tuple[int, bool]:
    """Return the row count of ``df`` and whether ``key`` is skewed, using one scan of that column."""
    keys, observation = observe_metrics(df.select(key))
    is_skewed = has_skewed_key(keys, [key])
    try:
        return observation.get["row_count"], is_skewed
    except Py4JJavaError:
        # A tiny input may give an empty sample. Spark then prunes that stage from the plan, along with its metric.
        return df.count(), is_skewed


def _compute_num_partitions(df: DataFrame, row_count: int, rows_per_task: int) -> int:
    return max(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(row_count / rows_per_task),
    )


def build_change_table(changed_keys: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Return each changed key's ``op`` with all its new rows; a deleted key gets one row with null values."""
    ops = SelectiveLookup(changed_keys.select(key, "op"), [key])
    return ops.join(new).unionByName(
        ops.rows.filter("op = 'D'"), allowMissingColumns=True
    )


def apply_change_table(old: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Rebuild the new extract from ``old`` and :func:`build_change_table` output. Null-key rows are unchanged."""
    unchanged = SelectiveLookup(changes.select(key).distinct(), [key]).join(
        old, "left_anti"
    )
    return changes.filter("op <> 'D'").select(*old.columns).unionByName(unchanged)
