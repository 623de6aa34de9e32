"""Group aggregation and duplicate key detection for data with heavily skewed keys."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitegauge.llm.steps import build_compact_lookup

# Groups with more rows than this are never shuffled to a single task.
LARGEST_GATHERED_GROUP = 256

SALTED_KEY_SCHEMA = "salted_key bigint, salt int, repeated boolean"


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], salt: Column, **aggregates: Column
) -> DataFrame:
    """Add per-group ``aggregates`` to each row, like a window aggregation. The ``keys`` must not be null.

    Large groups use partial aggregation and a lookup join, and their rows are distributed by ``salt``, which
    must vary within a group. ``df`` is scanned twice.
    """
    group_stats = df.groupBy(*keys).agg(
        F.count("*").alias("_rows"), _named_struct(aggregates).alias("_totals")
    )
    large_groups = build_compact_lookup(
        group_stats.where(F.col("_rows") > LARGEST_GATHERED_GROUP).drop("_rows"), keys
    )
    window = Window.partitionBy(*keys, F.when(F.isnotnull("_totals"), salt))
    columns = {
        name: F.coalesce(F.col("_totals")[name], agg.over(window))
        for name, agg in aggregates.items()
    }
    return large_groups.join(df, "left").withColumns(columns).drop("_totals")


def _named_struct(columns: dict[str, Column]) -> Column:
    return F.struct(*[column.alias(name) for name, column in columns.items()])


def build_keyed_batch(
    keys: np.ndarray, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    """Build a batch with the :data:`SALTED_KEY_SCHEMA` columns for the 64-bit ``keys``, followed by ``columns``.

    A key repeated within the batch is a known duplicate, so :func:`filter_to_duplicate_keys` only needs to match
    its first row against other batches. The rest are salted, so no task gets more than one row per key per batch.
    """
    codes, _ = pd.factorize(keys)
    is_first = np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
    salts = np.where(is_first, 0, np.arange(len(keys), dtype=np.int32))
    return pa.record_batch(
        {
            "salted_key": keys.view(np.int64) ^ salts,
            "salt": salts,
            "repeated": np.bincount(codes)[codes] > 1,
            **columns,
        }
    )


def filter_to_duplicate_keys(df: DataFrame) -> DataFrame:
    """Filter rows from :func:`build_keyed_batch` to those whose ``key`` occurs more than once."""
    # The key and salt are combined into one column because Spark sorts a single number much faster than a pair.
    with_counts = df.withColumn(
        "_met", F.count("*").over(Window.partitionBy("salted_key"))
    )
    duplicates = with_counts.where("repeated OR _met > 1").withColumn(
        "key", F.expr("salted_key ^ salt")
    )
    return duplicates.drop("salted_key", "salt", "repeated", "_met")
