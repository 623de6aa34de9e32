"""Skew-resistant running aggregates and ranking per key.

A window partitioned by site or order id is bottlenecked by its largest key. Instead, rows are
range-partitioned into evenly sized blocks by key and sort order. Windows run within each block, and only
per-block aggregates are carried over between the blocks of a key.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from sitegauge.storage import materialize

BLOCK_COLUMN = "_block"

# F.asc or F.desc.
SortDirection = Callable[[str], Column]


class MergeableAggregate(NamedTuple):
    """An aggregate over ``value`` whose partial results can be re-aggregated or merged pairwise."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def total(value: Column | str) -> MergeableAggregate:
    """Return a mergeable sum of ``value`` (0 for empty input)."""
    return MergeableAggregate(
        value, F.sum, lambda left, right: F.zeroifnull(left) + F.zeroifnull(right)
    )


def min_aggregate(value: Column | str) -> MergeableAggregate:
    """Return a mergeable minimum (null for empty input). Equals ``lead`` over following rows of the sort column."""
    return MergeableAggregate(value, F.min, F.least)


def max_aggregate(value: Column | str) -> MergeableAggregate:
    """Return a mergeable maximum (null for empty input). Equals ``lag`` over preceding rows of the sort column."""
    return MergeableAggregate(value, F.max, F.greatest)


def assign_range_blocks(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Range-partition ``df`` by ``keys`` and ``order_by`` into evenly sized, consecutively numbered blocks.

    Materializing the result freezes the sampled range bounds, so all readers and retries see the same blocks.
    """
    return materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            BLOCK_COLUMN, F.spark_partition_id()
        )
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    before: Mapping[str, MergeableAggregate] | None = None,
    after: Mapping[str, MergeableAggregate] | None = None,
    split: bool = True,
) -> DataFrame:
    """Add running aggregates per key over the rows strictly ``before`` or ``after`` the current row.

    ``keys`` and ``order_by`` together must uniquely identify a row. If no key is skewed, pass ``split=False``
    to save a shuffle and a write.
    """
    aggs = {name: (agg, F.asc) for name, agg in (before or {}).items()}
    aggs |= {name: (agg, F.desc) for name, agg in (after or {}).items()}
    if split:
        partition_by, source = [*keys, BLOCK_COLUMN], _with_block_carryover(
            assign_range_blocks(df, keys, order_by), keys, aggs
        )
    else:
        partition_by, source = keys, df

    def build_running_column(name: str) -> Column:
        agg, direction = aggs[name]
        local_result = agg.aggregate(agg.value).over(
            _build_preceding_window(partition_by, order_by, direction)
        )
        return agg.combine(
            local_result, F.col(f"_carried_{name}") if split else F.lit(None)
        ).alias(name)

    return source.select(*df.columns, *map(build_running_column, aggs))


def _build_preceding_window(
    partition_by: Sequence[str], order_by: Sequence[str], direction: SortDirection
) -> WindowSpec:
    return (
        Window.partitionBy(*partition_by)
        .orderBy(*map(direction, order_by))
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _with_block_carryover(
    blocks: DataFrame,
    keys: Sequence[str],
    aggs: Mapping[str, tuple[MergeableAggregate, SortDirection]],
) -> DataFrame:
    """Add ``_carried_<name>`` for each aggregate, computed over the key's preceding blocks in its sort direction."""
    # A key can only span blocks if it is the first key of one, so both broadcasts have at most two rows per block.
    keyed = blocks.withColumn("_key", F.struct(*keys))
    boundary_keys = (
        keyed.groupBy(BLOCK_COLUMN).agg(F.min("_key").alias("_key")).drop(BLOCK_COLUMN)
    )
    block_summaries = (
        keyed.join(F.broadcast(boundary_keys), "_key", "left_semi")
        .groupBy("_key", BLOCK_COLUMN)
        .agg(*[agg.aggregate(agg.value).alias(name) for name, (agg, _) in aggs.items()])
    )
    carryover = [
        agg.aggregate(name)
        .over(_build_preceding_window(["_key"], [BLOCK_COLUMN], direction))
        .alias(f"_carried_{name}")
        for name, (agg, direction) in aggs.items()
    ]
    return keyed.join(
        F.broadcast(block_summaries.select("_key", BLOCK_COLUMN, *carryover)),
        ["_key", BLOCK_COLUMN],
        "left",
    )


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key, with their 1-based rank in ``place``.

    Spark plans a filter on ``row_number`` as a partial ``WindowGroupLimit`` before the shuffle, so each
    task emits at most ``n`` rows per key, regardless of skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(f"place <= {n}")


def last_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key according to ``order_by``, using partial aggregation before the shuffle."""
    value_columns = [name for name in df.columns if name not in (*keys, *order_by)]
    latest = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *value_columns)).alias("_last")
    )
    return latest.select(*keys, "_last.*").select(*df.columns)
