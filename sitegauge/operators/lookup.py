"""Lookup joins between a large, possibly skewed table and a table with few rows per key."""

import math
from collections.abc import Sequence
from functools import cached_property, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from sitegauge.operators.skew import find_skewed_keys
from sitegauge.storage import checkpoint, checkpoint_with_metrics

BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024

# The Bloom filter is stored as one row per block. Each key sets one bit in every word of its block.
FILTER_WORDS = tuple(f"_filter_word_{number}" for number in range(8))
FILTER_BLOCK_BYTES = 32 + 8 * len(FILTER_WORDS)

# The false positive rate is about 1% at the target load and about 50% at the maximum load.
TARGET_KEYS_PER_BLOCK = 48
MAX_KEYS_PER_BLOCK = 160

# Types for which values that compare equal in a join always have the same hash.
BLOOM_FILTER_TYPES = (
    "tinyint",
    "smallint",
    "int",
    "bigint",
    "string",
    "binary",
    "date",
    "timestamp",
    "timestamp_ntz",
)


class Lookup:
    """A checkpointed lookup table that chooses a join strategy based on its measured size.

    The table is broadcast if it fits within :data:`BROADCAST_LIMIT_BYTES` and broadcast joins are enabled,
    which avoids shuffling the large side. Otherwise it uses a sort-merge join, salting skewed keys on the
    large side in proportion to their share of the rows.

    ``metrics`` are additional aggregates over ``df``; their values are available in :attr:`measured`.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], **metrics: Column) -> None:
        self.keys = list(keys)
        self.rows, self.measured = checkpoint_with_metrics(
            df, byte_count=_estimate_table_bytes(df), **metrics
        )

    @property
    def fits_broadcast(self) -> bool:
        """Whether this table is broadcast in joins."""
        return (
            self._may_broadcast and self.measured["byte_count"] <= BROADCAST_LIMIT_BYTES
        )

    @property
    def _may_broadcast(self) -> bool:
        return not self.rows.sparkSession.conf.get(
            "spark.sql.autoBroadcastJoinThreshold"
        ).startswith("-")

    def join(self, facts: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``facts`` to this table. ``how`` must be ``inner``, ``left``, ``left_semi`` or ``left_anti``."""
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(f"A lookup cannot be joined as {how!r}")
        if self.fits_broadcast:
            return facts.join(F.broadcast(self.rows), self.keys, how)
        return self._shuffled_join(facts, how)

    def _shuffled_join(self, facts: DataFrame, how: str) -> DataFrame:
        skewed_keys = find_skewed_keys(facts, self.keys)
        if skewed_keys is None:
            return facts.join(self.rows.hint("merge"), self.keys, how)
        return self._salted_join(facts, F.broadcast(skewed_keys), how)

    def _salted_join(
        self, facts: DataFrame, skewed_keys: DataFrame, how: str
    ) -> DataFrame:
        """Join with ``skewed_keys`` salted in ``facts`` and their lookup rows replicated once per salt value."""
        # Hashing the partition id spreads duplicate rows. Exclude doubles: salts must be deterministic across
        # task retries, and a recomputed floating-point sum may differ in its last digit.
        stable_columns = [
            name
            for name, dtype in facts.dtypes
            if "double" not in dtype and "map<" not in dtype
        ]
        row_hash = F.xxhash64(*stable_columns, F.spark_partition_id())
        # Null keys never match, so their rows can go to any partition.
        has_null_key = " OR ".join(f"`{key}` IS NULL" for key in self.keys)
        salted_facts = (
            facts.withColumn("_scatter", row_hash)
            .join(skewed_keys, self.keys, "left")
            .withColumn(
                "_salt",
                F.expr(
                    f"if({has_null_key}, _scatter, pmod(_scatter, coalesce(_parts, 1)))"
                ),
            )
            .drop("_scatter", "_parts")
        )
        salted_lookup = (
            self.rows.join(skewed_keys, self.keys, "left")
            .withColumn(
                "_salt", F.expr("explode(sequence(0L, coalesce(_parts, 1) - 1))")
            )
            .drop("_parts")
        )
        return salted_facts.join(
            salted_lookup.hint("merge"), [*self.keys, "_salt"], how
        ).drop("_salt")


class SelectiveLookup(Lookup):
    """A :class:`Lookup` that matches few fact rows, such as the changed ids of a stored table.

    If the table is too large to broadcast, a Bloom filter of its keys is broadcast instead, within the same size
    limit. Only fact rows that pass the filter are shuffled for the exact join. ``left`` and ``left_anti`` joins
    rescan the facts for the rejected rows, so the facts must be deterministic and should be cheap to read.
    """

    def _shuffled_join(self, facts: DataFrame, how: str) -> DataFrame:
        if not self._can_filter(facts):
            return super()._shuffled_join(facts, how)
        probed = facts.withColumn("_filter_block", self._block).join(
            F.broadcast(self._filter), "_filter_block", "left"
        )
        bits_set = [
            F.col(word).bitwiseAND(mask).eqNullSafe(mask)
            for word, mask in self._bits.items()
        ]
        may_match = reduce(and_, [*map(F.isnotnull, self.keys), *bits_set])
        joined = super()._shuffled_join(
            probed.filter(may_match).drop(*self._filter.columns), how
        )
        if how in ("inner", "left_semi"):
            return joined
        return joined.unionByName(
            probed.filter(~may_match).drop(*self._filter.columns),
            allowMissingColumns=True,
        )

    def _can_filter(self, facts: DataFrame) -> bool:
        key_types, fact_types = (
            [dtype for _, dtype in df.select(*self.keys).dtypes]
            for df in (self.rows, facts)
        )
        has_capacity = (
            0 < self.measured["row_count"] <= MAX_KEYS_PER_BLOCK * self._block_count
        )
        return (
            self._may_broadcast
            and has_capacity
            and key_types == fact_types
            and all(dtype in BLOOM_FILTER_TYPES for dtype in key_types)
        )

    @property
    def _block_count(self) -> int:
        target_blocks = math.ceil(self.measured["row_count"] / TARGET_KEYS_PER_BLOCK)
        return min(target_blocks, BROADCAST_LIMIT_BYTES // FILTER_BLOCK_BYTES)

    @cached_property
    def _block(self) -> Column:
        return F.pmod(F.xxhash64(*self.keys), self._block_count)

    @cached_property
    def _bits(self) -> dict[str, Column]:
        key_hash = F.xxhash64(F.lit("bits"), *self.keys)
        offsets = [
            F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
            for i in range(len(FILTER_WORDS))
        ]
        return {
            word: F.call_function("shiftleft", F.expr("1L"), offset)
            for word, offset in zip(FILTER_WORDS, offsets)
        }

    @cached_property
    def _filter(self) -> DataFrame:
        # Repartition by block first. Otherwise every task would shuffle a partial aggregate for nearly every block.
        keys_df = self.rows.select(*self.keys).repartition(self._block)
        words = [F.bit_or(mask).alias(word) for word, mask in self._bits.items()]
        return checkpoint(
            keys_df.groupBy(self._block.alias("_filter_block")).agg(*words)
        )


def _estimate_table_bytes(df: DataFrame) -> Column:
    """Return an aggregate that estimates the in-memory size of ``df`` as a hash table, in bytes."""
    size_exprs = [
        _estimate_value_bytes(f"`{field.name}`", field.dataType) for field in df.schema
    ]
    return F.expr(f"coalesce(sum({' + '.join(['24L', *size_exprs])}), 0)")


def _estimate_value_bytes(value: str, kind: DataType) -> str:
    if isinstance(kind, StringType | BinaryType):
        return f"8 + coalesce(octet_length({value}), 0)"
    if isinstance(kind, StructType):
        return " + ".join(
            [
                "16",
                *[
                    _estimate_value_bytes(f"{value}.`{field.name}`", field.dataType)
                    for field in kind
                ],
            ]
        )
    if isinstance(kind, ArrayType):
        return f"coalesce(reduce({value}, 24L, (sum, item) -> sum + {_estimate_value_bytes('item', kind.elementType)}), 8)"
    if isinstance(kind, MapType):
        raise TypeError(f"The size of map column {value} cannot be measured")
    return "8"
