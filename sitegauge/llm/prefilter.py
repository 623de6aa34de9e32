"""Prefilter a table before a join to avoid shuffling texts that have no matching key.

Uses a blocked Bloom filter (Putze, Sanders and Singler, WEA 2007): each key sets a few bits of one 64-bit word.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum number of 64-bit words to broadcast, regardless of the key count. The false positive rate is about 1%
# at 5 million keys and close to 100% from roughly 100 million keys.
FILTER_WORDS = 1 << 20
BITS_PER_KEY = 3


def prefilter_by_key(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return all rows of ``df`` whose ``key`` value occurs in ``keys_df``, possibly with some false positives.

    The key column is cast to its type in ``keys_df``, so that a join of the two can reuse a partitioning on it.
    """
    hash_expr = f"xxhash64({key})"
    word_index = F.expr(f"pmod(shiftright({hash_expr}, 32), {FILTER_WORDS})")
    bit_mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({hash_expr}, {6 * n}) & 63))"
            for n in range(BITS_PER_KEY)
        )
    )
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        bit_mask.bitwiseAND(F.bitwise_not("_bits")) == 0
    )
    candidates = df.join(F.broadcast(bloom_filter), might_contain, "left_semi")
    return candidates.withColumn(key, F.col(key).cast(keys_df.schema[key].dataType))
