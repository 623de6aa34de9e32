"""Skewed key detection. The estimates affect only load balancing, never query results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitegauge.session import get_shuffle_partitions
from sitegauge.storage import checkpoint, observe_metrics

# Fraction of rows sampled to estimate key frequencies. Counts of two or fewer are treated as sampling noise.
SKEW_SAMPLE_FRACTION = 0.02
SAMPLE_NOISE_COUNT = 2

# A key is skewed if it has more than 1 / SPLITS_PER_TASK of an average task's rows. This leaves headroom
# for several keys or key splits that hash to the same partition.
SPLITS_PER_TASK = 4


def find_skewed_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the skewed values of ``keys``, including null, with the number of splits for each in ``_parts``.

    The result has fewer rows than :data:`SPLITS_PER_TASK` times the shuffle partition count, regardless of
    input size. Returns None if no key is skewed. Only the key columns are read.
    """
    counts = (
        df.select(*keys).sample(SKEW_SAMPLE_FRACTION, seed=0).groupBy(*keys).count()
    )
    counts, observation = observe_metrics(
        counts, total=F.sum("count"), largest=F.max("count")
    )
    counts = checkpoint(counts.filter(F.col("count") > SAMPLE_NOISE_COUNT))
    metrics = observation.get
    num_splits = SPLITS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    split_size = max((metrics["total"] or 0) / num_splits, SAMPLE_NOISE_COUNT)
    if (metrics["largest"] or 0) <= split_size:
        return None
    return counts.select(
        *keys, F.ceil(F.col("count") / split_size).alias("_parts")
    ).filter("_parts > 1")


def has_skewed_key(df: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether shuffling ``df`` by ``keys`` would produce skewed partitions."""
    return find_skewed_keys(df, keys) is not None
