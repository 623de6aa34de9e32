"""Tests for overlapping hot buckets, which occur when many documents share a passage."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from sitegauge.llm.buckets import CandidateBuckets
from sitegauge.llm.hashing import hash_integers
from tests.compare import assert_rows_equal

NODES, CROWDS, KEYS_PER_NODE = 900, 60, 5


@pytest.fixture(scope="module")
def keys() -> np.ndarray:
    return hash_integers(
        np.random.default_rng(1).integers(CROWDS, size=(NODES, KEYS_PER_NODE))
    )


@pytest.fixture(scope="module")
def buckets(spark, keys) -> CandidateBuckets:
    return CandidateBuckets(
        spark.range(NODES).toDF("node"),
        lambda rows: keys[rows["node"].to_numpy()],
        lambda nodes_df: nodes_df.withColumns({"bytes": F.lit(0), "copies": F.lit(1)}),
    )


def test_each_candidate_pair_is_compared_once(buckets, keys):
    shares_key = (keys[:, None, :, None] == keys[None, :, None, :]).any(axis=(2, 3))

    def build_matcher(rows):
        nodes = rows["node"].to_numpy()
        return lambda index, candidates: candidates[
            shares_key[nodes[index], nodes[candidates]]
        ]

    link_counts_df = (
        buckets.counted_links(build_matcher).groupBy("node").sum("linked_copies")
    )
    assert_rows_equal(
        link_counts_df, list(enumerate((shares_key.sum(axis=1) - 1).tolist()))
    )


def test_tiles_per_node_stay_well_below_hot_bucket_count(buckets):
    assert buckets._tiles(buckets.nodes).count() <= NODES * CROWDS // 6
