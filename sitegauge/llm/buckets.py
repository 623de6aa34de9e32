"""Pairwise comparison within hash buckets of any size, without materializing the candidate pairs.

Each node is assigned to one block of bounded weight, shared with other members of its largest bucket. A tile is
a pair of blocks that share a bucket, or a block paired with itself, and it receives only the nodes of the shared
buckets. Each candidate pair is therefore compared in exactly one tile, and a task holds at most a few blocks.

A node is replicated once per block it is paired with, so overlapping hot buckets are packed into shared blocks.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitegauge.llm.components import find_connected_components
from sitegauge.llm.groups import (
    SALTED_KEY_SCHEMA,
    filter_to_duplicate_keys,
    build_keyed_batch,
)
from sitegauge.llm.ragged import iter_bounded_slices, row_sums, find_run_offsets
from sitegauge.llm.steps import build_compact_lookup, compact_partitions, store

# A node's weight is 1, plus 1 for every BYTES_PER_WEIGHT bytes of content to compare.
BYTES_PER_WEIGHT = 4096
BLOCK_WEIGHT = 512

# Buckets above this size are hot. Smaller ones are cheap to compare regardless of block assignment.
CROWDED_BUCKET = 32

# Maps a batch of nodes to a matrix of 64-bit bucket keys, one row per node.
KeyFunction = Callable[[pa.RecordBatch], np.ndarray]

# Builds a comparator for a batch of nodes. It takes a row index and candidate indices, and returns the matches.
ComparatorFactory = Callable[[pa.RecordBatch], Callable[[int, np.ndarray], np.ndarray]]


class CandidateBuckets:
    """Hash buckets that contain more than one node. Each row of ``nodes`` must have a unique integer ``node``.

    ``with_content`` takes rows with a ``node`` and adds the columns to compare, plus their size in ``bytes``.
    It is applied only to colliding nodes, so the content of other nodes is not materialized.
    """

    def __init__(
        self,
        nodes: DataFrame,
        key_fn: KeyFunction,
        with_content: Callable[[DataFrame], DataFrame],
    ) -> None:
        def emit_memberships(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keys = key_fn(batch)
                yield build_keyed_batch(
                    keys.ravel(),
                    node=np.repeat(batch["node"].to_numpy(), keys.shape[1]),
                )

        self.members = store(
            compact_partitions(
                filter_to_duplicate_keys(
                    nodes.mapInArrow(
                        emit_memberships, f"{SALTED_KEY_SCHEMA}, node bigint"
                    )
                )
            )
        )
        hot_buckets = build_compact_lookup(
            self.members.groupBy("key").count().filter(F.col("count") > CROWDED_BUCKET),
            ["key"],
        )
        self.has_crowds = hot_buckets.measured["row_count"] > 0
        rank = F.expr("shiftleft(coalesce(count, 0), 24) + pmod(key, 1 << 24)")
        node_buckets = (
            hot_buckets.join(self.members, "left")
            .groupBy("node")
            .agg(
                F.max_by("key", rank).alias("largest_bucket"),
                F.max(rank).alias("largest_rank"),
                F.expr(
                    "max_by(key, if(count IS NULL, NULL, xxhash64(key, node))) AS some_crowd"
                ),
            )
        )
        weight = F.expr(f"1 + bytes div {BYTES_PER_WEIGHT}")
        self.nodes = store(
            compact_partitions(
                with_content(node_buckets).withColumn("weight", weight).drop("bytes")
            )
        )

    def spanning_links(self, comparison: ComparatorFactory) -> DataFrame:
        """Return (``node``, ``other``) edges with the same connected components as all matches within buckets.

        Hot buckets are first compared within blocks, which takes linear time. Pairs inside the large components
        found by that pass are then skipped; all other candidate pairs are still compared.
        """
        singletons = self.nodes.withColumn("component", F.col("node"))
        if not self.has_crowds:
            return _compare(self._tiles(singletons), comparison, _find_spanning_edges)

        # Assigning each node to a second block in another hot bucket connects the blocks of a component.
        assignments = singletons.filter("some_crowd IS NOT NULL").select(
            "*",
            F.posexplode(F.array("largest_bucket", "some_crowd")).alias(
                "visit", "bucket"
            ),
        )
        assignments = _assign_blocks(
            assignments, F.col("bucket"), F.xxhash64("node", "visit")
        )
        assignments = assignments.withColumn("tile", F.col("block"))
        initial_components = find_connected_components(
            _compare(assignments, comparison, _find_spanning_edges)
        )

        nodes = self.nodes.join(initial_components, "node", "left").withColumn(
            "component", F.coalesce("component", "node")
        )
        weights = nodes.groupBy("component").agg(F.sum("weight").alias("weight"))
        large_components = weights.filter(
            F.col("weight") > BLOCK_WEIGHT // 2
        ).selectExpr("component", "component AS settled")
        tiles = self._tiles(
            build_compact_lookup(large_components, ["component"]).join(nodes, "left")
        )
        return _compare(tiles, comparison, _find_spanning_edges).union(
            initial_components.select("node", "component")
        )

    def counted_links(self, comparison: ComparatorFactory) -> DataFrame:
        """Return edges as in :meth:`spanning_links`, but compare every candidate pair and count the matches.

        The content must have a ``copies`` column. Summing ``linked_copies`` over a node's rows gives the total
        ``copies`` of its direct neighbours.
        """
        return _compare(
            self._tiles(self.nodes), comparison, _count_edges, "linked_copies bigint"
        )

    def _tiles(self, nodes: DataFrame) -> DataFrame:
        """Replicate each node to every ``tile`` that needs it, skipping pairs with the same non-null ``settled``."""
        has_settled = "settled" in nodes.columns
        if not has_settled:
            nodes = nodes.withColumn("settled", F.lit(None).cast("bigint"))
        nodes = (
            _assign_pools(nodes)
            if self.has_crowds
            else nodes.withColumn("pool", F.lit(None).cast("bigint"))
        )
        distribution_key = F.expr("if(pool IS NULL, node, largest_bucket)")
        nodes = _assign_blocks(
            nodes,
            F.coalesce("settled", "pool", "largest_bucket"),
            F.xxhash64(distribution_key),
        )
        block_members = self.members.join(
            nodes.select("node", "block", "settled"), "node"
        )
        bucket_blocks = block_members.groupBy("key", "block", "settled").agg(
            F.expr("sort_array(collect_list(node)) AS nodes")
        )
        bucket_blocks = store(compact_partitions(bucket_blocks))

        # Drop each bucket's largest ``settled`` component from the left side, so the self-join never pairs its blocks.
        left_blocks = bucket_blocks
        if has_settled:
            largest_components = (
                bucket_blocks.filter("settled IS NOT NULL")
                .groupBy("key")
                .agg(F.mode("settled").alias("settled"))
            )
            left_blocks = build_compact_lookup(
                largest_components, ["key", "settled"]
            ).join(bucket_blocks, "left_anti")
        block_pairs = (
            left_blocks.selectExpr(
                "key",
                "block AS own_block",
                "settled AS own_group",
                "nodes AS own_nodes",
            )
            .join(bucket_blocks, "key")
            .filter(
                "(own_group = settled) IS NOT TRUE AND (own_block <> block OR size(nodes) > 1)"
            )
            .groupBy(
                F.expr(
                    "xxhash64(least(own_block, block), greatest(own_block, block)) AS tile"
                )
            )
            .agg(
                F.expr(
                    "array_union(flatten(collect_set(own_nodes)), flatten(collect_set(nodes))) AS nodes"
                )
            )
        )
        return block_pairs.select("tile", F.explode("nodes").alias("node")).join(
            nodes, "node"
        )


def _assign_pools(nodes: DataFrame) -> DataFrame:
    """Set ``pool`` for nodes whose largest bucket is hot but is assigned at most half a block of weight.

    A passage shared by many texts creates a hot bucket in every hash table, and most members of each are assigned
    elsewhere. The rest would be fragmented over many small blocks that all get paired. The pool id comes from the
    largest bucket that some of a hot bucket's members also belong to, so only related buckets share a pool.
    """
    eligible_nodes = nodes.filter("some_crowd IS NOT NULL AND settled IS NULL")
    pool_candidates = eligible_nodes.selectExpr(
        "xxhash64(largest_bucket) AS pool",
        "largest_rank",
        "stack(2, largest_bucket, bigint(weight), some_crowd, 0L) AS (crowd, resident_weight)",
    )
    hot_buckets = pool_candidates.groupBy("crowd").agg(
        F.expr("max(struct(largest_rank, pool)).pool AS pool"),
        F.sum("resident_weight").alias("weight"),
    )
    underfilled = hot_buckets.filter(F.col("weight") <= BLOCK_WEIGHT // 2).selectExpr(
        "crowd AS largest_bucket", "pool"
    )
    pooled = build_compact_lookup(underfilled, ["largest_bucket"]).join(nodes, "left")
    return pooled.withColumn("pool", F.when(F.isnull("settled"), F.col("pool")))


def _assign_blocks(nodes: DataFrame, group_key: Column, salt: Column) -> DataFrame:
    """Add a ``block`` column, splitting each ``group_key`` by ``salt`` into as many blocks as its weight requires."""
    nodes = nodes.withColumn("home", group_key)
    block_counts = nodes.groupBy("home").agg(
        F.ceil(F.sum("weight") / BLOCK_WEIGHT).alias("blocks")
    )
    with_counts = build_compact_lookup(
        block_counts.filter("blocks > 1"), ["home"]
    ).join(nodes, "left")
    block_index = F.pmod(salt, F.coalesce("blocks", F.lit(1)))
    return with_counts.withColumn("block", F.xxhash64("home", block_index)).drop(
        "home", "blocks"
    )


def _compare(
    tiles: DataFrame, comparison: ComparatorFactory, link: Callable, *more_columns: str
) -> DataFrame:
    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (link(batch, comparison(batch)) for batch in _rebatch_by_tile(batches))

    sorted_tiles = tiles.repartition("tile").sortWithinPartitions("tile", "block")
    return sorted_tiles.mapInArrow(
        compare_partition, ", ".join(["node bigint", "other bigint", *more_columns])
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup rows sorted by tile into batches of about ``BLOCK_WEIGHT``, splitting only at tile boundaries."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        offsets = find_run_offsets(rows["tile"].to_numpy())
        weights = row_sums(rows["weight"].to_numpy(), offsets)
        chunks = [
            rows[offsets[tiles.start] : offsets[tiles.stop]]
            for tiles in iter_bounded_slices(weights, BLOCK_WEIGHT)
        ]
        yield from chunks[:-1]
        pending = chunks[-1:]
    yield from pending


def _iter_candidate_pairs(rows: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    """Yield row indices with their candidates: the later rows in a single-block tile, otherwise the other block."""
    blocks = rows["block"].to_numpy()
    for start, stop in pairwise(find_run_offsets(rows["tile"].to_numpy()).tolist()):
        boundary = start + np.count_nonzero(blocks[start:stop] == blocks[start])
        if boundary == stop:
            yield from (
                (row, np.arange(row + 1, stop)) for row in range(start, stop - 1)
            )
        else:
            smaller_block, larger_block = sorted(
                [np.arange(start, boundary), np.arange(boundary, stop)], key=len
            )
            yield from ((row, larger_block) for row in smaller_block)


def _find_spanning_edges(rows: pa.RecordBatch, linked_to: Callable) -> pa.RecordBatch:
    components, labels = np.unique(rows["component"].to_numpy(), return_inverse=True)
    roots = np.arange(len(components))
    for row, candidates in _iter_candidate_pairs(rows):
        unconnected = candidates[roots[labels[candidates]] != roots[labels[row]]]
        if len(unconnected):
            _union_components(roots, labels[row], labels[linked_to(row, unconnected)])
    return pa.record_batch({"node": components, "other": components[roots]})


def _count_edges(rows: pa.RecordBatch, linked_to: Callable) -> pa.RecordBatch:
    nodes, labels = np.unique(rows["node"].to_numpy(), return_inverse=True)
    copies = rows["copies"].to_numpy()
    roots = np.arange(len(nodes))
    counts = np.zeros(len(nodes), np.int64)
    for row, candidates in _iter_candidate_pairs(rows):
        matches = linked_to(row, candidates)
        counts[labels[row]] += copies[matches].sum()
        counts[labels[matches]] += copies[row]
        _union_components(roots, labels[row], labels[matches])
    return pa.record_batch(
        {"node": nodes, "other": nodes[roots], "linked_copies": counts}
    )


def _union_components(roots: np.ndarray, one: int, neighbours: np.ndarray) -> None:
    """Merge the components of ``neighbours`` into the component of ``one``, updating ``roots`` in place."""
    if len(neighbours):
        should_merge = np.zeros(len(roots), bool)
        should_merge[roots[neighbours]] = True
        roots[should_merge[roots]] = roots[one]
