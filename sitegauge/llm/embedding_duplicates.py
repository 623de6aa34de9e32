"""Near-duplicate vector detection using iterative quantisation (Gong and Lazebnik, CVPR 2011) and multi-index hashing."""

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitegauge.llm.buckets import CandidateBuckets
from sitegauge.llm.components import find_connected_components
from sitegauge.llm.groups import with_group_aggregates
from sitegauge.llm.hashing import hash_spans
from sitegauge.llm.multi_index import MultiIndex, min_chunks_for_recall
from sitegauge.llm.ragged import from_binary
from sitegauge.llm.steps import compact_partitions, store, store_measured
from sitegauge.llm.tables import read_embeddings
from sitegauge.llm.vectors import is_finite_vector, to_matrix, normalize_rows

ROTATION_STEPS = 25

# Centring balances the bits but widens the angle between similar vectors, so the centroid's norm is capped.
MAX_CENTROID_NORM = 0.5

# Extra key bits beyond those needed to enumerate the vectors, which make random collisions rare.
SPARE_KEY_BITS = 4

_ENCODING_BATCH_SIZE = 512


def learn_rotation(centred: np.ndarray, num_bits: int, seed: int) -> np.ndarray:
    """Learn an orthonormal projection that minimises the quantisation error of binarising the rows by sign.

    Alternates between assigning the nearest binary codes and solving the orthogonal Procrustes problem for them.
    """
    rotation, _ = np.linalg.qr(
        np.random.default_rng(seed).standard_normal((centred.shape[1], num_bits))
    )
    for _ in range(ROTATION_STEPS):
        # Add the previous rotation so that directions the sample does not span stay random.
        u, _, vt = np.linalg.svd(
            centred.T @ np.sign(centred @ rotation) + rotation, full_matrices=False
        )
        rotation = u @ vt
    return rotation


@dataclass(frozen=True)
class CosineSearch:
    """Cosine similarity search that indexes binary codes in hash tables and verifies the candidates exactly."""

    similarity: float
    centre: np.ndarray
    rotations: np.ndarray
    index: MultiIndex

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        vector_count: int,
        similarity: float,
        recall: float,
        chunk_errors: int,
    ) -> Self:
        """Size the index for ``recall`` at the ``similarity`` threshold, and learn enough rotations to fill its bits.

        A bit differs between two vectors with probability angle / pi, or less after training.
        """
        sample = normalize_rows(sample)
        centroid = sample.sum(axis=0) / max(len(sample), 1)
        centroid *= MAX_CENTROID_NORM / max(np.linalg.norm(centroid), MAX_CENTROID_NORM)
        half_chord = math.sqrt((1 - similarity) / 2) / (1 - np.linalg.norm(centroid))
        error_rate = min(2 * math.asin(min(half_chord, 1)) / math.pi, 0.5)

        chunk_bits = vector_count.bit_length() + SPARE_KEY_BITS * (1 + chunk_errors)
        index = MultiIndex(
            min_chunks_for_recall(recall, chunk_bits, chunk_errors, error_rate),
            chunk_bits,
            chunk_errors,
        )
        dimensions = len(centroid)
        rotations = [
            learn_rotation(
                sample - centroid,
                min(dimensions, index.length - first_bit),
                seed=first_bit,
            )
            for first_bit in range(0, index.length, dimensions)
        ]
        return cls(similarity, centroid, np.hstack(rotations), index)

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """Return the binary code of each vector."""
        return (normalize_rows(vectors) - self.centre) @ self.rotations > 0

    def keys(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return the bucket keys for rows with a ``vector`` and a ``label``. Keys are namespaced by label."""
        starts = range(0, len(batch), _ENCODING_BATCH_SIZE)
        vector_batches = (
            self._vectors(batch.slice(start, _ENCODING_BATCH_SIZE)) for start in starts
        )
        keys = np.vstack(
            [self.index.keys(self.codes(vectors)) for vectors in vector_batches]
        )
        offsets, label_bytes = from_binary(batch["label"])
        return keys + hash_spans(label_bytes, offsets[:-1], offsets[1:])[:, None]

    def comparison(
        self, batch: pa.RecordBatch
    ) -> Callable[[int, np.ndarray], np.ndarray]:
        """Build a comparator that checks for a shared label and bucket key, then the exact cosine similarity."""
        vectors = self._vectors(batch)
        labels = batch["label"].dictionary_encode().indices.to_numpy()
        codes = self.codes(vectors)
        norms = np.linalg.norm(vectors, axis=1)

        def find_matches(row: int, candidates: np.ndarray) -> np.ndarray:
            candidates = candidates[
                (labels[candidates] == labels[row])
                & self.index.share_key(codes[row], codes[candidates])
            ]
            cosines = (vectors[candidates] * vectors[row]).sum(axis=1) / (
                norms[candidates] * norms[row]
            )
            return candidates[cosines >= self.similarity]

        return find_matches

    def _vectors(self, batch: pa.RecordBatch) -> np.ndarray:
        return to_matrix(batch["vector"], len(self.centre))


def find_embedding_duplicate_groups(
    embeddings: DataFrame,
    similarity: float = 0.98,
    recall: float = 0.999,
    max_training_vectors: int = 2048,
    chunk_errors: int = 0,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` (the smallest id in the component) and ``kept`` for each row.

    Two rows match if they have the same ``label`` and the cosine of their ``embedding`` is at least ``similarity``.
    Pairs below the threshold never match, and a pair exactly at it is found with probability ``recall``. The codes
    are trained on at most ``max_training_vectors`` vectors; every vector is indexed.

    A row matches nothing if its label is null, or if its vector is null, zero, or has a null or non-finite
    element. Shorter vectors are zero-padded. Each row is treated as a separate vector, so duplicate rows
    match each other. Null ids sort last, and other columns are ignored.
    """
    vector = F.col("embedding")
    is_valid = (
        is_finite_vector(vector)
        & F.exists(vector, lambda x: x != 0)
        & F.isnotnull("label")
    )
    rows, metrics = store_measured(
        embeddings.select(
            "vec_id",
            F.col("label").cast("string").alias("label"),
            F.when(is_valid, vector).alias("vector"),
            F.monotonically_increasing_id().alias("node"),
        ),
        vector_count=F.count("vector"),
        dimensions=F.expr("coalesce(max(array_size(vector)), 1)"),
    )
    vectors = rows.filter("vector IS NOT NULL").drop("vec_id")
    sample = to_matrix(
        _sample_vectors(vectors, metrics["vector_count"], max_training_vectors),
        metrics["dimensions"],
    )
    search = CosineSearch.fit(
        sample, metrics["vector_count"], similarity, recall, chunk_errors
    )

    node = F.col("node")
    vectors = store(
        with_group_aggregates(
            vectors,
            ["label", "vector"],
            node,
            original=F.min(node),
            copies=F.count("*"),
        )
    )
    distinct_vectors = vectors.filter("node = original").withColumn(
        "bytes", 8 * F.size("vector")
    )
    buckets = CandidateBuckets(
        distinct_vectors,
        search.keys,
        lambda nodes: nodes.join(distinct_vectors, "node"),
    )
    edges = store(
        compact_partitions(
            buckets.counted_links(search.comparison).filter("linked_copies > 0")
        )
    )
    components = find_connected_components(
        edges.select("node", "other").union(vectors.select("node", "original"))
    )

    joined = (
        rows.select("vec_id", "node")
        .join(vectors.select("node", "original", "copies"), "node", "left")
        .join(
            edges.groupBy("node").agg(F.sum("linked_copies").alias("linked_copies")),
            "node",
            "left",
        )
        .join(components, "node", "left")
        .withColumns(
            {
                "original": F.coalesce("original", node),
                "component": F.coalesce("component", node),
            }
        )
    )
    joined = with_group_aggregates(
        store(joined), ["original"], node, similar=F.max("linked_copies")
    )
    return with_group_aggregates(
        joined, ["component"], node, component_id=F.min("vec_id")
    ).selectExpr(
        "vec_id",
        "coalesce(copies - 1, 0) + coalesce(similar, 0) AS n_links",
        "component_id",
        "vec_id <=> component_id AS kept",
    )


def _sample_vectors(vectors: DataFrame, vector_count: int, limit: int) -> pa.ListArray:
    """Sample up to ``limit`` distinct vectors with the lowest hashes. Prefiltering avoids shuffling the rest."""
    uniform_hash = F.xxhash64("vector") / 2.0**64 + 0.5
    candidates = (
        vectors.select("vector")
        .filter(uniform_hash * vector_count <= 2 * limit)
        .distinct()
    )
    return (
        candidates.orderBy(uniform_hash)
        .limit(limit)
        .toArrow()["vector"]
        .combine_chunks()
    )


def embedding_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group vectors with the same label and a cosine similarity of at least 0.98, and flag the one to keep."""
    return find_embedding_duplicate_groups(read_embeddings(spark, data_dir))
