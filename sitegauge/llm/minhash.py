"""Group texts by word-shingle overlap: MinHash generates candidate pairs, and exact Jaccard similarity verifies them."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitegauge.llm.buckets import CandidateBuckets
from sitegauge.llm.components import find_connected_components
from sitegauge.llm.groups import with_group_aggregates
from sitegauge.llm.hashing import hash_windows, hash_integers
from sitegauge.llm.multi_index import MultiIndex
from sitegauge.llm.prefilter import prefilter_by_key
from sitegauge.llm.ragged import (
    from_binary,
    matrix_to_binary,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    offsets_to_row_indices,
    find_run_offsets,
)
from sitegauge.llm.steps import store
from sitegauge.llm.words import Words, rebatch_rows


@dataclass(frozen=True)
class ShingleSearch:
    """Configuration for a shingle similarity search: the match threshold and how candidate pairs are generated.

    ``is_candidate`` compares one signature with several others, and must only accept pairs that share a key in
    ``index``. Each symbol of a signature holds ``bits`` bits of one MinHash value.
    """

    shingle_words: int
    similarity: float
    index: MultiIndex
    is_candidate: Callable[[np.ndarray, np.ndarray], np.ndarray]
    bits: int = 16

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.similarity <= 1
            or not 1 <= self.bits <= 16
        ):
            raise ValueError(
                "Shingles need a word or more, a similarity in (0, 1], and 1 to 16 bits per hash"
            )

    def keys(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return the bucket keys for each row's ``signature``."""
        return self.index.keys(self._signatures(batch))

    def comparison(
        self, batch: pa.RecordBatch
    ) -> Callable[[int, np.ndarray], np.ndarray]:
        """Build a matcher for rows with ``signature`` and ``text``. The Jaccard check uses integer arithmetic."""
        signatures = self._signatures(batch)
        offsets, shingles = build_shingle_sets(
            Words.of(batch["text"]), self.shingle_words
        )
        codes, distinct = pd.factorize(shingles)
        sets = np.split(codes, offsets[1:-1])
        sizes = np.diff(offsets)
        in_query = np.zeros(len(distinct), bool)
        numerator, denominator = (
            Fraction(self.similarity).limit_denominator().as_integer_ratio()
        )

        def find_matches(query: int, candidates: np.ndarray) -> np.ndarray:
            candidates = candidates[
                self.is_candidate(signatures[query], signatures[candidates])
            ]
            if not len(candidates):
                return candidates
            in_query[sets[query]] = True
            overlap = row_sums(
                in_query[np.concatenate([sets[i] for i in candidates])],
                lengths_to_offsets(sizes[candidates]),
            )
            in_query[sets[query]] = False
            return candidates[
                denominator * overlap
                >= numerator * (sizes[query] + sizes[candidates] - overlap)
            ]

        return find_matches

    def _signatures(self, batch: pa.RecordBatch) -> np.ndarray:
        return (
            from_binary(batch["signature"])[1]
            .view("<u2")
            .reshape(-1, self.index.length)
        )


def build_shingle_sets(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return offsets and 64-bit hashes of each text's distinct ``width``-word shingles. A shorter text is one shingle."""
    counts = words.counts
    starts = lengths_to_offsets(counts + width - 1)
    padded = np.zeros(starts[-1], np.uint64)
    padded[concat_ranges(starts[:-1], counts)] = words.hashes()
    sizes = np.minimum(counts, np.maximum(counts - width + 1, 1))
    offsets = lengths_to_offsets(sizes)
    shingles = hash_windows(padded, width)[concat_ranges(starts[:-1], sizes)]
    for start, stop in zip(offsets.tolist(), offsets[1:].tolist()):
        shingles[start:stop].sort()
    unique_indices = find_run_offsets(offsets_to_row_indices(offsets), shingles)[:-1]
    return np.searchsorted(unique_indices, offsets), shingles[unique_indices]


def compute_minhash_signatures(
    offsets: np.ndarray, shingles: np.ndarray, num_hashes: int, bits: int
) -> np.ndarray:
    """Compute each set's MinHash signature from ``num_hashes`` random permutations, keeping ``bits`` bits per hash."""
    is_nonempty = offsets[1:] > offsets[:-1]
    starts = offsets[:-1][is_nonempty]
    elements = shingles.astype(np.uint32)
    *multipliers, mix_multiplier = (
        hash_integers(np.arange(num_hashes + 1)).astype(np.uint32) | 1
    )
    minima = np.array(
        [
            np.minimum.reduceat(elements * multiplier, starts)
            for multiplier in multipliers
        ]
    )
    signatures = np.zeros((len(is_nonempty), num_hashes), "<u2")
    signatures[is_nonempty] = (minima.T * mix_multiplier) >> (32 - bits)
    return signatures


def group_similar_texts(
    texts: DataFrame, search: ShingleSearch, min_words: int = 0
) -> DataFrame:
    """Group similar ``text`` values keyed by ``unit``, and return ``unit``, ``n_shingles`` and ``first``.

    ``first`` is the minimum unit in the connected component, which may be the unit itself. Texts without words
    never match, and texts with fewer than ``min_words`` words are dropped. Identical shingle sets are deduplicated
    before the search.
    """
    sketches = store(
        _build_sketches(texts, search, min_words).withColumn(
            "node", F.monotonically_increasing_id()
        )
    )
    nonempty = sketches.where("n_shingles > 0")
    distinct = nonempty.groupBy("digest").agg(
        F.min("node").alias("node"), F.first("signature").alias("signature")
    )

    def join_texts(nodes: DataFrame) -> DataFrame:
        node_sketches = prefilter_by_key(
            sketches.select("node", "unit", "signature"), nodes, "node"
        )
        node_texts = prefilter_by_key(texts, node_sketches, "unit").dropDuplicates(
            ["unit"]
        )
        return (
            nodes.join(node_sketches, "node")
            .join(node_texts, "unit")
            .drop("unit")
            .withColumn("bytes", F.octet_length("text"))
        )

    similar_edges = CandidateBuckets(distinct, search.keys, join_texts).spanning_links(
        search.comparison
    )
    exact_edges = with_group_aggregates(
        nonempty.select("digest", "node"),
        ["digest"],
        F.col("node"),
        other=F.min("node"),
    )
    components = find_connected_components(
        similar_edges.union(exact_edges.select("node", "other"))
    )

    units = sketches.join(components, "node", "left")
    units = units.select(
        "unit", "n_shingles", "node", F.coalesce("component", "node").alias("component")
    )
    units = with_group_aggregates(
        units, ["component"], F.col("node"), first=F.min("unit")
    )
    return units.select("unit", "n_shingles", "first")


def _build_sketches(
    texts: DataFrame, search: ShingleSearch, min_words: int
) -> DataFrame:
    """Compute each unit's shingle count, a 128-bit ``digest`` of its shingle set, and its MinHash ``signature``."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_rows(batches):
            words = Words.of(batch["text"])
            has_min_words = words.counts >= min_words
            offsets, shingles = build_shingle_sets(
                words.in_texts(has_min_words), search.shingle_words
            )
            digests = np.column_stack(
                [
                    row_sums(shingles, offsets),
                    row_sums(hash_integers(shingles), offsets),
                ]
            )
            yield pa.record_batch(
                {
                    "unit": batch["unit"].filter(has_min_words),
                    "n_shingles": np.diff(offsets),
                    "digest": matrix_to_binary(digests),
                    "signature": matrix_to_binary(
                        compute_minhash_signatures(
                            offsets, shingles, search.index.length, search.bits
                        )
                    ),
                }
            )

    schema = texts.select("unit").schema.toNullable()
    schema.add("n_shingles", "long").add("digest", "binary").add("signature", "binary")
    return texts.select("unit", "text").mapInArrow(sketch_batches, schema)
