"""Detect verbatim repeated passages that do not fill a paragraph and so are missed by paragraph deduplication.

A window is a fixed-length sequence of words, and its anchor is the minimum hash of the shorter n-grams inside it
(winnowing; Schleimer, Wilkerson and Aiken, SIGMOD 2003). Consecutive windows with the same anchor form a stretch.
Identical windows have identical anchors, so one row per stretch is enough to find the candidates for
window-level comparison.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitegauge.llm.groups import (
    SALTED_KEY_SCHEMA,
    filter_to_duplicate_keys,
    build_keyed_batch,
    with_group_aggregates,
)
from sitegauge.llm.hashing import hash_windows, reduce_sliding_windows
from sitegauge.llm.prefilter import prefilter_by_key
from sitegauge.llm.ragged import (
    from_lists,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    offsets_to_row_indices,
    find_run_offsets,
)
from sitegauge.llm.steps import compact_partitions, store
from sitegauge.llm.words import Words, rebatch_rows

_SPAN_SCHEMA = "id bigint, text_hash bigint, start int, end int"
_DOCUMENT_KEY_EXPR = "struct(id, text_hash)"


class _HashedWindows:
    """Sliding windows of a batch: their ``hashes``, row indices (``texts``) and stretch offsets (``stretches``)."""

    def __init__(self, batch: pa.RecordBatch, width: int) -> None:
        self.rows = batch
        self.width = width
        self.words = Words.of(batch["text"])
        window_counts = np.maximum(self.words.counts - width + 1, 0)
        self.first_words = concat_ranges(self.words.offsets[:-1], window_counts)
        self.texts = offsets_to_row_indices(lengths_to_offsets(window_counts))
        word_hashes = self.words.hashes()
        anchor_width = max(width // 3, 1)
        anchors = reduce_sliding_windows(
            hash_windows(word_hashes, anchor_width),
            width - anchor_width + 1,
            np.minimum,
        )
        self.hashes, self.anchors = (
            hash_windows(word_hashes, width)[self.first_words],
            anchors[self.first_words],
        )
        self.stretches = find_run_offsets(self.texts, self.anchors)

    def places(
        self, first_windows: np.ndarray, last_windows: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return the document key and byte span for each pair of first and last windows."""
        row_indices = self.texts[first_windows]
        text_starts = self.words.text_starts[row_indices]
        return {
            "id": self.rows["document"].field("id").to_numpy()[row_indices],
            "text_hash": self.rows["document"]
            .field("text_hash")
            .to_numpy()[row_indices],
            "start": (
                self.words.starts[self.first_words[first_windows]] - text_starts
            ).astype(np.int32),
            "end": (
                self.words.ends[self.first_words[last_windows] + self.width - 1]
                - text_starts
            ).astype(np.int32),
        }

    def document_ranks(self, window_indices: np.ndarray) -> np.ndarray:
        """Return the rank of each given window's document within the batch, ordered by document key."""
        ids, text_hashes = map(np.asarray, self.rows["document"].flatten())
        return np.lexsort([text_hashes, ids]).argsort()[self.texts[window_indices]]

    def in_stretches_at(self, starts: pa.ListArray) -> np.ndarray:
        """Return the window indices of the stretches that start at the given byte offsets of each text."""
        offsets, start_bytes = from_lists(starts)
        first_windows = self.stretches[:-1]
        is_selected = np.isin(
            self.words.starts[self.first_words[first_windows]],
            start_bytes + self.words.text_starts[offsets_to_row_indices(offsets)],
        )
        return concat_ranges(
            first_windows[is_selected], np.diff(self.stretches)[is_selected]
        )

    def overlapping_equals(
        self, window_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Chain identical overlapping windows and return each chain's first and last window, sorted by hash.

        Most chains contain a single window. In highly repetitive text, one chain can replace thousands.
        """
        window_indices = window_indices[
            np.argsort(self.hashes[window_indices], kind="stable")
        ]
        gap_counts = np.cumsum(
            np.diff(self.first_words[window_indices], prepend=0) > self.width
        )
        chain_offsets = find_run_offsets(
            self.hashes[window_indices], self.texts[window_indices], gap_counts
        )
        return window_indices[chain_offsets[:-1]], window_indices[chain_offsets[1:] - 1]


def find_repeated_passages(texts: DataFrame, min_words: int) -> DataFrame:
    """Return the byte spans of repeated passages as ``document``, ``start`` and ``end``.

    ``texts`` has a ``document`` key and its ``text``. The spans may overlap. Together they cover exactly the
    sequences of ``min_words`` words that also occur in a document with a smaller key, ignoring differences in
    whitespace between the words.
    """

    def extract_stretches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_rows(batches):
            windows = _HashedWindows(batch, min_words)
            first_windows = windows.stretches[:-1]
            last_windows = windows.stretches[1:] - 1
            content_hashes = row_sums(windows.hashes, windows.stretches).view(np.int64)
            yield build_keyed_batch(
                windows.anchors[first_windows],
                content=content_hashes,
                **windows.places(first_windows, last_windows),
            )

    stretches = filter_to_duplicate_keys(
        texts.mapInArrow(
            extract_stretches, f"{SALTED_KEY_SCHEMA}, content bigint, {_SPAN_SCHEMA}"
        )
    )
    stretches = store(compact_partitions(stretches)).selectExpr(
        "key", "content", f"{_DOCUMENT_KEY_EXPR} AS document", "start", "end"
    )
    salt = F.xxhash64("document", "start")
    stretches = with_group_aggregates(
        stretches, ["key"], salt, least=F.min("content"), greatest=F.max("content")
    )
    stretches = with_group_aggregates(
        stretches, ["content"], salt, owner=F.min("document")
    )

    # Later copies of a stretch are full duplicates. The first may be a partial one if other stretches share its anchor.
    candidates = stretches.filter("document > owner OR least < greatest")
    candidates = store(
        compact_partitions(
            candidates.selectExpr(
                "document", "start", "end", "document > owner AS whole"
            )
        )
    )
    partial_candidates = (
        candidates.filter("NOT whole")
        .groupBy("document")
        .agg(F.collect_set("start").alias("starts"))
    )
    candidate_texts = prefilter_by_key(
        texts, candidates.filter("NOT whole"), "document"
    ).dropDuplicates(["document"])
    partial_duplicates = _find_repeated_windows(
        candidate_texts.join(partial_candidates, "document"), min_words
    )
    return candidates.filter("whole").drop("whole").union(partial_duplicates)


def _find_repeated_windows(texts: DataFrame, min_words: int) -> DataFrame:
    """Compare the windows in the stretches at ``starts`` and return the spans of those seen in an earlier document."""

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_rows(batches):
            windows = _HashedWindows(batch, min_words)
            first_windows, last_windows = windows.overlapping_equals(
                windows.in_stretches_at(batch["starts"])
            )
            hashes = windows.hashes[first_windows].view(np.int64)
            spans = windows.places(first_windows, last_windows)
            # Duplicates confirmed within the batch need not be co-located with other copies, so salt their hashes.
            run_offsets = find_run_offsets(hashes)
            ranks = windows.document_ranks(first_windows)
            is_known_duplicate = ranks > np.repeat(
                np.minimum.reduceat(ranks, run_offsets[:-1]), np.diff(run_offsets)
            )
            salts = is_known_duplicate * np.arange(1, len(is_known_duplicate) + 1)
            yield pa.record_batch(
                {"salted_hash": hashes ^ salts, **spans, "known": is_known_duplicate}
            )

    windows = texts.mapInArrow(
        extract_windows, f"salted_hash bigint, {_SPAN_SCHEMA}, known boolean"
    )
    windows_with_owner = windows.withColumn(
        "owner", F.expr(f"min({_DOCUMENT_KEY_EXPR}) OVER (PARTITION BY salted_hash)")
    )
    return windows_with_owner.filter(
        f"known OR {_DOCUMENT_KEY_EXPR} > owner"
    ).selectExpr(f"{_DOCUMENT_KEY_EXPR} AS document", "start", "end")
