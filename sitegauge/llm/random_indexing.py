"""Random-indexing word vectors (Kanerva, Kristoferson and Holst, 2000), with mean pooling over documents.

Every term has a fixed, sparse index vector of random signs. Its context vector is the sum of the index vectors of
its neighbours throughout the corpus. Each word maps to two terms: the word itself, hashed to one of a fixed number
of buckets, and its form (word shape), which generalises to out-of-vocabulary words.
"""

import string
from dataclasses import dataclass
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from sitegauge.llm.fitting import aggregate_counts
from sitegauge.llm.hashing import hash_integers
from sitegauge.llm.ragged import offsets_to_row_indices
from sitegauge.llm.vectors import normalize_rows
from sitegauge.llm.words import Words, rebatch_texts

DIMENSIONS = 64
SIGNS_PER_INDEX_VECTOR = 4
NUM_WORD_BUCKETS = 1 << 14

# A form encodes the classes of a word's first byte and last two bytes, its length bin and its repetition type.
# Non-ASCII bytes count as lowercase letters, and any other bytes outside these classes count as symbols.
_BYTE_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".,;:?'\"()",
)
_LENGTH_BIN_EDGES = (2, 4, 6, 10, 24)
_FORM_SHAPE = (*[len(_BYTE_CLASSES) + 1] * 3, len(_LENGTH_BIN_EDGES) + 1, 3)
NUM_TERM_BUCKETS = NUM_WORD_BUCKETS + int(np.prod(_FORM_SHAPE))


@dataclass(frozen=True)
class WordVectors:
    """Embedding table with one row per term: the sum of its unit-length index and context vectors."""

    table: np.ndarray

    @classmethod
    def learn(cls, documents: DataFrame) -> Self:
        """Learn the vectors by summing contexts over every word of every ``text``. No labels are used."""

        def accumulate_contexts(
            context_vectors: np.ndarray, batch: pa.RecordBatch
        ) -> None:
            # Build these inside the task, because np.add.at skips its fast path for arrays that have been pickled.
            positions, signs = _build_index_vectors()
            for words in map(Words.of, rebatch_texts([batch["text"]])):
                term_ids = _compute_term_ids(words)
                bigram_starts = np.flatnonzero(
                    np.diff(offsets_to_row_indices(words.offsets)) == 0
                )
                left_ids = term_ids[:, bigram_starts].ravel()
                right_ids = term_ids[:, bigram_starts + 1].ravel()
                for row_offsets, neighbours in (
                    (left_ids * DIMENSIONS, right_ids),
                    (right_ids * DIMENSIONS, left_ids),
                ):
                    for position, sign in zip(positions, signs):
                        np.add.at(
                            context_vectors,
                            row_offsets + position[neighbours],
                            sign[neighbours],
                        )

        context_vectors = aggregate_counts(
            documents.select("text"), NUM_TERM_BUCKETS * DIMENSIONS, accumulate_contexts
        )
        positions, signs = _build_index_vectors()
        index_vectors = np.zeros((NUM_TERM_BUCKETS, DIMENSIONS))
        index_vectors[np.arange(NUM_TERM_BUCKETS), positions] = signs
        return cls(
            (
                normalize_rows(index_vectors)
                + normalize_rows(context_vectors.reshape(NUM_TERM_BUCKETS, DIMENSIONS))
            ).astype(np.float32)
        )

    def pool(self, words: Words) -> np.ndarray:
        """Concatenate each text's mean word vector and mean form vector. Texts without words get zeros."""
        sums = np.zeros((len(words.counts), 2, DIMENSIONS))
        for term_type, term_ids in enumerate(
            _compute_term_ids(words).astype(np.uint16)
        ):
            for text_index in np.flatnonzero(words.counts):
                unique_ids, counts = np.unique(
                    term_ids[words.offsets[text_index] : words.offsets[text_index + 1]],
                    return_counts=True,
                )
                sums[text_index, term_type] = counts.astype(
                    np.float32
                ) @ self.table.take(unique_ids, axis=0)
        return sums.reshape(len(sums), -1) / np.maximum(words.counts, 1)[:, None]


def _build_index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and signs of every term's non-zero entries, one per equal-sized block of dimensions."""
    hashes = (
        hash_integers(np.arange(SIGNS_PER_INDEX_VECTOR * NUM_TERM_BUCKETS))
        .view(np.int64)
        .reshape(-1, NUM_TERM_BUCKETS)
    )
    block_size = DIMENSIONS // SIGNS_PER_INDEX_VECTOR
    return hashes % block_size + np.arange(0, DIMENSIONS, block_size)[
        :, None
    ], np.where(hashes < 0, -1, 1)


def _compute_term_ids(words: Words) -> np.ndarray:
    """Return two rows of term ids: one for the words and one for their forms."""
    byte_classes = np.full(256, len(_BYTE_CLASSES), np.uint8)
    byte_classes[0x80:] = 0
    for class_id, chars in enumerate(_BYTE_CLASSES):
        byte_classes[list(chars.encode())] = class_id
    first = words.starts
    next_to_last = np.maximum(words.ends - 2, words.starts)
    last = words.ends - 1
    length_bins = np.searchsorted(
        _LENGTH_BIN_EDGES, words.ends - words.starts, side="right"
    )

    hashes = words.hashes()
    text_word_keys = hashes + offsets_to_row_indices(words.offsets).view(np.uint64)
    previous_keys = np.concatenate([np.zeros(1, np.uint64), text_word_keys])[:-1]
    ends_repeated_bigram = pd.Index(
        hash_integers(previous_keys) + text_word_keys
    ).duplicated()
    repetition_types = np.where(
        text_word_keys == previous_keys, 2, ends_repeated_bigram
    )

    form_features = [
        *[
            byte_classes[words.data[position]]
            for position in (first, next_to_last, last)
        ],
        length_bins,
        repetition_types,
    ]
    return np.stack(
        [
            hashes.view(np.int64) & (NUM_WORD_BUCKETS - 1),
            NUM_WORD_BUCKETS + np.ravel_multi_index(form_features, _FORM_SHAPE),
        ]
    )
