"""Vectorized word splitting for batches of texts."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from sitegauge.llm.hashing import hash_spans
from sitegauge.llm.ragged import (
    iter_bounded_slices,
    from_binary,
    lengths_to_offsets,
    find_run_offsets,
    to_binary,
)

# Approximate bytes of text a task processes at once, to bound its temporary arrays. A text never spans slices.
SLICE_BYTES = 1 << 20


def iter_text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of ``texts`` of about ``limit`` bytes each."""
    return iter_bounded_slices(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, limit
    )


def rebatch_texts(
    batches: Iterable[pa.Array], limit: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Split text arrays into batches of about ``limit`` bytes."""
    return (
        texts[row_slice]
        for texts in batches
        for row_slice in iter_text_slices(texts, limit)
    )


def rebatch_rows(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about ``limit`` bytes in its ``text`` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_text_slices(batch["text"], limit)
    )


def is_ascii_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


@dataclass
class Words:
    """Words delimited by ASCII whitespace. A null text has no words."""

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Split texts into words. ``data`` holds all their bytes; ``offsets`` groups ``starts`` and ``ends`` by text."""
        text_starts, data = from_binary(_append_trailing_space(texts))
        starts, ends = (
            np.flatnonzero(np.diff(is_ascii_space(data), prepend=True))
            .reshape(-1, 2)
            .T.copy()
        )
        return cls(
            data, text_starts, starts, ends, np.searchsorted(starts, text_starts)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def in_texts(self, text_mask: np.ndarray) -> Self:
        """Return the words of the texts selected by ``text_mask``."""
        word_mask = np.repeat(text_mask, self.counts)
        text_starts = self.text_starts[np.append(text_mask, True)]
        return Words(
            self.data,
            text_starts,
            self.starts[word_mask],
            self.ends[word_mask],
            lengths_to_offsets(self.counts[text_mask]),
        )

    def hashes(self) -> np.ndarray:
        """Hash each word, ignoring ASCII case."""
        is_upper = (self.data >= ord("A")) & (self.data <= ord("Z"))
        return hash_spans(
            self.data | (is_upper.view(np.uint8) << 5), self.starts, self.ends
        )


@dataclass
class CharacterRuns:
    """Runs of same-class characters, lowercased and dictionary-encoded. The text of run ``i`` is ``distinct[codes[i]]``.

    ``offsets`` groups the runs by text; ``starts`` and ``ends`` are character offsets within that text.
    """

    offsets: np.ndarray
    classes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    codes: np.ndarray
    distinct: pa.Array


class CharacterClasses:
    """Splits texts by Unicode properties. Pattern ``i`` defines class ``i + 1``; earlier patterns take precedence.

    Unmatched characters act as separators, and a combining mark inherits the class of the preceding character.
    """

    _MARK = 255

    def __init__(self, patterns: Sequence[str]) -> None:
        characters = (
            np.arange(0x110000, dtype="<u4")
            .tobytes()
            .decode("utf-32-le", "surrogatepass")
        )
        self.table = np.zeros(len(characters), np.uint8)
        for class_id, pattern in reversed(
            [(self._MARK, r"\p{M}"), *enumerate(patterns, 1)]
        ):
            for match in regex.finditer(f"{pattern}+", characters, regex.V1):
                self.table[match.start() : match.end()] = class_id

    def split(self, texts: pa.Array) -> CharacterRuns:
        """Split the texts into character runs. A null text has no runs."""
        texts = _append_trailing_space(texts)
        text_starts, code_points = to_code_points(texts)
        classes = self.table[code_points]
        mark_idx = np.flatnonzero(classes == self._MARK)
        mark_run_offsets = find_run_offsets(mark_idx - np.arange(len(mark_idx)))
        classes[mark_idx] = np.repeat(
            classes[mark_idx[mark_run_offsets[:-1]] - 1], np.diff(mark_run_offsets)
        )

        boundaries = find_run_offsets(classes)
        matched_idx = np.flatnonzero(classes[boundaries[:-1]])
        starts = boundaries[matched_idx]
        ends = boundaries[matched_idx + 1]
        offsets = np.searchsorted(starts, text_starts)
        base_offsets = np.repeat(text_starts[:-1], np.diff(offsets))

        _, data = from_binary(texts)
        byte_offsets = np.flatnonzero(np.append((data & 0xC0) != 0x80, True))
        dict_array = (
            to_binary(byte_offsets[boundaries], data, pa.string())
            .take(matched_idx)
            .dictionary_encode()
        )
        distinct = pc.utf8_lower(dict_array.dictionary)
        return CharacterRuns(
            offsets,
            classes[starts],
            starts - base_offsets,
            ends - base_offsets,
            dict_array.indices.to_numpy(),
            distinct,
        )


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and code points of ``texts``, which must not contain nulls."""
    _, data = from_binary(texts)
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    return lengths_to_offsets(pc.utf8_length(texts).to_numpy()), code_points


def _append_trailing_space(texts: pa.Array) -> pa.Array:
    return pc.binary_join_element_wise(texts.cast(pa.string()).fill_null(""), "", " ")
