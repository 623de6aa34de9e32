"""Vectorised 64-bit hash functions that are deterministic across processes."""

from collections.abc import Callable

import numpy as np

from sitegauge.llm.ragged import lengths_to_offsets, concat_ranges, row_sums

# SplitMix64 constants.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([256**num_bytes - 1 for num_bytes in range(9)], np.uint64)


def hash_integers(values: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each integer."""
    hashes = values.astype(np.uint64, copy=False) + _GOLDEN_GAMMA
    for shift, multiplier in ((30, _MIX_MULTIPLIER_1), (27, _MIX_MULTIPLIER_2)):
        hashes ^= hashes >> shift
        hashes *= multiplier
    hashes ^= hashes >> 31
    return hashes


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each byte span ``data[start:end]`` in full, reading eight bytes at a time."""
    uint64_view = np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )
    lengths = ends - starts
    hashes = hash_integers(
        uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)

    long_spans = np.flatnonzero(lengths > 8)
    counts = (lengths[long_spans] - 1) // 8
    byte_offsets = 8 * concat_ranges(1, counts)
    positions = np.repeat(starts[long_spans], counts) + byte_offsets
    tail_words = (
        uint64_view[positions]
        & _LOW_BYTE_MASKS[
            np.minimum(np.repeat(ends[long_spans], counts) - positions, 8)
        ]
    )
    hashes[long_spans] += row_sums(
        hash_integers(tail_words + byte_offsets.astype(np.uint64) * _GOLDEN_GAMMA),
        lengths_to_offsets(counts),
    )
    return hashes


def reduce_sliding_windows(
    values: np.ndarray, width: int, combine: Callable[..., np.ndarray]
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by combining smaller windows, which may overlap."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return an order-sensitive hash of each sliding window of ``width`` hashes."""

    def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        combined = left * _MIX_MULTIPLIER_1 + right
        return combined ^ (combined >> 29)

    return hash_integers(reduce_sliding_windows(hashes, width, combine_hashes))
