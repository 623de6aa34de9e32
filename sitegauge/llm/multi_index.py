"""Multi-index hashing for Hamming-distance search over signatures (Norouzi, Punjani and Fleet, CVPR 2012)."""

import math
from dataclasses import dataclass
from itertools import combinations

import numpy as np

from sitegauge.llm.hashing import hash_integers


@dataclass(frozen=True)
class MultiIndex:
    """Hash tables over the chunks of a signature, which is a vector of symbols of up to 16 bits each.

    There is one table per chunk and combination of ``chunk_errors`` masked positions, keyed by the remaining
    symbols. Two signatures therefore share a key if and only if some chunk has at most ``chunk_errors`` mismatches.
    """

    chunks: int
    chunk_length: int
    chunk_errors: int = 0

    def __post_init__(self) -> None:
        if self.chunks < 1 or not 0 <= self.chunk_errors < self.chunk_length:
            raise ValueError(f"{self} leaves no symbols to look up")

    @property
    def length(self) -> int:
        """The number of symbols in a signature."""
        return self.chunks * self.chunk_length

    @property
    def radius(self) -> int:
        """The maximum Hamming distance that guarantees a shared key, by the pigeonhole principle."""
        return self.chunks * (self.chunk_errors + 1) - 1

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return each signature's 64-bit key in every table."""
        symbol_hashes = hash_integers(
            signatures + (np.arange(self.length) << 16)
        ).reshape(-1, self.chunks, self.chunk_length)
        chunk_hashes = symbol_hashes.sum(axis=2)
        masked_positions = combinations(range(self.chunk_length), self.chunk_errors)
        return np.hstack(
            [
                chunk_hashes - symbol_hashes[:, :, list(positions)].sum(axis=2)
                for positions in masked_positions
            ]
        )

    def share_key(self, signature: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Return a mask of the ``candidates`` that share a key with ``signature`` in at least one table."""
        mismatches = (
            (candidates != signature)
            .reshape(-1, self.chunks, self.chunk_length)
            .sum(axis=2)
        )
        return mismatches.min(axis=1) <= self.chunk_errors

    def within_radius(
        self, signature: np.ndarray, candidates: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the ``candidates`` within Hamming distance :attr:`radius` of ``signature``."""
        return (candidates != signature).sum(axis=1, dtype=np.uint16) <= self.radius


def binomial_cdf(max_errors: int, num_trials: int, error_rate: float) -> float:
    """Return the probability of at most ``max_errors`` errors in ``num_trials`` independent trials."""
    return sum(
        math.comb(num_trials, count)
        * error_rate**count
        * (1 - error_rate) ** (num_trials - count)
        for count in range(min(max_errors, num_trials) + 1)
    )


def min_chunks_for_recall(
    recall: float, chunk_length: int, chunk_errors: int, error_rate: float
) -> int:
    """Return the minimum number of chunks that achieves ``recall`` for pairs whose symbols differ at ``error_rate``."""
    miss_probability = 1 - binomial_cdf(chunk_errors, chunk_length, error_rate)
    return (
        max(1, math.ceil(math.log(1 - recall, miss_probability)))
        if miss_probability > 0
        else 1
    )
