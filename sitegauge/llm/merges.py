"""Vectorized byte-pair encoding (BPE): tokenize by longest match, validate, and fall back to exact merging.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is the encoding of the pair's own
text (Berglund and van der Merwe, NCMA 2023). This can be checked from the two tokens' merge trees.

Words are concatenated as single-byte symbols. An encoding holds the token that starts at each position, or -1.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd

from sitegauge.llm.ragged import concat_ranges, offsets_to_row_indices, find_run_offsets

# Longest-match encodings with more tokens are almost never valid, so those words fall back to exact merging.
MAX_GUESSED_TOKENS = 16

_NO_MERGE_RANK = np.iinfo(np.int32).max

# An odd multiplier keeps keys distinct and distributes them evenly, which the pandas integer hash does poorly.
_HASH_MULTIPLIER = 0x2545F4914F6CDD1D


class _PairHashTable:
    """A hash table from integer pairs to integers, with vectorized lookups."""

    def __init__(self, entries: dict[tuple[int, int], int], default: int) -> None:
        self.keys = (
            pd.Index(
                [first << 32 | second for first, second in entries], dtype=np.int64
            )
            * _HASH_MULTIPLIER
        )
        self.values = np.array([*entries.values(), default], np.int32)

    def get(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return self.values[
            self.keys.get_indexer(
                (first.astype(np.int64) << 32 | second) * _HASH_MULTIPLIER
            )
        ]


class MergeRules:
    """BPE ``merges`` for a vocabulary of ``size`` tokens, given as (left, right, merged) ids in rank order."""

    def __init__(self, merges: Sequence[tuple[int, int, int]], size: int) -> None:
        left_ids, right_ids, self.merged = np.array(merges, np.int32).reshape(-1, 3).T
        ranks = np.arange(len(merges))
        self.size = size
        self.ranks = _PairHashTable(
            {(left, right): rank for rank, (left, right, _) in enumerate(merges)},
            _NO_MERGE_RANK,
        )
        self.formed_at, self.left, self.right = np.full((3, size), -1, np.int32)
        self.formed_at[self.merged], self.left[self.merged], self.right[self.merged] = (
            ranks,
            left_ids,
            right_ids,
        )
        max_child_ranks = np.maximum(
            self.formed_at[left_ids], self.formed_at[right_ids]
        )
        if (self.formed_at[self.merged] != ranks).any() or (
            max_child_ranks >= ranks
        ).any():
            raise ValueError(
                "Each token must come from one merge, which follows the merges of its parts"
            )
        self._build_trie(
            merges, reachable=self.stay_apart(left_ids, right_ids, until=ranks)
        )

    def _build_trie(
        self, merges: Sequence[tuple[int, int, int]], reachable: np.ndarray
    ) -> None:
        """Build a trie of tokens that encode to themselves. Terminal nodes use the token id, others a larger id."""
        token_symbols = {
            token: (token,) for token in np.flatnonzero(self.formed_at < 0).tolist()
        }
        for (left, right, merged), is_reachable in zip(merges, reachable):
            if is_reachable and left in token_symbols and right in token_symbols:
                token_symbols[merged] = token_symbols[left] + token_symbols[right]
        nodes = {symbols: token for token, symbols in token_symbols.items()}
        for symbols in token_symbols.values():
            while (symbols := symbols[:-1]) and symbols not in nodes:
                nodes[symbols] = self.size + len(nodes)
        self.trie = _PairHashTable(
            {
                (nodes[path[:-1]], path[-1]): node
                for path, node in nodes.items()
                if path[1:]
            },
            -1,
        )

    def encode(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the BPE encoding of a batch of non-empty words."""
        encoding, needs_fallback = self.guess(symbols, offsets)
        word_ids = offsets_to_row_indices(offsets)
        starts = np.flatnonzero(encoding >= 0)
        tokens = encoding[starts]
        token_word_ids = word_ids[starts]
        pairs = np.flatnonzero(token_word_ids[1:] == token_word_ids[:-1])
        needs_fallback[
            token_word_ids[pairs[~self.stay_apart(tokens[pairs], tokens[pairs + 1])]]
        ] = True

        fallback_positions = np.flatnonzero(needs_fallback[word_ids])
        encoding[fallback_positions] = self.merge(
            symbols[fallback_positions], word_ids[fallback_positions]
        )
        return encoding

    def guess(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the greedy longest-match encoding and a mask of the words that exceed the token limit."""
        encoding = np.full(len(symbols), -1, np.int32)
        cursors, ends = offsets[:-1].copy(), offsets[1:]
        for _ in range(MAX_GUESSED_TOKENS):
            active = np.flatnonzero(cursors < ends)
            starts = cursors[active]
            encoding[starts], cursors[active] = self._longest_matches(
                symbols, starts, ends[active]
            )
        return encoding, cursors < ends

    def _longest_matches(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the longest matching token at each start position, and its exclusive end position."""
        tokens, stops = symbols[starts], starts + 1
        active = np.flatnonzero(stops < ends)
        nodes, positions = tokens[active], stops[active]
        while len(active):
            nodes = self.trie.get(nodes, symbols[positions])
            positions = positions + 1
            matches = np.flatnonzero((nodes >= 0) & (nodes < self.size))
            tokens[active[matches]], stops[active[matches]] = (
                nodes[matches],
                positions[matches],
            )
            remaining = np.flatnonzero((nodes >= 0) & (positions < ends[active]))
            active = active[remaining]
            nodes = nodes[remaining]
            positions = positions[remaining]
        return tokens, stops

    def stay_apart(
        self,
        left_ids: np.ndarray,
        right_ids: np.ndarray,
        until: np.ndarray | int = _NO_MERGE_RANK,
    ) -> np.ndarray:
        """Return a mask of the token pairs whose boundary is not crossed by any merge ranked before ``until``.

        Merges next to the boundary are undone in reverse rank order. A cross-boundary merge takes precedence if it
        ranks before the one just undone, or has the same rank and is further left.
        """
        is_compatible = np.ones(len(left_ids), bool)
        pairs = np.arange(len(left_ids))
        while len(pairs):
            crosses_boundary = self.ranks.get(left_ids, right_ids) < until
            is_compatible[pairs[crosses_boundary]] = False
            left_ranks = self.formed_at[left_ids]
            right_ranks = self.formed_at[right_ids]
            undo_left = left_ranks > right_ranks
            remaining = np.flatnonzero(
                ~crosses_boundary & (np.maximum(left_ranks, right_ranks) >= 0)
            )
            pairs = pairs[remaining]
            until = np.where(undo_left, left_ranks, right_ranks + 1)[remaining]
            left_ids = np.where(undo_left, self.right[left_ids], left_ids)[remaining]
            right_ids = np.where(undo_left, right_ids, self.left[right_ids])[remaining]
        return is_compatible

    def merge(self, symbols: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        """Run exact BPE: in each iteration, apply every word's lowest-ranked merge from left to right."""
        encoding = np.full(len(symbols), -1, np.int32)
        tokens = symbols.copy()
        positions = np.arange(len(symbols), dtype=np.int32)
        lengths = np.diff(find_run_offsets(word_ids))
        ranks = self.ranks.get(tokens, np.roll(tokens, -1))
        while len(tokens):
            ends = np.cumsum(lengths)
            ranks[ends - 1] = _NO_MERGE_RANK
            min_ranks = np.minimum.reduceat(ranks, ends - lengths)
            has_merge = min_ranks != _NO_MERGE_RANK
            is_active = np.repeat(has_merge, lengths)
            finished = np.flatnonzero(~is_active)
            encoding[positions[finished]] = tokens[finished]

            matches = np.flatnonzero(
                (ranks == np.repeat(min_ranks, lengths)) & is_active
            )
            # When pairs overlap, as in "aaa", merge only every other one.
            matches = matches[
                concat_ranges(
                    0, np.diff(find_run_offsets(matches - np.arange(len(matches))))
                )
                & 1
                == 0
            ]
            tokens[matches], is_active[matches + 1] = self.merged[ranks[matches]], False
            ranks[matches] = ranks[matches - 1] = -1

            lengths = np.add.reduceat(is_active, ends - lengths)[has_merge]
            remaining = np.flatnonzero(is_active)
            tokens = tokens[remaining]
            positions = positions[remaining]
            ranks = ranks[remaining]
            stale = np.flatnonzero(ranks[:-1] < 0)
            ranks[stale] = self.ranks.get(tokens[stale], tokens[stale + 1])
        return encoding
