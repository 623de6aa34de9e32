"""Segment tree of the character and token counts of a single text."""

from dataclasses import dataclass
from typing import Self

Leaves = list[tuple[int, int]]


@dataclass
class SegmentTree:
    """Array-backed segment tree in which node 1 is the root and node ``n`` sums nodes ``2n`` and ``2n + 1``.

    The second half of each array holds the leaves, which may be empty.
    """

    chars: list[int]
    tokens: list[int]

    @classmethod
    def over(cls, leaves: Leaves) -> Self:
        """Build a tree from (character count, token count) leaves, padded to a power of two."""
        capacity = 1 << max(len(leaves) - 1, 0).bit_length()
        chars, tokens = map(
            list,
            zip(*[(0, 0)] * capacity, *leaves, *[(0, 0)] * (capacity - len(leaves))),
        )
        for node in range(capacity - 1, 0, -1):
            chars[node] = chars[2 * node] + chars[2 * node + 1]
            tokens[node] = tokens[2 * node] + tokens[2 * node + 1]
        return cls(chars, tokens)

    def locate(self, offset: int) -> tuple[int, int, int]:
        """Return the node, start and end of the leaf containing the character at or nearest to ``offset``."""
        offset = max(min(offset, self.chars[1] - 1), 0)
        node, start = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if offset >= start + self.chars[node]:
                start += self.chars[node]
                node += 1
        return node, start, start + self.chars[node]

    def replaced(self, changes: list[tuple[range, Leaves]]) -> Self:
        """Return the tree with new leaves in the given leaf node ranges, which must be sorted and non-overlapping.

        If the leaves fit their ranges, only they and their ancestors are updated, in place. Otherwise a new tree is built.
        """
        if all(len(leaves) <= len(nodes) for nodes, leaves in changes):
            for nodes, leaves in changes:
                for node, (chars, tokens) in zip(nodes, leaves + [(0, 0)] * len(nodes)):
                    self._add(
                        node, chars - self.chars[node], tokens - self.tokens[node]
                    )
            return self
        slots = [[leaf] for leaf in zip(self.chars, self.tokens)]
        for nodes, leaves in changes:
            slots[nodes.start : nodes.stop] = [leaves, *[[]] * (len(nodes) - 1)]
        return self.over(
            [leaf for slot in slots[len(slots) // 2 :] for leaf in slot if leaf[0]]
        )

    def _add(self, node: int, char_delta: int, token_delta: int) -> None:
        while node:
            self.chars[node] += char_delta
            self.tokens[node] += token_delta
            node //= 2
