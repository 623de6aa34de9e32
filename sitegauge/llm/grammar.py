"""A weighted finite-state grammar for detecting abusive clauses, composed of five small transducers.

Each transducer reads tokens and emits them with flags added. A token is a :class:`TokenRole` and a set of
:class:`TokenFlag` values. The weight of an arc is the product of the weights of the flags it emits.
"""

from collections.abc import Callable, Hashable, Sequence
from dataclasses import dataclass
from enum import IntEnum, IntFlag, auto
from itertools import accumulate
from typing import Self

import numpy as np

from sitegauge.llm.ragged import lengths_to_offsets, concat_ranges


class TokenRole(IntEnum):
    """The role of a word or punctuation mark in a clause."""

    OTHER = 0
    INSULT = auto()
    INTENSIFIER = auto()
    VIOLENCE = auto()
    INTENT = auto()
    TARGET = auto()
    NEGATION = auto()
    REPORT = auto()
    QUOTE = auto()
    PAUSE = auto()
    END = auto()


class TokenFlag(IntFlag):
    """Annotations emitted by the grammar. A token flagged as an insult or a threat is a hit."""

    INSULT = auto()
    THREAT = auto()
    HEAPED = auto()
    TARGETED = auto()
    NEGATED = auto()
    REPORTED = auto()


HIT_MASK = TokenFlag.INSULT | TokenFlag.THREAT

# Flag weights before training, in TokenFlag order.
DEFAULT_WEIGHTS = (1.0, 1.5, 1.3, 2.0, 0.15, 0.25)

# Number of following words in the scope of an intent or a negation.
SCOPE_WORDS = 4

# Maps (state, token role, token flags) to (next state, flags to add). Every transducer starts in state 0.
Transducer = Callable[[Hashable, TokenRole, TokenFlag], tuple[Hashable, int]]


def insults(after_insult: bool, role: TokenRole, marks: TokenFlag) -> tuple[bool, int]:
    """Flag insults as hits, adding ``HEAPED`` when one directly follows another insult or an intensifier."""
    new_flags = (
        TokenFlag.INSULT | TokenFlag.HEAPED * after_insult
        if role == TokenRole.INSULT
        else 0
    )
    return role in (TokenRole.INSULT, TokenRole.INTENSIFIER), new_flags


def threats(
    state: int | str, role: TokenRole, marks: TokenFlag
) -> tuple[int | str, int]:
    """Flag a threat when violence follows an intent ("will hurt") or has a person as its object ("hurt you")."""
    scope = 0 if state == "violence" else state
    if role == TokenRole.VIOLENCE:
        return (0, TokenFlag.THREAT) if scope else ("violence", 0)
    is_object = state == "violence" and role == TokenRole.TARGET
    return (
        _update_scope(scope, role, opened=role == TokenRole.INTENT),
        TokenFlag.THREAT * is_object,
    )


def targets(addressed: bool, role: TokenRole, marks: TokenFlag) -> tuple[bool, int]:
    """Flag the end token of a clause that addresses someone. The flag applies to every hit in the clause."""
    return addressed or role == TokenRole.TARGET, TokenFlag.TARGETED * (
        addressed and role == TokenRole.END
    )


def negations(scope: int, role: TokenRole, marks: TokenFlag) -> tuple[int, int]:
    """Flag hits within the scope of a negation. A pause ends the scope."""
    return _update_scope(
        scope, role, opened=role == TokenRole.NEGATION
    ), TokenFlag.NEGATED * bool(scope and marks & HIT_MASK)


def reported_speech(
    state: int | str, role: TokenRole, marks: TokenFlag
) -> tuple[int | str, int]:
    """Flag hits inside quotation marks or after a reporting verb as reported speech."""
    if role == TokenRole.QUOTE:
        return 0 if state == "quoted" else "quoted", 0
    return state or (
        "said" if role == TokenRole.REPORT else 0
    ), TokenFlag.REPORTED * bool(state and marks & HIT_MASK)


def _update_scope(scope: int, role: TokenRole, opened: bool) -> int:
    return (
        SCOPE_WORDS if opened else 0 if role == TokenRole.PAUSE else max(scope - 1, 0)
    )


@dataclass
class Hits:
    """Parallel arrays with each hit's token index, its flag bitmask, and the first and last token of its clause."""

    tokens: np.ndarray
    patterns: np.ndarray
    clause_starts: np.ndarray
    clause_ends: np.ndarray


@dataclass(frozen=True)
class CompiledTransducer:
    """A transducer stored as transition and output tables, indexed by state and role."""

    next_states: list[list[int]]
    marks: np.ndarray

    @classmethod
    def compose(
        cls,
        transducers: Sequence[Transducer] = (
            insults,
            threats,
            targets,
            negations,
            reported_speech,
        ),
    ) -> Self:
        """Compose ``transducers`` so that each reads the previous one's output. All reset at the end of a clause."""
        initial_state = (0,) * len(transducers)
        states = [initial_state]
        next_states = []
        outputs = []
        for state in states:
            next_states.append([])
            for role in TokenRole:
                next_state, flags = (), TokenFlag(0)
                for transducer, substate in zip(transducers, state):
                    substate, new_flags = transducer(substate, role, flags)
                    next_state = (*next_state, substate)
                    flags = flags | new_flags
                next_state = initial_state if role == TokenRole.END else next_state
                if next_state not in states:
                    states.append(next_state)
                next_states[-1].append(states.index(next_state))
                outputs.append(flags)
        return cls(next_states, np.array(outputs, np.uint8).reshape(-1, len(TokenRole)))

    def match(self, roles: np.ndarray, offsets: np.ndarray) -> Hits:
        """Find hits in the token ``roles`` of a batch of texts. Only clauses with an insult or violence can match."""
        boundaries = np.union1d(offsets, np.flatnonzero(roles == TokenRole.END) + 1)
        triggers = np.flatnonzero(
            (roles == TokenRole.INSULT) | (roles == TokenRole.VIOLENCE)
        )
        clauses = np.unique(np.searchsorted(boundaries, triggers, side="right") - 1)
        starts = boundaries[clauses]
        lengths = boundaries[clauses + 1] - boundaries[clauses]
        lengths += roles[starts + lengths - 1] != TokenRole.END

        # A text may end without punctuation, so always terminate each clause with an END token.
        tokens = concat_ranges(starts, lengths)
        ends = lengths_to_offsets(lengths)[1:] - 1
        input_roles = roles.take(tokens, mode="clip")
        input_roles[ends] = TokenRole.END
        states = accumulate(
            input_roles.tolist(),
            lambda state, role: self.next_states[state][role],
            initial=0,
        )
        flags = self.marks[np.fromiter(states, np.int64, len(input_roles)), input_roles]

        hits = np.flatnonzero(flags & HIT_MASK)
        hit_clauses = np.searchsorted(ends, hits)
        return Hits(
            tokens[hits],
            flags[hits] | flags[ends[hit_clauses]],
            starts[hit_clauses],
            tokens[ends[hit_clauses]] - 1,
        )


def build_pattern_flag_matrix() -> np.ndarray:
    """Return an indicator matrix with one row per flag bitmask and one column per flag."""
    return (np.arange(2 ** len(TokenFlag))[:, None] >> np.arange(len(TokenFlag))) & 1
