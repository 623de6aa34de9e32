"""Lexicon for the toxicity grammar: fixed word lists plus insults learned from labelled documents."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitegauge.llm.grammar import TokenRole
from sitegauge.llm.ragged import (
    from_lists,
    lengths_to_offsets,
    offsets_to_row_indices,
    to_lists,
)
from sitegauge.llm.words import (
    SLICE_BYTES,
    CharacterClasses,
    CharacterRuns,
    rebatch_rows,
)

# Function words in English, German, French and Spanish. An apostrophe splits a word, hence "t" and "ll".
ROLE_WORDS = {
    TokenRole.INTENSIFIER: "absolute complete damn fucking such total utter verdammter espèce sale maldito",
    TokenRole.VIOLENCE: "beat choke hurt kill murder punch shoot slap stab strangle töten umbringen frapper tuer matar",
    TokenRole.INTENT: "deserve deserves going gonna ll shall should wanna will werde werden allons vais vamos voy",
    TokenRole.TARGET: "you your yours yourself yourselves dich dir du euch ihr toi tu vous eres te tú usted",
    TokenRole.NEGATION: "neither never no nobody nor not t kein keine nicht nie jamais pas jamás nunca",
    TokenRole.REPORT: "called claimed claims quoted reported said says shouted told wrote nannte sagte schrieb dit dijo",
}

# Common English insults. These have full strength unless they occur in non-toxic training examples.
KNOWN_INSULTS = (
    "asshole bastard bitch clown coward creep cretin disgusting dumb fool idiot idiots imbecile jerk loser losers "
    "moron morons pathetic scum stupid trash ugly vile worthless"
).split()

# Character classes that form tokens, mapped to their default roles. The word lists override these defaults.
_TOKEN_CLASSES = {
    r"[\p{L}\p{N}]": TokenRole.OTHER,
    r"[.!?;\n…。！？]": TokenRole.END,
    r"[,:()–—]": TokenRole.PAUSE,
    r'["“”„«»]': TokenRole.QUOTE,
}

# A term is a word, or a stem of one of these lengths followed by "*". Stems also match word forms unseen in training.
STEM_LENGTHS = (4, 5, 6, 7)

# A term's strength is its toxic occurrence rate, rescaled so that the base rate of toxic examples is 0 and 100% is 1.
MIN_STRENGTH = 0.35

# Minimum log-likelihood gain to select a term. Set above what the best of many thousands of terms reaches by chance.
MIN_GAIN = 9.0

# Term frequency is capped per example, and each occurrence explains this share of the example's residual.
MAX_TERM_FREQUENCY = 3
EXPLAINED_SHARE_PER_OCCURRENCE = 0.3


def build_token_classes() -> CharacterClasses:
    """Build the character classes used to split text into words and punctuation."""
    return CharacterClasses(list(_TOKEN_CLASSES))


@dataclass(frozen=True)
class Lexicon:
    """A mapping from insult terms to their strengths, from 0 to 1."""

    insults: dict[str, float]

    def look_up(self, tokens: CharacterRuns) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's role and strength. Insults use their strongest matching term; other roles get 1."""
        term_indices = _lookup_term_indices(
            tokens.distinct, pa.array(self.insults, pa.string())
        )
        strengths = np.array([*self.insults.values(), 0])[term_indices].max(axis=0)
        role_by_word = {
            word: role for role, words in ROLE_WORDS.items() for word in words.split()
        }
        role_indices = (
            pc.index_in(tokens.distinct, pa.array(role_by_word))
            .fill_null(-1)
            .to_numpy()
        )
        word_roles = np.where(
            strengths > 0,
            TokenRole.INSULT,
            np.array([*role_by_word.values(), TokenRole.OTHER])[role_indices],
        )
        class_roles = np.array([TokenRole.OTHER, *_TOKEN_CLASSES.values()], np.uint8)
        roles = np.maximum(
            word_roles.astype(np.uint8)[tokens.codes], class_roles[tokens.classes]
        )
        return roles, np.where(strengths > 0, strengths, 1)[tokens.codes]


def learn_lexicon(
    examples: DataFrame,
    base_rate: float,
    classes: CharacterClasses,
    max_candidates: int = 10_000,
) -> Lexicon:
    """Learn a lexicon from the known insults and ``examples``, a bounded DataFrame of ``text`` and ``label``.

    Terms are counted over all examples. Greedy selection then runs on the ``max_candidates`` terms most associated
    with the toxic label, so that ordinary words in a heavily duplicated toxic document are not learned as insults.
    """
    insults = dict.fromkeys(KNOWN_INSULTS, 1.0)
    if not 0 < base_rate < 1:
        return Lexicon(insults)

    # Smooth with pseudocounts: two toxic occurrences for a known insult, one non-toxic occurrence for any other term.
    is_known = F.col("term").isin(KNOWN_INSULTS)
    rate = F.when(is_known, F.expr("(toxic + 2) / (uses + 2)")).otherwise(
        F.expr("toxic / (uses + 1)")
    )
    terms = _aggregate_term_counts(examples, classes).withColumn(
        "strength", (rate - base_rate) / (1 - base_rate)
    )
    eligible_terms = terms.filter(
        is_known
        | F.expr(f"toxic > {MAX_TERM_FREQUENCY} AND strength >= {MIN_STRENGTH}")
    )
    ranked_terms = eligible_terms.orderBy(
        is_known.desc(), F.expr("toxic * strength").desc(), "term"
    )
    candidates = _drop_redundant_stems(ranked_terms.limit(max_candidates).toArrow())
    names = candidates["term"].combine_chunks()
    strengths = candidates["strength"].to_numpy().clip(0)

    offsets, occurrences = _collect_term_occurrences(
        examples.filter("label = 1"), classes, names
    )
    return Lexicon(
        insults
        | _select_terms_greedily(
            names.to_pylist(), strengths, offsets, occurrences, -np.log(base_rate)
        )
    )


def _drop_redundant_stems(candidates: pa.Table) -> pa.Table:
    """Drop a stem if a longer term covers all its toxic occurrences, so "pathetic" does not make "path" an insult."""
    toxic_counts = dict(
        zip(candidates["term"].to_pylist(), candidates["toxic"].to_pylist())
    )
    redundant = {
        stem
        for term, count in toxic_counts.items()
        for stem in _get_stems(term)
        if toxic_counts.get(stem) == count
    }
    return candidates.filter(
        pa.array([term not in redundant for term in toxic_counts], pa.bool_())
    )


def _get_stems(term: str) -> set[str]:
    """Return the stems that match every word matched by ``term``, excluding the term itself."""
    return {
        term[:size] + "*" for size in STEM_LENGTHS if size <= len(term.rstrip("*"))
    } - {term}


def _expand_with_stems(words: pa.Array) -> pa.Array:
    """Return the words followed by their stems of each length, with null where a word is too short."""
    lengths = pc.utf8_length(words)
    stems = [
        pc.if_else(
            pc.greater_equal(lengths, size),
            pc.utf8_replace_slice(words, size, 2**31, "*"),
            None,
        )
        for size in STEM_LENGTHS
    ]
    return pa.concat_arrays([words, *stems])


def _lookup_term_indices(words: pa.Array, terms: pa.Array) -> np.ndarray:
    """Return the indices in ``terms`` of each word and its stems, one column per word, with -1 for no match."""
    return (
        pc.index_in(_expand_with_stems(words), terms)
        .fill_null(-1)
        .to_numpy()
        .reshape(1 + len(STEM_LENGTHS), -1)
    )


def _compute_term_frequencies(
    tokens: CharacterRuns, terms: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse term frequencies as row indices, term indices and capped counts, sorted by row."""
    term_indices = _lookup_term_indices(tokens.distinct, terms)[:, tokens.codes]
    pairs = (offsets_to_row_indices(tokens.offsets) << 32 | term_indices)[
        (term_indices >= 0) & (tokens.classes == 1)
    ]
    pairs, counts = np.unique(pairs, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, np.minimum(counts, MAX_TERM_FREQUENCY)


def _aggregate_term_counts(examples: DataFrame, classes: CharacterClasses) -> DataFrame:
    """Sum the capped frequencies of each ``term`` over all examples (``uses``) and toxic examples (``toxic``)."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_rows(batches, 2 * SLICE_BYTES):
            tokens = classes.split(batch["text"])
            terms = _expand_with_stems(tokens.distinct).drop_null().unique()
            row_indices, term_indices, frequencies = _compute_term_frequencies(
                tokens, terms
            )
            weightings = (
                frequencies,
                frequencies * batch["label"].to_numpy()[row_indices],
            )
            counts = [
                np.bincount(term_indices, weights, len(terms)).astype(np.int64)
                for weights in weightings
            ]
            yield pa.record_batch([terms, *counts], ["term", "uses", "toxic"])

    partial_counts = examples.mapInArrow(
        count_terms, "term string, uses bigint, toxic bigint"
    )
    return partial_counts.groupBy("term").agg(
        F.sum("uses").alias("uses"), F.sum("toxic").alias("toxic")
    )


def _collect_term_occurrences(
    examples: DataFrame, classes: CharacterClasses, terms: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Collect each example's indices into ``terms`` as a ragged array, repeating each by its capped frequency."""

    def find_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_rows(batches):
            row_indices, term_indices, counts = _compute_term_frequencies(
                classes.split(batch["text"]), terms
            )
            row_indices, term_indices = np.repeat(
                [row_indices, term_indices], counts, axis=1
            )
            occurrences = to_lists(
                lengths_to_offsets(np.bincount(row_indices, minlength=len(batch))),
                term_indices.astype(np.int32),
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "uses": occurrences})

    doc_terms = examples.selectExpr("bigint(doc_id)", "text").mapInArrow(
        find_occurrences, "doc_id bigint, uses array<int>"
    )
    return from_lists(doc_terms.toArrow().sort_by("doc_id")["uses"].combine_chunks())


def _select_terms_greedily(
    terms: list[str],
    strengths: np.ndarray,
    offsets: np.ndarray,
    occurrences: np.ndarray,
    baseline_loss: float,
) -> dict[str, float]:
    """Select the known insults, then repeatedly add the highest-gain term until no gain reaches :data:`MIN_GAIN`."""
    row_indices = offsets_to_row_indices(offsets)
    residuals = np.full(len(offsets) - 1, baseline_loss)
    known = [index for index, term in enumerate(terms) if term in KNOWN_INSULTS]
    selected, weights = {}, strengths**2
    while (
        known
        or (
            gains := weights
            * np.bincount(occurrences, residuals[row_indices], len(terms))
        ).max(initial=0)
        >= MIN_GAIN
    ):
        best = known.pop() if known else gains.argmax()
        weights[best] = 0
        if not _get_stems(terms[best]) & selected.keys():
            selected[terms[best]] = float(strengths[best])
            np.multiply.at(
                residuals,
                row_indices[occurrences == best],
                1 - EXPLAINED_SHARE_PER_OCCURRENCE * strengths[best],
            )
    return selected
