"""Language identification for texts and spans: scripts narrow the candidates, and Viterbi decoding labels the words."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitegauge.llm.fitting import aggregate_counts
from sitegauge.llm.ragged import (
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    offsets_to_row_indices,
    find_run_offsets,
    to_lists,
)
from sitegauge.llm.tables import in_fold, read_documents
from sitegauge.llm.words import (
    SLICE_BYTES,
    CharacterClasses,
    CharacterRuns,
    to_code_points,
    rebatch_texts,
)

UNDETERMINED = "und"

# Unicode scripts that the model distinguishes. All other letters share one extra class.
SCRIPTS = (
    "Latin Greek Cyrillic Armenian Hebrew Arabic Devanagari Bengali Gurmukhi Gujarati Oriya Tamil Telugu Kannada "
    "Malayalam Sinhala Thai Lao Tibetan Myanmar Georgian Hangul Ethiopic Khmer Hiragana Katakana Han"
).split()

# A language is a candidate for each script that makes up at least this fraction of its letters.
MIN_SCRIPT_SHARE = 0.02

# The model has 2**NGRAM_HASH_BITS hash buckets per language, so capping the languages bounds its size.
NGRAM_HASH_BITS = 16
MAX_LANGUAGES = 256

# In log odds: the maximum penalty one word can give a candidate, and the penalty for switching languages.
MAX_WORD_EVIDENCE = 6.0
SWITCH_PENALTY = 12.0

# Smoothing weight of the frequencies pooled over all languages, so that unseen n-grams favour no language.
POOLED_SHARE = 0.01

_MAX_NGRAM_LENGTH = 3
_NUM_SCRIPT_CLASSES = len(SCRIPTS) + 2
_RESULT_SCHEMA = (
    "lang string, score double, spans array<struct<start: int, end: int, lang: string>>"
)


@dataclass(frozen=True)
class LanguageModel:
    """Language identification model with each language's scripts and hashed character n-gram log probabilities."""

    languages: list[str]
    scripts: CharacterClasses
    gram_scores: np.ndarray
    candidates: np.ndarray

    @classmethod
    def fit(cls, documents: DataFrame) -> Self:
        """Fit the model on every ``text`` that has a ``lang``. Languages with no letters are dropped."""
        labelled = documents.select("text", "lang").dropna()
        languages = sorted(
            row.lang
            for row in labelled.select("lang")
            .distinct()
            .limit(MAX_LANGUAGES + 1)
            .collect()
        )
        if len(languages) > MAX_LANGUAGES:
            raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values")
        scripts = CharacterClasses(
            [*[rf"[\p{{Script={name}}}&&\p{{L}}]" for name in SCRIPTS], r"\p{L}"]
        )
        shape = (len(languages), _NUM_SCRIPT_CLASSES + 2**NGRAM_HASH_BITS)

        def update_counts(counts: np.ndarray, batch: pa.RecordBatch) -> None:
            for language in batch["lang"].unique().to_pylist():
                script_counts, ngram_counts = np.split(
                    counts.reshape(shape)[languages.index(language)],
                    [_NUM_SCRIPT_CLASSES],
                )
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                for words in map(
                    scripts.split, rebatch_texts([texts], 2 * SLICE_BYTES)
                ):
                    np.add.at(script_counts, words.classes, words.ends - words.starts)
                    offsets, buckets_by_order = _hash_char_ngrams(words.distinct)
                    occurrences = np.repeat(np.bincount(words.codes), np.diff(offsets))
                    for buckets in buckets_by_order:
                        np.add.at(ngram_counts, buckets, occurrences)

        counts = aggregate_counts(labelled, shape[0] * shape[1], update_counts).reshape(
            shape
        )
        has_letters = counts.any(axis=1)
        if not has_letters.any():
            return cls(
                [UNDETERMINED],
                scripts,
                np.zeros((2**NGRAM_HASH_BITS, 1)),
                np.zeros((_NUM_SCRIPT_CLASSES, 1), bool),
            )
        script_freqs, ngram_freqs = [
            part / part.sum(axis=0)
            for part in np.split(counts[has_letters].T, [_NUM_SCRIPT_CLASSES])
        ]
        smoothed = (
            (1 - POOLED_SHARE) * ngram_freqs
            + POOLED_SHARE * ngram_freqs.mean(axis=1, keepdims=True)
            + 1e-12
        )
        ngram_scores = np.ascontiguousarray(
            np.log(smoothed) / _MAX_NGRAM_LENGTH, np.float32
        )
        return cls(
            np.array(languages, object)[has_letters].tolist(),
            scripts,
            ngram_scores,
            script_freqs >= MIN_SCRIPT_SHARE,
        )

    def identify(
        self, text: Column | str, switch_penalty: float = SWITCH_PENALTY
    ) -> Column:
        """Return a struct of ``lang``, ``score`` and per-language character ``spans`` for a text of any length.

        ``lang`` is the language assigned to the most letters, with ties broken alphabetically. ``score`` is its
        fraction of the letters times its probability on those words; letters in a script that no language uses do
        not count towards it. Text that is null or has no letters gets ``und``, a score of 0 and no spans. A model
        fitted on no letters returns ``und`` for every text. No other column is read.
        """
        slice_bytes = 32 * SLICE_BYTES // max(len(self.languages), 8)

        @F.arrow_udf(_RESULT_SCHEMA)
        def identify_languages(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for words in map(self.scripts.split, rebatch_texts(batches, slice_bytes)):
                scores = self.word_scores(words)
                yield self._verdicts(
                    words, scores, viterbi_decode(scores, words.offsets, switch_penalty)
                )

        return identify_languages(text)

    def word_scores(self, words: CharacterRuns) -> np.ndarray:
        """Return each word's log score per language relative to the best, or ``-inf`` if its script excludes it."""
        offsets, buckets_by_order = _hash_char_ngrams(words.distinct)
        scores = row_sums(
            sum(self.gram_scores.take(buckets, axis=0) for buckets in buckets_by_order),
            offsets,
        )
        scripts = np.zeros(len(words.distinct), np.uint8)
        scripts[words.codes] = words.classes
        is_excluded = (~self.candidates & self.candidates.any(axis=1, keepdims=True))[
            scripts
        ]
        scores[is_excluded] = -np.inf
        scores = np.maximum(
            scores - scores.max(axis=1, keepdims=True), -MAX_WORD_EVIDENCE
        )
        scores[is_excluded] = -np.inf
        return scores.take(words.codes, axis=0)

    def _verdicts(
        self, words: CharacterRuns, scores: np.ndarray, labels: np.ndarray
    ) -> pa.StructArray:
        names = pa.array([*self.languages, UNDETERMINED])
        text_indices = offsets_to_row_indices(words.offsets)
        lengths = words.ends - words.starts
        boundaries = find_run_offsets(text_indices, labels)
        span_text_indices = text_indices[boundaries[:-1]]
        span_labels = labels[boundaries[:-1]]
        span_offsets = np.searchsorted(boundaries, words.offsets)

        letter_counts = np.zeros((len(words.offsets) - 1, len(self.languages)))
        in_known_script = self.candidates.any(axis=1)[words.classes]
        np.add.at(
            letter_counts,
            (span_text_indices, span_labels),
            row_sums(lengths * in_known_script, boundaries),
        )
        predictions = letter_counts.argmax(axis=1)
        total_letters = row_sums(lengths, words.offsets)
        matches_prediction = (span_labels == predictions[span_text_indices])[:, None]
        logits = row_sums(
            np.where(matches_prediction, row_sums(scores, boundaries), 0).astype(float),
            span_offsets,
        )
        confidence = np.exp(
            logits[np.arange(len(predictions)), predictions]
            - np.logaddexp.reduce(logits, axis=1)
        )

        starts = words.starts[boundaries[:-1]].astype(np.int32)
        ends = words.ends[boundaries[1:] - 1].astype(np.int32)
        spans = pa.StructArray.from_arrays(
            [starts, ends, names.take(span_labels)], ["start", "end", "lang"]
        )
        lang = names.take(np.where(total_letters > 0, predictions, len(self.languages)))
        score = confidence * letter_counts.max(axis=1) / np.maximum(total_letters, 1)
        return pa.StructArray.from_arrays(
            [lang, score, to_lists(span_offsets, spans)], ["lang", "score", "spans"]
        )


def _hash_char_ngrams(words: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return offsets and hash buckets for the 1-, 2- and 3-grams ending at each character of the space-terminated words."""
    offsets, code_points = to_code_points(pc.binary_join_element_wise(words, "", " "))
    lag_1 = np.roll(code_points, 1)
    lag_2 = np.roll(code_points, 2)
    lag_2[offsets[:-1]] = ord(" ")
    hashes = np.zeros(len(code_points), np.uint32)
    buckets_by_order = []
    for chars in (code_points, lag_1, lag_2):
        hashes = ((hashes ^ (hashes >> 15)) + chars) * np.uint32(0x9E3779B1)
        buckets_by_order.append(hashes >> (32 - NGRAM_HASH_BITS))
    return offsets, buckets_by_order


def viterbi_decode(
    scores: np.ndarray, offsets: np.ndarray, switch_penalty: float
) -> np.ndarray:
    """Return the word labels that maximise each text's total ``scores`` minus ``switch_penalty`` per label change.

    Decoding is vectorised across texts: words are ordered by position in the text, longest text first, so that
    each step of the Viterbi recursion works on contiguous columns.
    """
    word_counts = np.diff(offsets)
    positions = concat_ranges(0, word_counts)
    widths = np.bincount(positions)
    step_starts = lengths_to_offsets(widths)
    columns = step_starts[positions] + np.repeat(
        np.argsort(np.argsort(-word_counts, kind="stable")), word_counts
    )
    path_scores = np.empty(scores.shape[::-1], scores.dtype)
    path_scores[:, columns] = scores.T
    steps = list(
        zip(step_starts.tolist(), step_starts[1:].tolist(), widths[1:].tolist())
    )

    for start, next_start, width in steps:
        prev_scores = path_scores[:, start : start + width]
        path_scores[:, next_start : next_start + width] += np.maximum(
            prev_scores - prev_scores.max(axis=0), -switch_penalty
        )

    labels = path_scores.argmax(axis=0)
    keeps_label = path_scores >= path_scores.max(axis=0) - switch_penalty
    for start, next_start, width in reversed(steps):
        next_labels = labels[next_start : next_start + width]
        np.putmask(
            labels[start : start + width],
            keeps_label[next_labels, np.arange(start, start + width)],
            next_labels,
        )
    return labels[columns]


def languages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of every document and its spans, training on the three quarters not held out."""
    documents = read_documents(spark, data_dir)
    held_out = in_fold(4, 2)
    model = LanguageModel.fit(documents.filter(~held_out))
    predictions = documents.select(
        "doc_id", held_out.alias("held_out"), model.identify("text").alias("found")
    )
    return predictions.selectExpr(
        "doc_id", "held_out", "found.lang AS lang_pred", "found.score", "found.spans"
    )
