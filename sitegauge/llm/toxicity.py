"""Toxicity scoring based on clauses matched by a weighted grammar rather than on isolated words."""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitegauge.llm.fitting import optimize_with_adam, sigmoid
from sitegauge.llm.grammar import (
    DEFAULT_WEIGHTS,
    CompiledTransducer,
    Hits,
    TokenFlag,
    build_pattern_flag_matrix,
)
from sitegauge.llm.lexicon import Lexicon, learn_lexicon, build_token_classes
from sitegauge.llm.ragged import (
    from_binary,
    matrix_to_binary,
    row_sums,
    find_run_offsets,
    to_lists,
)
from sitegauge.llm.steps import store_measured
from sitegauge.llm.tables import (
    sample_labelled_documents,
    read_documents,
    score_documents,
    read_training_labels,
)
from sitegauge.llm.words import (
    SLICE_BYTES,
    CharacterClasses,
    CharacterRuns,
    rebatch_rows,
    rebatch_texts,
)

MAX_TOXICITY = 0.5

# Logistic regression coefficients before training: the intercept, a positive coefficient for the log of the total
# clause weight, and a negative coefficient for the log of the text length.
DEFAULT_LOGIT_COEFFICIENTS = (-3.0, 4.0, -0.3)

TRAINING_STEPS = 400

_NUM_FLAG_PATTERNS = 2 ** len(TokenFlag)
_CLAUSES_SCHEMA = "array<struct<start: int, end: int, marks: string, weight: double>>"


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier. A clause's weight is the sum over its hits of word strength times the hit's flag weights."""

    classes: CharacterClasses
    lexicon: Lexicon
    grammar: CompiledTransducer
    log_weights: np.ndarray
    scale: np.ndarray

    @classmethod
    def fit(
        cls, documents: DataFrame, labels: DataFrame, max_examples: int = 20_000
    ) -> Self:
        """Fit the insult lexicon, flag weights and logit coefficients on at most ``max_examples`` labelled documents.

        ``labels`` has ``doc_id`` and ``label``: 1 for toxic, 0 for non-toxic; null labels are ignored. Unless both
        classes are present, the model keeps its default lexicon and weights.
        """
        sample = sample_labelled_documents(documents, labels, max_examples)
        examples, metrics = store_measured(
            sample, toxic_share=F.expr("coalesce(avg(label), 0)")
        )
        classes = build_token_classes()
        lexicon = learn_lexicon(examples, metrics["toxic_share"], classes)
        model = cls(
            classes,
            lexicon,
            CompiledTransducer.compose(),
            np.log(DEFAULT_WEIGHTS),
            np.array(DEFAULT_LOGIT_COEFFICIENTS),
        )
        return (
            model._with_fitted_weights(examples)
            if 0 < metrics["toxic_share"] < 1
            else model
        )

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic, or 0 if it is null or has no tokens.

        Texts are never truncated. No other column is read, so identical texts get identical scores.
        """

        @F.arrow_udf("double")
        def score_toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for tokens in map(
                self.classes.split, rebatch_texts(batches, 2 * SLICE_BYTES)
            ):
                weights = (self._strengths(tokens) * self._weights()).sum(axis=1)
                lengths = np.diff(tokens.offsets)
                log_odds = (_build_logit_features(weights, lengths) * self.scale).sum(
                    axis=1
                )
                yield pa.array(np.where(lengths > 0, sigmoid(log_odds), 0.0))

        return score_toxicity(text)

    def clauses(self, text: Column | str) -> Column:
        """Return the clauses that explain a score, each with its character span, flags (``marks``) and ``weight``."""
        pattern_names = pa.array(
            [
                " ".join(flag.name.lower() for flag in TokenFlag(pattern))
                for pattern in range(_NUM_FLAG_PATTERNS)
            ]
        )

        @F.arrow_udf(_CLAUSES_SCHEMA)
        def match_clauses(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for tokens in map(self.classes.split, rebatch_texts(batches)):
                hits, strengths = self._hits(tokens)
                offsets = find_run_offsets(hits.clause_starts)
                first_tokens = hits.clause_starts[offsets[:-1]]
                last_tokens = hits.clause_ends[offsets[:-1]]
                fields = {
                    "start": tokens.starts[first_tokens].astype(np.int32),
                    "end": tokens.ends[last_tokens].astype(np.int32),
                    "marks": pattern_names.take(
                        np.bitwise_or.reduceat(hits.patterns, offsets[:-1])
                    ),
                    "weight": row_sums(
                        strengths * self._weights()[hits.patterns], offsets
                    ),
                }
                yield to_lists(
                    np.searchsorted(first_tokens, tokens.offsets),
                    pa.record_batch(fields).to_struct_array(),
                )

        return match_clauses(text)

    def _hits(self, tokens: CharacterRuns) -> tuple[Hits, np.ndarray]:
        roles, strengths = self.lexicon.look_up(tokens)
        hits = self.grammar.match(roles, tokens.offsets)
        return hits, strengths[hits.tokens]

    def _strengths(self, tokens: CharacterRuns) -> np.ndarray:
        """Sum the hit strengths per text and flag pattern."""
        hits, strengths = self._hits(tokens)
        sums = np.zeros((len(tokens.offsets) - 1, _NUM_FLAG_PATTERNS))
        np.add.at(
            sums,
            (
                np.searchsorted(tokens.offsets, hits.tokens, side="right") - 1,
                hits.patterns,
            ),
            strengths,
        )
        return sums

    def _weights(self) -> np.ndarray:
        """Return the weight of each flag pattern."""
        return np.exp(build_pattern_flag_matrix() @ self.log_weights)

    def _with_fitted_weights(self, examples: DataFrame) -> Self:
        """Return a copy that minimizes log loss on ``examples``, with a Gaussian prior around the current values."""

        def extract_features(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_rows(batches):
                tokens = self.classes.split(batch["text"])
                strengths = matrix_to_binary(self._strengths(tokens))
                yield pa.record_batch(
                    {
                        "label": batch["label"],
                        "length": np.diff(tokens.offsets),
                        "sums": strengths,
                    }
                )

        training_data = examples.mapInArrow(
            extract_features, "label int, length bigint, sums binary"
        ).toArrow()
        training_data = training_data.sort_by(
            [(name, "ascending") for name in training_data.column_names]
        )
        labels = training_data["label"].to_numpy()
        lengths = training_data["length"].to_numpy()
        strengths = (
            from_binary(training_data["sums"].combine_chunks())[1]
            .view(float)
            .reshape(-1, _NUM_FLAG_PATTERNS)
        )
        fitted = replace(
            self, log_weights=self.log_weights.copy(), scale=self.scale.copy()
        )

        def compute_gradients() -> list[np.ndarray]:
            weights = strengths @ fitted._weights()
            features = _build_logit_features(weights, lengths)
            errors = sigmoid(features @ fitted.scale) - labels
            pattern_gradients = (
                (errors * fitted.scale[1] / (1 + weights))
                @ strengths
                * fitted._weights()
            )
            return [
                pattern_gradients @ build_pattern_flag_matrix()
                + fitted.log_weights
                - self.log_weights,
                errors @ features + fitted.scale - self.scale,
            ]

        optimize_with_adam(
            [fitted.log_weights, fitted.scale],
            compute_gradients,
            TRAINING_STEPS,
            rate=0.1,
        )
        return fitted


def _build_logit_features(weights: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [np.ones(len(weights)), np.log1p(weights), np.log1p(lengths / 500)]
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = MAX_TOXICITY
) -> DataFrame:
    """Keep the rows whose ``text`` scores below ``threshold``, preserving all columns."""
    return documents.filter(model.score("text") < threshold)


def toxicity_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the toxicity of every document with a model trained without the held-out labels."""
    documents = read_documents(spark, data_dir)
    model = ToxicityModel.fit(documents, read_training_labels(spark, data_dir, "toxic"))
    return score_documents(documents, model.score("text"), MAX_TOXICITY)
