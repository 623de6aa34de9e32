"""Text quality classification: pooled random-indexing vectors, scored by a small calibrated neural network."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitegauge.llm.network import MLPClassifier
from sitegauge.llm.ragged import from_binary, matrix_to_binary
from sitegauge.llm.random_indexing import DIMENSIONS, WordVectors
from sitegauge.llm.tables import (
    sample_labelled_documents,
    read_documents,
    score_documents,
    read_training_labels,
)
from sitegauge.llm.words import Words, rebatch_rows, rebatch_texts

MIN_QUALITY = 0.3

_NUM_FEATURES = 2 * DIMENSIONS + 1


@dataclass(frozen=True)
class QualityModel:
    """Quality classifier that scores a text using only its words."""

    vectors: WordVectors
    network: MLPClassifier

    @classmethod
    def fit(
        cls, documents: DataFrame, labels: DataFrame, max_examples: int = 20_000
    ) -> Self:
        """Train the word vectors on all ``documents`` and the network on at most ``max_examples`` of them.

        ``labels`` has ``doc_id`` and ``label``: 1 for high quality, 0 for low quality. Null labels and texts without
        words are ignored. With no training examples, every text that contains words scores 0.5.
        """
        vectors = WordVectors.learn(documents)

        def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_rows(batches):
                words = Words.of(batch["text"])
                features = matrix_to_binary(_extract_features(words, vectors))
                yield batch.drop_columns("text").append_column(
                    "features", features
                ).filter(words.counts > 0)

        sample = sample_labelled_documents(documents, labels, max_examples).selectExpr(
            "xxhash64(doc_id) draw", "label", "text"
        )
        examples = (
            sample.mapInArrow(featurize, "draw bigint, label int, features binary")
            .toArrow()
            .sort_by("draw")
        )
        features = (
            from_binary(examples["features"].combine_chunks())[1]
            .view(np.float32)
            .reshape(-1, _NUM_FEATURES)
        )
        return cls(vectors, MLPClassifier.fit(features, examples["label"].to_numpy()))

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is high quality, or 0 if it is null or blank.

        Texts are never truncated. No other column is read, so identical texts get identical scores.
        """

        @F.arrow_udf("double")
        def score_quality(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for words in map(Words.of, rebatch_texts(batches)):
                probabilities = self.network.probabilities(
                    _extract_features(words, self.vectors)
                )
                # Round because the last digits of a matrix product depend on the row's position in its batch.
                yield pa.array(np.where(words.counts > 0, probabilities.round(10), 0.0))

        return score_quality(text)


def _extract_features(words: Words, vectors: WordVectors) -> np.ndarray:
    """Return the pooled vectors, scaled so that entries have a magnitude of about 1, and the log word count."""
    return np.column_stack(
        [vectors.pool(words) * DIMENSIONS**0.5, np.log1p(words.counts)]
    ).astype(np.float32)


def drop_low_quality(
    documents: DataFrame, model: QualityModel, threshold: float = MIN_QUALITY
) -> DataFrame:
    """Keep the rows whose ``text`` scores at least ``threshold``, preserving all columns."""
    return documents.filter(model.score("text") >= threshold)


def quality_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document with a model trained without the held-out labels."""
    documents = read_documents(spark, data_dir)
    model = QualityModel.fit(
        documents, read_training_labels(spark, data_dir, "quality")
    )
    return score_documents(documents, model.score("text"), MIN_QUALITY)
