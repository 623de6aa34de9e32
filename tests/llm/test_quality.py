"""Tests for the quality classifier on unseen documents."""

import numpy as np
import pytest

from sitegauge.llm.fitting import sigmoid
from sitegauge.llm.network import MLPClassifier, fit_temperature
from sitegauge.llm.quality import QualityModel, drop_low_quality, quality_scores_job
from sitegauge.llm.random_indexing import WordVectors
from sitegauge.llm.tables import (
    sample_labelled_documents,
    read_labels,
    read_training_labels,
)
from tests.compare import assert_rows_equal, get_physical_plan
from tests.llm.made_up import TextGenerator, documents, preserves_source_columns

LABEL_SCHEMA = "doc_id bigint, label int"


def make_corrupted_text(generator):
    """Generate synthetic, deliberately corrupted text."""
    words = generator.words(generator.random.randint(20, 80))
    return generator.random.choice(
        [" | ".join(words), "!! ".join(words).upper(), f"{words[0]} " * len(words)]
    )


@pytest.fixture(scope="module")
def model(spark):
    generator = TextGenerator()
    rows = [
        (
            doc_id,
            (
                generator.prose(3 + doc_id % 40)
                if doc_id % 3
                else make_corrupted_text(generator)
            ),
        )
        for doc_id in range(300)
    ]
    labels_df = spark.createDataFrame(
        [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(250)], LABEL_SCHEMA
    )
    return QualityModel.fit(
        documents(spark, [*rows, (1, None), (None, "no id")]), labels_df
    )


def test_mlp_learns_nonlinear_decision_boundary():
    features = np.random.default_rng(0).standard_normal((2000, 2))
    labels = (features.prod(axis=1) > 0).astype(int)
    predicted = (
        MLPClassifier.fit(features[:1500], labels[:1500]).probabilities(features[1500:])
        > 0.5
    )
    assert (predicted == labels[1500:]).mean() > 0.95


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    assert fit_temperature(
        3 * logits, rng.random(20_000) < sigmoid(logits)
    ) == pytest.approx(3, rel=0.1)


def test_word_vectors_use_all_documents_regardless_of_partitioning(spark):
    source_df = documents(
        spark, [(doc_id, TextGenerator(doc_id).prose(3)) for doc_id in range(30)]
    )
    vectors = WordVectors.learn(source_df).table
    assert np.array_equal(vectors, WordVectors.learn(source_df.repartition(7)).table)
    assert not np.array_equal(
        vectors, WordVectors.learn(source_df.filter("doc_id < 29")).table
    )


def test_drops_corrupted_and_blank_text_and_keeps_prose(spark, model):
    generator = TextGenerator(1)
    good_rows = [
        (doc_id, generator.prose(num_sentences))
        for doc_id, num_sentences in [(1, 5), (None, 9), (2, 30_000)]
    ] * 2
    bad_rows = [
        (3, None),
        (4, ""),
        (5, " \n"),
        (6, generator.prose(5) + " | x" * 50_000),
    ]
    bad_rows += [(7, make_corrupted_text(generator)) for _ in range(9)]
    source_df = documents(spark, good_rows + bad_rows)
    filtered_df = drop_low_quality(source_df, model)
    assert_rows_equal(filtered_df.select("doc_id", "text"), good_rows)
    assert preserves_source_columns(
        filtered_df, source_df
    ) and "Exchange" not in get_physical_plan(filtered_df)


def test_model_fit_on_empty_data_returns_neutral_score(spark):
    model = QualityModel.fit(
        documents(spark, []), spark.createDataFrame([], LABEL_SCHEMA)
    )
    assert_rows_equal(
        documents(spark, [(1, "words"), (2, None)]).select(model.score("text")),
        [(0.5,), (0.0,)],
    )
    assert drop_low_quality(documents(spark, []), model).isEmpty()


def test_labelled_sample_respects_limit_and_deduplicates_ids(spark):
    source_df = documents(
        spark, [(doc_id % 20, "text") for doc_id in range(60)] + [(None, "text")]
    )
    label_rows = [(doc_id % 10, doc_id // 10) for doc_id in range(30)]
    labels_df = spark.createDataFrame(
        [*label_rows, (None, 1), (11, None)], LABEL_SCHEMA
    )
    assert_rows_equal(
        sample_labelled_documents(source_df, labels_df, 99),
        [(doc_id, 1, "text") for doc_id in range(10)],
    )
    assert sample_labelled_documents(source_df, labels_df, 4).count() == 4


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    scored_df = quality_scores_job(spark, sample_dir)
    held_out = (
        scored_df.filter("held_out")
        .join(read_labels(spark, sample_dir), "doc_id")
        .collect()
    )
    assert np.mean([row.predicted == row.quality for row in held_out]) >= 0.97
    assert (
        not {row.doc_id for row in held_out}
        & dict(read_training_labels(spark, sample_dir, "quality").collect()).keys()
    )
    assert get_physical_plan(scored_df).count("score_quality(") == 1
