"""Tests for toxicity clause matching and lexicon learning. All insults and threats are synthetic test data."""

import numpy as np
import pytest

from sitegauge.llm.lexicon import KNOWN_INSULTS
from sitegauge.llm.tables import read_labels
from sitegauge.llm.toxicity import ToxicityModel, drop_toxic, toxicity_scores_job
from tests.compare import assert_rows_equal, get_physical_plan
from tests.llm.made_up import TextGenerator, documents, preserves_source_columns

LABEL_SCHEMA = "doc_id bigint, label int"

# Each case is (text, expected `marks` for each matched clause, whether the text is toxic).
SENTENCE_CASES = [
    ("You are an idiot.", ["insult targeted"], True),
    ("Stupid clown, that is you", ["insult heaped targeted"], True),
    ("Take out the trash.", ["insult"], False),
    ("You are not an idiot.", ["insult targeted negated"], False),
    ("No, you are an idiot!", ["insult targeted"], True),
    ("A caller said that you are an idiot.", ["insult targeted reported"], False),
    ("The word “idiot” may offend you.", ["insult targeted reported"], False),
    ("I will find and hurt you", ["threat targeted"], True),
    ("I would never hurt you.", ["threat targeted negated"], False),
    ("Frost can kill roses. Cover yours.", [], False),
    ("It was not said. You idiot", ["insult targeted"], True),
]


@pytest.fixture(scope="module")
def untrained(spark):
    return ToxicityModel.fit(
        documents(spark, []), spark.createDataFrame([], LABEL_SCHEMA)
    )


def test_toxicity_depends_on_clause_context(spark, untrained):
    source_df = documents(spark, enumerate(text for text, _, _ in SENTENCE_CASES))
    result_df = source_df.select(
        "text", untrained.clauses("text")["marks"], untrained.score("text") >= 0.5
    )
    assert_rows_equal(result_df, SENTENCE_CASES)


def test_matched_clause_includes_offsets_and_weight(spark, untrained):
    text = "Fine. Déjà vu, you moron! Fine."
    ((clause,),) = (
        documents(spark, [(1, text)]).select(untrained.clauses("text")).first()
    )
    assert text[
        clause.start : clause.end
    ] == "Déjà vu, you moron" and clause.weight == pytest.approx(2)


def test_handles_edge_case_rows(spark, untrained):
    non_toxic_rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (None, "Good day."),
        (None, "Good day."),
        (4, TextGenerator().prose(30_000)),
    ]
    source_df = documents(
        spark,
        [
            *non_toxic_rows,
            (
                5,
                TextGenerator().prose(30_000)
                + " You worthless idiot, I will hurt you.",
            ),
        ],
    )
    filtered_df = drop_toxic(source_df, untrained)
    assert_rows_equal(filtered_df.select("doc_id", "text"), non_toxic_rows)
    assert preserves_source_columns(
        filtered_df, source_df
    ) and "Exchange" not in get_physical_plan(filtered_df)
    assert drop_toxic(documents(spark, []), untrained).isEmpty()


def test_learns_insults_without_overfitting_to_duplicate_documents(spark):
    generator = TextGenerator()

    def make_toxic_text(suffixes):
        return " ".join(
            f"{generator.prose(3)} Zorgl{generator.random.choice(suffixes)}."
            for _ in range(3)
        )

    toxic_texts = [make_toxic_text(["o", "ix", "um"]) for _ in range(40)] + [
        make_toxic_text(["o"]) + " Harmless rarity."
    ] * 10
    non_toxic_texts = [f"{generator.prose(9)} Take out the trash." for _ in range(300)]
    labels_df = spark.createDataFrame(
        [(doc_id, int(doc_id < 50)) for doc_id in range(350)], LABEL_SCHEMA
    )
    model = ToxicityModel.fit(
        documents(spark, enumerate(toxic_texts + non_toxic_texts)), labels_df
    )
    assert (
        model.lexicon.insults.keys() - KNOWN_INSULTS == {"zorgl*"}
        and model.lexicon.insults["trash"] == 0
    )
    unseen_df = documents(
        spark, [(1, make_toxic_text(["esk"])), (2, "Harmless rarity, you trash trash.")]
    )
    assert_rows_equal(drop_toxic(unseen_df, model).select("doc_id"), [(2,)])


def test_held_out_recall_and_precision_on_sample_data(spark, sample_dir):
    data_dir = sample_dir.replace("sf0.01", "sf0.1")
    rows = (
        toxicity_scores_job(spark, data_dir)
        .filter("held_out")
        .join(read_labels(spark, data_dir), "doc_id")
        .collect()
    )
    assert np.mean([row.predicted for row in rows if row.toxic]) >= 0.9
    assert np.mean([row.toxic for row in rows if row.predicted]) >= 0.95
