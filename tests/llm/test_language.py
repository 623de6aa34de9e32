"""Tests for language identification on synthetic languages and held-out documents."""

import zlib
from itertools import pairwise, product

import numpy as np
import pytest

from sitegauge.llm.language import LanguageModel, viterbi_decode, languages_job
from sitegauge.llm.ragged import lengths_to_offsets
from sitegauge.llm.tables import read_documents
from tests.llm.made_up import TextGenerator, documents

SYLLABLES = {
    "aa": "ba ke mi lo ru sen",
    "bb": "sch ung ei tz ke ö",
    "cc": "да ко ми лу же",
    "dd": "山 川 の は 人",
}


def words(language, num_words):
    return TextGenerator(num_words, SYLLABLES[language]).text(num_words)


def identify_languages(spark, model, texts):
    rows = (
        documents(spark, enumerate(texts))
        .select("doc_id", model.identify("text"))
        .collect()
    )
    return [prediction for _, prediction in sorted(rows)]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (words(language, size), language)
        for language in SYLLABLES
        for size in (100, 300, 300)
    ]
    rows += [(None, "aa"), ("123", "digits"), ("unlabelled", None)]
    return LanguageModel.fit(spark.createDataFrame(rows, "text string, lang string"))


def test_viterbi_matches_exhaustive_search():
    offsets = lengths_to_offsets([3, 0, 7, 1, 7, 5])
    scores = np.random.default_rng(0).normal(0, 1.5, (offsets[-1], 3))
    scores[5, :2] = -np.inf
    labels = viterbi_decode(scores, offsets, switch_penalty=1.0)
    for start, stop in pairwise(offsets):
        paths = np.array(list(product(range(3), repeat=stop - start)), int)
        path_scores = scores[np.arange(start, stop), paths].sum(axis=1) - (
            np.diff(paths) != 0
        ).sum(axis=1)
        assert labels[start:stop].tolist() == paths[path_scores.argmax()].tolist()


def test_detects_language_spans_in_mixed_text(spark, model):
    segments = [("aa", 30), ("bb", 12), ("cc", 1), ("aa", 9), ("dd", 3)]
    text = " – ".join(words(*segment) for segment in segments)
    foreign_word_text = f"{words('aa', 9)} {words('bb', 1)} {words('aa', 8)}"
    mixed_result, foreign_word_result = identify_languages(
        spark, model, [text, foreign_word_text]
    )
    assert [
        (span.lang, text[span.start : span.end]) for span in mixed_result.spans
    ] == [(s[0], words(*s)) for s in segments]
    assert mixed_result.lang == "aa" and 0.5 < mixed_result.score < 0.9
    assert [span.lang for span in foreign_word_result.spans] == ["aa"]


def test_handles_edge_case_texts(spark, model):
    long_text = f"{words('aa', 5000)} {words('bb', 30_000)}"
    predictions = identify_languages(
        spark, model, [None, "", "12 ?! ́", "ДАКО", "ДАКО", "λόγος", long_text]
    )
    assert model.languages == list(SYLLABLES)
    assert [tuple(row) for row in predictions[:3]] == [("und", 0.0, [])] * 3
    assert [(row.lang, row.score) for row in predictions[3:5]] == [("cc", 1.0)] * 2
    assert predictions[5].lang in SYLLABLES and predictions[5].score == 0
    assert predictions[6].lang == "bb"


def test_model_fit_on_empty_input_predicts_undetermined(spark):
    model = LanguageModel.fit(spark.createDataFrame([], "text string, lang string"))
    assert [
        (row.lang, row.score)
        for row in identify_languages(spark, model, ["words", None])
    ] == [("und", 0.0)] * 2
    assert identify_languages(spark, model, []) == []


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    rows = (
        languages_job(spark, sample_dir)
        .join(read_documents(spark, sample_dir), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        and 0 <= row.score <= 1
        for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) >= 0.99
