"""Tests for paragraph and passage deduplication against a brute-force reference."""

import pytest

from sitegauge.llm.multi_index import MultiIndex
from sitegauge.llm.repeated_text import (
    _remove_spans,
    build_banded_search,
    drop_repeated_text,
    repeated_text,
)
from tests.compare import assert_rows_equal
from tests.llm.brute_force import expected_words_after_dedup, split_words
from tests.llm.made_up import TextGenerator, documents, preserves_source_columns


def test_lsh_bands_are_tuned_for_recall():
    assert build_banded_search().index == MultiIndex(18, 5)
    assert 1 - (1 - 0.8**5) ** 18 >= 0.999 > 1 - (1 - 0.8**5) ** 17


@pytest.mark.parametrize(
    ("text", "lines", "spans", "left"),
    [
        ("a\nb\nc", [1], [], "a\nc"),
        ("a\nb\n", [0], [], "b\n"),
        (" a\nb", [1], [], " a"),
        ("a b\n\nc", [], [[2, 3]], "a\n\nc"),
        ("é\nb c d e", [], [[3, 6], [5, 8]], "é\ne"),
        ("a b c d", [], [[2, 3], [4, 5]], "a d"),
        (" a \n", [], [[1, 2]], ""),
    ],
)
def test_span_removal_leaves_single_whitespace_run(text, lines, spans, left):
    assert _remove_spans(text, lines, spans)["text"] == left


def test_deduplication_matches_brute_force(strained_spark, small_blocks):
    generator = TextGenerator(syllables="ba ké mi lo rü sen 中 vo pli dun")
    paragraph = generator.text(120)
    at_threshold = generator.text(50)
    below_threshold = generator.text(49)
    common_passage = generator.text(70)
    multiline = "\n".join(generator.text(6) for _ in range(10))
    texts = [
        f"{generator.text(9)}\n{generator.edited(paragraph, num_edits)}\n{generator.text(9)}"
        for num_edits in (0, 1, 2, 3, 9)
    ]
    texts += [
        f"{generator.text(30)} {passage} {generator.text(45)}"
        for passage in [
            at_threshold,
            at_threshold.replace("ba", "BA"),
            below_threshold,
            below_threshold,
            multiline,
            multiline.replace("\n", " "),
        ]
    ]
    texts += [
        f"{generator.text(prefix_length)} {common_passage} {generator.text(40)}"
        for prefix_length in range(1, 40)
    ]
    texts += [texts[5], "\n".join([generator.text(55)] * 2), "so " * 80, "so " * 60]
    texts += [generator.text(200), "", "short", "short"]
    generator.random.shuffle(texts)

    expected = expected_words_after_dedup(dict(enumerate(texts)), 50)
    result = repeated_text(documents(strained_spark, enumerate(texts))).collect()
    assert {row.doc_id: split_words(row.text) for row in result} == expected
    for row in result:
        text = texts[row.doc_id]
        removed_offsets = {
            offset for span in row.removed for offset in range(span.start, span.end)
        }
        assert row.text == "".join(
            char for offset, char in enumerate(text) if offset not in removed_offsets
        )
        assert row.removed_chars == len(removed_offsets) and bool(removed_offsets) == (
            expected[row.doc_id] != split_words(text)
        )


def test_handles_edge_case_rows_and_preserves_columns(spark):
    generator = TextGenerator()
    passage = generator.text(60)
    long_text = generator.text(100_000)
    prefix = generator.text(30)
    first_text = f"{long_text} {passage}"
    last_text = f"{prefix} {passage} end"
    rows = [
        (1, first_text),
        (1, first_text),
        (2, passage),
        (2, "other"),
        (None, last_text),
        (3, None),
        (4, ""),
        (5, " "),
    ]
    source_df = documents(spark, rows).selectExpr("*", "-1 AS n_chars")
    deduplicated_df = drop_repeated_text(source_df)
    unchanged_rows = [
        (doc_id, text, -1) for doc_id, text in rows if text not in (passage, last_text)
    ]
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text", "n_chars"),
        [*unchanged_rows, (None, f"{prefix} end", len(prefix) + 4)],
    )
    assert preserves_source_columns(deduplicated_df, source_df)


def test_keeps_one_copy_of_passage_across_null_id_documents(spark, small_blocks):
    generator = TextGenerator()
    passage = generator.text(70)
    rows = [
        (None, f"{generator.text(30)} before{i} {passage} after{i}") for i in range(40)
    ]
    result = repeated_text(documents(spark, rows)).collect()
    assert sorted(row.removed_chars for row in result) == [0] + [len(passage) + 1] * 39
    assert sum(passage in row.text for row in result) == 1


def test_empty_input_returns_no_rows(spark):
    assert repeated_text(documents(spark, [])).isEmpty()
