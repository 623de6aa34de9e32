"""Tests for incremental token counts against fully re-encoding the edited texts."""

import random

from sitegauge.llm.segment_tree import SegmentTree
from sitegauge.llm.token_counts import apply_edits, count_tokens
from tests.compare import assert_rows_equal
from tests.llm.made_up import TextGenerator, documents
from tests.llm.test_bpe import FRAGMENTS, encode_with_reference

EDIT_SCHEMA = "doc_id bigint, start bigint, deleted bigint, inserted string"


def patched(text, edits):
    deleted_offsets = {
        offset for _, start, count, _ in edits for offset in range(start, start + count)
    }
    insertions = {start: inserted_text for _, start, _, inserted_text in edits}
    return "".join(
        insertions.get(offset, "") + char * (offset not in deleted_offsets)
        for offset, char in enumerate([*text, ""])
    )


def test_segment_tree_locates_leaves_and_maintains_sums():
    tree = SegmentTree.over([(4, 1), (6, 2), (5, 3)])
    assert [tree.locate(offset) for offset in (-1, 3, 4, 99)] == [
        (4, 0, 4),
        (4, 0, 4),
        (5, 4, 10),
        (6, 10, 15),
    ]
    assert tree.replaced([(range(4, 6), [(1, 1)])]) == SegmentTree.over(
        [(1, 1), (0, 0), (5, 3)]
    )
    assert tree.replaced([(range(4, 5), [(2, 1)] * 4)]) == SegmentTree.over(
        [(2, 1)] * 4 + [(5, 3)]
    )


def test_counts_stay_exact_over_several_revisions(
    spark, tokenizer, library, monkeypatch
):
    monkeypatch.setattr("sitegauge.llm.token_counts.LEAF_WORDS", 2)
    rng = random.Random(0)

    def make_random_text(max_fragments):
        return "".join(rng.choices(FRAGMENTS, k=rng.randint(0, max_fragments)))

    def make_random_edits(doc_id, text):
        starts = {rng.randint(0, len(text)) for _ in range(rng.randint(0, 5))}
        return [
            (
                doc_id,
                start,
                rng.choice([0, 1, 2, 30]),
                make_random_text(rng.choice([1, 20])),
            )
            for start in starts
        ]

    texts = [make_random_text(80) for _ in range(400)]
    counts_df = count_tokens(documents(spark, enumerate(texts)), tokenizer)
    for _ in range(3):
        edits, previous_tokens = [
            make_random_edits(*document) for document in enumerate(texts)
        ], encode_with_reference(library, texts)
        texts = list(map(patched, texts, edits))
        counts_df = apply_edits(
            counts_df, spark.createDataFrame(sum(edits, []), EDIT_SCHEMA), tokenizer
        ).checkpoint()
        expected_counts = [
            (len(new), len(new) - len(old))
            for old, new in zip(previous_tokens, encode_with_reference(library, texts))
        ]
        expected = [
            (doc_id, text, *expected_counts[doc_id])
            for doc_id, text in enumerate(texts)
        ]
        assert_rows_equal(
            counts_df.select("doc_id", "text", "n_tokens", "token_change"), expected
        )


def test_small_edit_reencodes_only_part_of_long_text(spark, tokenizer, library):
    text = TextGenerator().prose(20_000)
    edit = (1, 500_000, 12, "new words")
    counts_df = count_tokens(documents(spark, [(1, text)]), tokenizer)
    (row,) = apply_edits(
        counts_df, spark.createDataFrame([edit], EDIT_SCHEMA), tokenizer
    ).collect()
    assert (
        row.n_tokens == len(*encode_with_reference(library, [patched(text, [edit])]))
        and row.encoded_chars < 1000
    )


def test_handles_edge_case_rows_and_edits(spark, tokenizer, library):
    counts_df = count_tokens(
        documents(spark, [(1, None), (2, None), (3, "a b"), (3, "a b"), (None, "c")]),
        tokenizer,
    )
    edits = [
        (2, 5, 5, "new"),
        (3, -4, None, "x "),
        (3, -4, None, "x "),
        (3, 2, 2**63 - 1, None),
        (3, 99, 0, "!"),
    ]
    edits = spark.createDataFrame(
        [*edits, (3, None, 1, "no"), (None, 0, 1, "no"), (9, 0, 1, "no")], EDIT_SCHEMA
    )
    rows = [(1, None), (2, "new"), (3, "x a !"), (3, "x a !"), (None, "c")]
    expected = [
        (doc_id, text, len(*encode_with_reference(library, [text])))
        for doc_id, text in rows
    ]
    assert_rows_equal(
        apply_edits(counts_df, edits, tokenizer).select("doc_id", "text", "n_tokens"),
        expected,
    )
    assert apply_edits(
        count_tokens(documents(spark, []), tokenizer), edits, tokenizer
    ).isEmpty()
