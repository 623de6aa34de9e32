"""Tests for BPE encoding and decoding, using the tokenizers library as the reference."""

import json
from hashlib import sha256
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from sitegauge.llm.bpe import decode, encode, token_digests_job
from sitegauge.llm.merges import MergeRules
from sitegauge.llm.ragged import lengths_to_offsets, offsets_to_row_indices
from sitegauge.llm.tables import read_documents
from sitegauge.llm.tokenizer import WORD_BPE_FILE, Tokenizer, resolve_tokenizer_path
from tests.compare import assert_rows_equal
from tests.llm.made_up import TextGenerator, documents

FRAGMENTS = [
    *"aab  \n\t\r'stLİΣé́\x1c\x85\xa0　中😀1²!.,Éß×\0",
    "<|endoftext|>",
    "</w>",
    " the",
    "'ll",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text()


def encode_with_reference(library, texts):
    return [
        encoding.ids
        for encoding in library.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


@settings(deadline=None, max_examples=60)
@given(texts=st.lists(TEXTS, min_size=10, max_size=30))
def test_encode_and_decode_match_reference_for_arbitrary_text(
    tokenizer, library, texts
):
    ids = pa.concat_arrays(tokenizer.encode(pa.array(texts)))
    expected = encode_with_reference(library, texts)
    assert ids.to_pylist() == expected
    assert tokenizer.decode(ids).to_pylist() == library.decode_batch(
        expected, skip_special_tokens=False
    )


def test_encode_falls_back_to_merge_only_for_incorrect_guesses(monkeypatch):
    # The alphabet is {0, 1}. Token 7 is unreachable because the (1, 1) pair inside it merges first.
    rules = MergeRules(
        [(1, 1, 2), (0, 1, 3), (0, 0, 4), (3, 0, 5), (4, 4, 6), (3, 1, 7), (2, 1, 8)],
        size=9,
    )
    words = [word for length in range(1, 10) for word in product((0, 1), repeat=length)]
    symbols = np.concatenate(words).astype(np.int32)
    offsets = lengths_to_offsets([len(word) for word in words])
    expected, (guessed, _) = rules.merge(
        symbols, offsets_to_row_indices(offsets)
    ), rules.guess(symbols, offsets)
    original_merge, merged_words = rules.merge, set()
    monkeypatch.setattr(
        rules,
        "merge",
        lambda symbols, words: merged_words.update(words)
        or original_merge(symbols, words),
    )
    assert np.array_equal(rules.encode(symbols, offsets), expected)
    assert merged_words == set(
        offsets_to_row_indices(offsets)[guessed != expected]
    ) and 0 < len(merged_words) < len(words)


def test_spark_encode_and_decode_handle_edge_cases(spark, tokenizer, library):
    long_word = TextGenerator().text(2000).replace(" ", "")
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (None, "Twice"),
        (None, "Twice"),
        (4, TextGenerator().prose(20_000)),
    ]
    rows += [(5, "a" * 10_001), (6, long_word)]
    source_df = documents(spark, rows)
    encoded_df = source_df.select("doc_id", encode("text", tokenizer).alias("ids"))
    expected_ids = encode_with_reference(library, [text for _, text in rows])
    expected_texts = library.decode_batch(expected_ids, skip_special_tokens=False)
    result_df = encoded_df.withColumn("text", decode("ids", tokenizer))
    assert_rows_equal(
        result_df, zip([doc_id for doc_id, _ in rows], expected_ids, expected_texts)
    )
    assert source_df.limit(0).select(encode("text", tokenizer)).isEmpty()


def test_decode_skips_invalid_token_ids(spark, tokenizer, library):
    ids_df = spark.createDataFrame(
        [(None,), ([70, None, -1, 10**6, 127],)], "ids array<int>"
    )
    assert_rows_equal(
        ids_df.select(decode("ids", tokenizer)), [("",), (library.decode([70, 127]),)]
    )


def test_rejects_unsupported_tokenizer(tokenizer_file, tmp_path):
    unsupported_config = json.loads(
        Path(tokenizer_file).read_text(encoding="utf-8")
    ) | {"normalizer": {"type": "NFKD"}}
    (tmp_path / "changed.json").write_text(json.dumps(unsupported_config))
    with pytest.raises(ValueError, match="supported"):
        Tokenizer(str(tmp_path / "changed.json"))


def test_job_matches_reference_on_sample_data(spark, sample_dir):
    library = tokenizers.Tokenizer.from_file(resolve_tokenizer_path(WORD_BPE_FILE))
    texts = dict(read_documents(spark, sample_dir).select("doc_id", "text").collect())

    def compute_digests(ids):
        payloads = (
            " ".join(map(str, ids)),
            library.decode(ids, skip_special_tokens=False),
        )
        return [sha256(payload.encode()).hexdigest() for payload in payloads]

    expected = [
        (doc_id, len(ids), *compute_digests(ids))
        for doc_id, ids in zip(texts, encode_with_reference(library, texts.values()))
    ]
    assert_rows_equal(token_digests_job(spark, sample_dir), expected)
