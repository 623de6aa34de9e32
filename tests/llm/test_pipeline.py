"""End-to-end tests for the corpus pipeline. The low-quality and toxic examples are synthetic."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import tokenizers

import corpus_pipeline
from sitegauge.llm.__main__ import main
from sitegauge.llm.steps import store
from sitegauge.llm.tokenizer import BYTE_BPE_FILE, resolve_tokenizer_path
from tests.compare import assert_rows_equal
from tests.llm.made_up import TextGenerator, documents, preserves_source_columns
from tests.llm.test_bpe import encode_with_reference
from tests.llm.test_quality import make_corrupted_text


def write_labels(data_dir, rows):
    columns = np.array(rows, np.int64).reshape(-1, 3).T
    pq.write_table(
        pa.table(list(columns), ["doc_id", "quality", "toxic"]),
        data_dir / "labels.parquet",
    )


def test_each_stage_removes_expected_content_and_preserves_clean_documents(
    spark, tmp_path
):
    generator = TextGenerator()
    passage = generator.prose(12)
    prefix = generator.prose(9)
    suffix = generator.prose(9)
    original = generator.prose(40)
    clean = [(doc_id, generator.prose(5 + doc_id % 30)) for doc_id in range(100)]
    clean += [(100, original), (101, f"{generator.prose(9)} {passage}")]
    clean += [(102, generator.prose(5000)), (None, generator.prose(9))]
    low_quality = [
        (doc_id, make_corrupted_text(generator)) for doc_id in range(200, 260)
    ] + [(260, None), (261, "")]
    toxic = [(300, f"{generator.prose(9)} You stupid idiot, I will hurt you.")]
    duplicates = [(400, original), (401, generator.edited(original, 2)), clean[7]]
    with_passage = [(500, f"{prefix} {passage} {suffix}")]
    without_passage = [(500, f"{prefix} {suffix}")]
    write_labels(
        tmp_path,
        [(doc_id, doc_id < 200, 0) for doc_id in [*range(80), *range(200, 250)]],
    )

    expected_by_stage = [
        clean + with_passage + duplicates + toxic,
        clean + with_passage + duplicates,
        clean + with_passage,
    ]
    docs_df = source_df = documents(spark, expected_by_stage[0] + low_quality)
    for (_, stage), expected in zip(
        corpus_pipeline.STAGES, [*expected_by_stage, clean + without_passage]
    ):
        docs_df = store(stage(spark, docs_df, str(tmp_path)))
        assert_rows_equal(docs_df.select("doc_id", "text"), expected)
        assert preserves_source_columns(docs_df, source_df)

    sequences = corpus_pipeline.pack_sequences(spark, docs_df, str(tmp_path)).collect()
    library = tokenizers.Tokenizer.from_file(resolve_tokenizer_path(BYTE_BPE_FILE))
    expected_tokens = [
        token
        for ids in encode_with_reference(library, [text for _, text in expected])
        for token in (*ids, 2)
    ]
    assert sorted(
        np.frombuffer(b"".join(row.ids for row in sequences), "<u2")
    ) == sorted(expected_tokens)
    assert {doc_id for row in sequences for doc_id in row.doc_ids} == dict(
        expected
    ).keys()


def test_empty_input_returns_no_sequences(spark, tmp_path):
    write_labels(tmp_path, [])
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_cli_runs_job(spark, tmp_path):
    documents(spark, [(1, "Two words")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    main(["token_trees", str(tmp_path), str(tmp_path / "counts")])
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "counts")).select("doc_id", "n_tokens"),
        [(1, 2)],
    )
