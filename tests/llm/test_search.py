"""Tests for exact top-k search against a brute-force sort of all scores."""

import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from sitegauge.llm.search import (
    NEAREST_EMBEDDINGS_SQL,
    nearest_embeddings_job,
    search_top_k,
)
from tests.compare import assert_rows_equal, assert_tables_equal

SPARSE_SCHEMA_TEMPLATE = "id bigint, terms array<int>, weights array<{}>"


def assert_job_matches_sql(spark, data_dir):
    with duckdb.connect() as conn:
        conn.execute(
            f"CREATE VIEW embeddings AS SELECT * FROM '{data_dir}/embeddings.parquet'"
        )
        assert_tables_equal(
            nearest_embeddings_job(spark, data_dir).toArrow(),
            pa.table(conn.sql(NEAREST_EMBEDDINGS_SQL)),
        )


def test_job_matches_sql_on_sample_data(spark, sample_dir):
    assert_job_matches_sql(spark, sample_dir)


def test_excludes_invalid_vectors_and_breaks_ties_by_lowest_id(spark, tmp_path):
    vectors = {
        0: [0.5, -0.001],
        -50: [0.0, 0.0],
        50: None,
        100: [1.0, None],
        150: [float("nan"), 1.0],
    }
    vectors |= {
        1: [float("inf"), 1.0],
        3: [0.5, 0.25],
        2: [0.5, 0.25],
        4: [-1.0, 0.001],
    }
    table = pa.table(
        {
            "vec_id": list(vectors),
            "embedding": pa.array(vectors.values(), pa.list_(pa.float32())),
        }
    )
    pq.write_table(
        table.append_column("id", pa.array([7] * 9)), tmp_path / "embeddings.parquet"
    )
    assert_job_matches_sql(spark, str(tmp_path))


@pytest.mark.parametrize(("kind", "unit"), [("int", 1), ("double", 0.25)])
def test_sparse_search_across_blocks_matches_brute_force(
    spark, monkeypatch, kind, unit
):
    monkeypatch.setattr("sitegauge.llm.search.SHARD_TERMS", 150)
    monkeypatch.setattr("sitegauge.llm.search.QUERY_BLOCK_TERMS", 40)
    rng = random.Random(0)
    terms = [
        [int(30 * rng.random() ** 3) for _ in range(rng.randint(0, 6))]
        for _ in range(150)
    ]
    rows = [
        (row_id, row_terms, [unit * rng.randint(-3, 3) for _ in row_terms])
        for row_id, row_terms in enumerate(terms)
    ]

    def dot_product(left, right):
        return sum(
            [
                a * b
                for left_term, a in zip(*left[1:])
                for right_term, b in zip(*right[1:])
                if left_term == right_term
            ],
            0 * unit,
        )

    expected = [
        (query[0], rank, row[0], dot_product(query, row))
        for query in rows[::5]
        for rank, row in enumerate(
            sorted(rows, key=lambda row: -dot_product(query, row))[:4], 1
        )
    ]
    corpus_df = spark.createDataFrame(rows, SPARSE_SCHEMA_TEMPLATE.format(kind))
    assert_rows_equal(
        search_top_k(corpus_df.filter("id % 5 = 0"), corpus_df, 4), expected
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    large_weight = 2**31 + 1
    rows = [
        (1, [0], [large_weight]),
        (1, [0], [large_weight]),
        (2, [], []),
        (None, [0], [1]),
        (3, None, None),
        (4, [0, 1], [1]),
    ]
    rows += [(5, [None], [1]), (6, [0], [None]), (7, [0], [2**62])]
    corpus_df = spark.createDataFrame(
        rows, SPARSE_SCHEMA_TEMPLATE.format("bigint")
    ).selectExpr("*", "0 AS score", "0 AS shard")
    assert_rows_equal(
        search_top_k(corpus_df.filter("id = 1"), corpus_df, 9),
        [(1, 1, 1, large_weight * large_weight), (1, 2, 2, 0)],
    )
    assert (
        search_top_k(corpus_df.limit(0), corpus_df, 1).isEmpty()
        and search_top_k(corpus_df, corpus_df.limit(0), 1).isEmpty()
    )
