"""Exact top-k inner product search, using term-at-a-time scoring over an inverted index."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from sitegauge.llm.ragged import from_lists, offsets_to_row_indices, find_run_offsets
from sitegauge.llm.steps import store_measured
from sitegauge.llm.tables import read_embeddings
from sitegauge.llm.vectors import is_finite_vector

# Target number of terms per task. Small shards keep the score array in the CPU cache.
SHARD_TERMS = 500_000
QUERY_BLOCK_TERMS = 2_000_000

# Posting lists covering at least this fraction of a shard's rows are dense: adding arrays is faster than scattering.
DENSE_LIST_SHARE = 0.25

NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS levels
    FROM embeddings
    WHERE len([x FOR x IN embedding IF x IS NULL OR NOT isfinite(x)]) = 0
), scored AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.levels, v.levels)::BIGINT AS score
    FROM vectors q JOIN vectors v ON v.vec_id <> q.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scored
QUALIFY rank <= 5
"""


def to_sparse_vectors(df: DataFrame, id_column: str, vector: Column) -> DataFrame:
    """Convert dense vectors to ``id``, ``terms`` and ``weights``: the indices and values of non-zero components."""
    dense_vectors = df.select(F.col(id_column).alias("id"), vector.alias("vector"))
    return dense_vectors.selectExpr(
        "id",
        "array_compact(transform(vector, (weight, place) -> if(weight <=> 0, NULL, place))) AS terms",
        "filter(vector, weight -> NOT weight <=> 0) AS weights",
    )


def search_top_k(
    queries: DataFrame, corpus: DataFrame, k: int, skip_own_id: bool = False
) -> DataFrame:
    """Return up to ``k`` top matches per query by inner product, as ``query_id``, ``rank``, ``id`` and ``score``.

    Both inputs have an integer ``id`` and equal-length ``terms`` and ``weights`` arrays. Integer weights give
    exact 64-bit scores. Every query block is scored against every corpus shard, so a row that shares no term with
    the query is still ranked, with a score of 0. Ties go to the smaller id.

    Rows are excluded if they contain nulls, arrays of unequal length, or weights that are non-finite or large
    enough to overflow a score. For duplicate ids, the maximum ``(terms, weights)`` is kept. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    has_integer_weights = all(
        isinstance(df.schema["weights"].dataType.elementType, IntegralType)
        for df in (queries, corpus)
    )
    score_type = "bigint" if has_integer_weights else "double"
    queries, num_blocks = _assign_partitions(
        queries, score_type, "block", QUERY_BLOCK_TERMS
    )
    corpus, num_shards = _assign_partitions(corpus, score_type, "shard", SHARD_TERMS)

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _InvertedIndexShard(shard).search(block, k, skip_own_id)

    grouped_queries = queries.withColumn(
        "shard", F.expr(f"explode(sequence(0L, {num_shards - 1}))")
    ).groupBy("block", "shard")
    grouped_corpus = corpus.withColumn(
        "block", F.expr(f"explode(sequence(0L, {num_blocks - 1}))")
    ).groupBy("block", "shard")
    shard_results = grouped_queries.cogroup(grouped_corpus).applyInArrow(
        search, f"query_id bigint, id bigint, score {score_type}"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    return shard_results.select("query_id", rank.alias("rank"), "id", "score").filter(
        F.col("rank") <= k
    )


def _assign_partitions(
    df: DataFrame, score_type: str, partition_column: str, terms_per_partition: int
) -> tuple[DataFrame, int]:
    """Assign valid, deduplicated rows to hash partitions of about ``terms_per_partition`` terms.

    Return the rows with ``partition_column`` added, and the number of partitions.
    """
    max_squared_norm = "9.2e18" if score_type == "bigint" else "1e308"
    valid_rows = df.select("id", "terms", "weights").filter(
        "id IS NOT NULL AND size(array_compact(terms)) = size(terms) AND size(terms) = size(weights) "
        f"AND reduce(weights, 0d, (squares, weight) -> squares + double(weight) * weight) < {max_squared_norm}"
    )
    sparse_vector = F.struct(
        "terms", F.col("weights").cast(f"array<{score_type}>").alias("weights")
    )
    deduplicated = valid_rows.groupBy(F.col("id").cast("bigint").alias("id")).agg(
        F.max(sparse_vector).alias("content")
    )
    materialized, metrics = store_measured(
        deduplicated.select("id", "content.*"), terms=F.sum(F.size("terms") + 1)
    )
    num_partitions = math.ceil((metrics["terms"] or 1) / terms_per_partition)
    return (
        materialized.withColumn(
            partition_column, F.pmod(F.xxhash64("id"), num_partitions)
        ),
        num_partitions,
    )


class _InvertedIndexShard:
    """Inverted index mapping each term to a posting list of row indices and weights. Rows are sorted by id."""

    def __init__(self, shard: pa.Table) -> None:
        shard = shard.sort_by("id")
        self.ids = shard["id"].to_numpy()
        offsets, terms = from_lists(shard["terms"].combine_chunks())
        _, weights = from_lists(shard["weights"].combine_chunks())
        self.score_type = weights.dtype

        order = np.argsort(terms, kind="stable")
        terms, row_indices = terms[order], offsets_to_row_indices(offsets)[order]
        # Merge duplicate terms within a row into one posting by summing their weights.
        run_starts = find_run_offsets(terms, row_indices)[:-1]
        terms, row_indices, weights = (
            terms[run_starts],
            row_indices[run_starts],
            np.add.reduceat(weights[order], run_starts),
        )
        term_offsets = find_run_offsets(terms)
        self.postings = {
            term: self._posting_list(row_indices[start:stop], weights[start:stop])
            for term, start, stop in zip(
                terms[term_offsets[:-1]].tolist(), term_offsets, term_offsets[1:]
            )
        }

    def _posting_list(
        self, row_indices: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray | slice, np.ndarray]:
        if len(row_indices) < DENSE_LIST_SHARE * len(self.ids):
            return row_indices, weights
        dense_weights = np.zeros(len(self.ids), self.score_type)
        dense_weights[row_indices] = weights
        return slice(None), dense_weights

    def search(self, queries: pa.Table, k: int, skip_own_id: bool) -> pa.Table:
        """Return the top ``k`` rows of this shard for each query."""
        offsets, terms = from_lists(queries["terms"].combine_chunks())
        _, weights = from_lists(queries["weights"].combine_chunks())
        results = {"query_id": [], "id": [], "score": []}
        for query_id, start, stop in zip(
            queries["id"].to_pylist(), offsets, offsets[1:]
        ):
            scores = self._accumulate(terms[start:stop].tolist(), weights[start:stop])
            candidates = (
                np.flatnonzero(self.ids != query_id)
                if skip_own_id
                else np.arange(len(self.ids))
            )
            top_indices = candidates[_select_top_k_indices(scores[candidates], k)]
            results["query_id"] += [query_id] * len(top_indices)
            results["id"] += self.ids[top_indices].tolist()
            results["score"] += scores[top_indices].tolist()
        column_types = {
            "query_id": pa.int64(),
            "id": pa.int64(),
            "score": pa.from_numpy_dtype(self.score_type),
        }
        return pa.table(results, pa.schema(column_types))

    def _accumulate(self, terms: list, weights: np.ndarray) -> np.ndarray:
        scores = np.zeros(len(self.ids), self.score_type)
        for term, weight in zip(terms, weights):
            if term in self.postings:
                row_indices, posting_weights = self.postings[term]
                scores[row_indices] += weight * posting_weights
        return scores


def _select_top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` highest scores without sorting. Ties go to the lower index."""
    if len(scores) <= k:
        return np.arange(len(scores))
    kth_score = np.partition(scores, -k)[-k]
    return np.concatenate(
        [np.flatnonzero(scores > kth_score), np.flatnonzero(scores == kth_score)]
    )[:k]


def nearest_embeddings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 5 nearest neighbours of every 50th vector by inner product, after quantising to steps of 1/256."""
    vectors = read_embeddings(spark, data_dir).filter(
        is_finite_vector(F.col("embedding"))
    )
    corpus = to_sparse_vectors(
        vectors,
        "vec_id",
        F.transform("embedding", lambda x: F.floor(256 * x.cast("double"))),
    )
    return search_top_k(
        corpus.filter("id % 50 = 0"), corpus, k=5, skip_own_id=True
    ).withColumnRenamed("id", "vec_id")
