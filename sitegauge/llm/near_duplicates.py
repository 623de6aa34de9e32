"""Near-duplicate detection by a multi-index Hamming join of b-bit MinHash signatures (Li and König, WWW 2010)."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitegauge.llm.minhash import ShingleSearch, group_similar_texts
from sitegauge.llm.multi_index import MultiIndex, binomial_cdf
from sitegauge.llm.tables import MISSING_ID, document_key, read_documents


def build_hamming_search(
    shingle_words: int = 5,
    similarity: float = 0.8,
    recall: float = 0.9999,
    max_hashes: int = 160,
    chunk_errors: int = 1,
    bits: int = 16,
) -> ShingleSearch:
    """Build a search that finds all signature pairs within a Hamming radius, using the most selective chunks.

    The radius is chosen so that a pair at exactly ``similarity`` is found with probability at least ``recall``. The
    false negative rate drops steeply for more similar pairs. The defaults give 25 chunks of 6 hashes and radius 49.
    """
    for chunk_length in range(16, chunk_errors, -1):
        for num_chunks in range(1, max_hashes // chunk_length + 1):
            index = MultiIndex(num_chunks, chunk_length, chunk_errors)
            if binomial_cdf(index.radius, index.length, 1 - similarity) >= recall:
                return ShingleSearch(
                    shingle_words, similarity, index, index.within_radius, bits
                )
    raise ValueError(
        f"{max_hashes} hashes cannot reach a recall of {recall} at a similarity of {similarity}"
    )


def find_near_duplicate_groups(
    documents: DataFrame, search: ShingleSearch | None = None
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in the connected component) and ``kept``.

    Text is split on ASCII whitespace, and only A to Z are lowercased. Two documents match if the Jaccard similarity
    of their shingle sets meets the threshold of ``search``. Texts are never truncated. A text shorter than a shingle
    forms a single shingle, and null or blank texts never match.

    Every input row gets a result, and extra columns are ignored. Null ids sort last. If a group's minimum id has
    several texts, only one is kept. Rows with identical id and text get the same result.
    """
    return _group_documents(documents, search).selectExpr(
        f"nullif(unit.id, {MISSING_ID}) AS doc_id",
        "n_shingles",
        f"nullif(first.id, {MISSING_ID}) AS component_id",
        "unit = first AS kept",
    )


def drop_near_duplicates(
    documents: DataFrame, search: ShingleSearch | None = None
) -> DataFrame:
    """Return the rows kept by :func:`find_near_duplicate_groups` with all columns, deduplicated by id and text."""
    duplicate_keys = (
        _group_documents(documents, search).filter("unit <> first").select("unit")
    )
    keyed_rows = documents.select(
        document_key().alias("unit"), F.struct("*").alias("row")
    )
    dedup_window = Window.partitionBy("unit").orderBy(
        F.xxhash64(F.to_json(F.col("row").dropFields("text")))
    )
    deduplicated = keyed_rows.withColumn(
        "repeat", F.row_number().over(dedup_window)
    ).filter("repeat = 1")
    return deduplicated.join(duplicate_keys, "unit", "left_anti").select("row.*")


def _group_documents(documents: DataFrame, search: ShingleSearch | None) -> DataFrame:
    return group_similar_texts(
        documents.select(document_key().alias("unit"), "text"),
        search or build_hamming_search(),
    )


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with at least 80% Jaccard similarity on four-word shingles, and flag one per group to keep."""
    return find_near_duplicate_groups(
        read_documents(spark, data_dir), build_hamming_search(shingle_words=4)
    )
