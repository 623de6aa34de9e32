"""Readers for the corpus tables, and helpers for selecting training data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitegauge.llm.steps import set_default_arrow_batch_size
from sitegauge.sources.tables import table_path

# Sentinel that replaces null ids in comparisons, so that those rows sort last.
MISSING_ID = 2**63 - 1


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang`` and any other metadata columns."""
    set_default_arrow_batch_size(spark)
    return spark.read.parquet(table_path(data_dir, "documents"))


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``quality`` and ``toxic`` labels (0 or 1), which cover a subset of the ``doc_id`` values."""
    return spark.read.parquet(table_path(data_dir, "labels"))


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings table: ``vec_id``, ``embedding`` and ``label``."""
    return spark.read.parquet(table_path(data_dir, "embeddings"))


def document_key() -> Column:
    """Return a composite key that orders and identifies documents, even if an id is null or shared by several texts."""
    return F.expr(
        f"struct(coalesce(bigint(doc_id), {MISSING_ID}) AS id, xxhash64(coalesce(text, '')) AS text_hash)"
    )


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether a document is in ``fold``, assigned deterministically by its id's CRC-32. Null ids have no fold."""
    return F.expr(f"crc32(string(doc_id)) % {num_folds} <=> {fold}")


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set whose labels are reserved for evaluation."""
    return in_fold(5, 0)


def read_training_labels(
    spark: SparkSession, data_dir: str, label_column: str
) -> DataFrame:
    """Read ``doc_id`` and ``label_column`` (aliased to ``label``) for the documents that are not held out."""
    return (
        read_labels(spark, data_dir)
        .filter(~is_held_out())
        .select("doc_id", F.col(label_column).alias("label"))
    )


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample at most ``max_examples`` documents by id hash, returning ``doc_id``, ``text`` and ``label``.

    Labels other than 0 and 1 are ignored. If an id has several labels or texts, the maximum is used.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL AND label IN (0, 1)")
    deduplicated_labels = valid_labels.groupBy("doc_id").agg(
        F.max("label").cast("int").alias("label")
    )
    sampled_labels = deduplicated_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    examples = documents.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return examples.groupBy("doc_id", "label").agg(F.max("text").alias("text"))


def score_documents(documents: DataFrame, score: Column, threshold: float) -> DataFrame:
    """Return ``doc_id``, ``held_out``, ``score`` and ``predicted``, which is 1 if the score is at least ``threshold``."""
    scored = documents.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
