"""Build training sequences from raw documents: quality and toxicity filtering, deduplication, and packing.

Each stage takes the Spark session, the previous stage's output, and the input table directory. All stages except
the last preserve the input columns, regardless of their names. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from sitegauge.llm.near_duplicates import drop_near_duplicates
from sitegauge.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from sitegauge.llm.quality import QualityModel, drop_low_quality
from sitegauge.llm.repeated_text import drop_repeated_text
from sitegauge.llm.steps import store
from sitegauge.llm.tables import read_documents, read_training_labels
from sitegauge.llm.tokenizer import BYTE_BPE_FILE, Tokenizer, resolve_tokenizer_path
from sitegauge.llm.toxicity import ToxicityModel, drop_toxic


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with low-quality, null or blank text. Rows are classified by text only, regardless of ID."""
    return drop_low_quality(
        docs, QualityModel.fit(docs, read_training_labels(spark, sf_dir, "quality"))
    )


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents. Rows are classified by text only; rows with null or blank text are kept."""
    return drop_toxic(
        docs, ToxicityModel.fit(docs, read_training_labels(spark, sf_dir, "toxic"))
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop duplicate rows and near-duplicates (80% five-word shingle overlap), keeping the lowest ID per group."""
    return drop_near_duplicates(docs)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages of 50 or more words from all but the first document, dropping any left empty."""
    return drop_repeated_text(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all input rows into sequences of at most 1,024 tokens.

    Returns one row per sequence, with its 16-bit token IDs and source documents.
    """
    return assemble_sequences(
        pack_pieces(
            tokenize_and_split(
                docs, Tokenizer(resolve_tokenizer_path(BYTE_BPE_FILE)), id_bytes=2
            )
        )
    )


STAGES = [
    ("quality", filter_quality),
    ("toxicity", filter_toxicity),
    ("near_duplicates", deduplicate_documents),
    ("repeated_text", deduplicate_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
