"""Shuffle-free column expressions for encoding text to token ids and decoding it back."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitegauge.llm.tables import read_documents
from sitegauge.llm.tokenizer import WORD_BPE_FILE, Tokenizer, resolve_tokenizer_path


def encode(text: Column | str, tokenizer: Tokenizer) -> Column:
    """Encode ``text`` to token ids without truncation. Null or empty text gives an empty array.

    Like the other expressions in this module, it depends only on its input, so duplicate rows get the same result.
    """

    @F.arrow_udf("array<int>")
    def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (ids for texts in batches for ids in tokenizer.encode(texts))

    return encode_texts(text)


def decode(ids: Column | str, tokenizer: Tokenizer) -> Column:
    """Decode token ids, including special tokens. Null and unknown ids are skipped; empty input gives empty text."""

    @F.arrow_udf("string")
    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(tokenizer.decode, batches)

    return decode_ids(ids)


def round_trip(text: Column | str, tokenizer: Tokenizer) -> Column:
    """Encode and decode ``text`` in one pass, returning a struct of token ``ids`` and ``decoded`` text."""

    @F.arrow_udf("ids array<int>, decoded string")
    def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for ids in tokenizer.encode(texts):
                yield pa.StructArray.from_arrays(
                    [ids, tokenizer.decode(ids)], ["ids", "decoded"]
                )

    return encode_and_decode(text)


def token_digests_job(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and SHA-256 digests of both results."""
    tokenizer = Tokenizer(resolve_tokenizer_path(WORD_BPE_FILE, tokenizer_dir))
    tokens = read_documents(spark, data_dir).select(
        "doc_id", round_trip("text", tokenizer).alias("tokens")
    )
    return tokens.selectExpr(
        "doc_id",
        "bigint(size(tokens.ids)) AS n_tokens",
        "sha2(concat_ws(' ', cast(tokens.ids AS array<string>)), 256) AS ids_sha256",
        "sha2(tokens.decoded, 256) AS decoded_sha256",
    )
