"""Remove near-duplicate paragraphs and verbatim repeated passages from the documents of a corpus."""

from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitegauge.llm.minhash import ShingleSearch, group_similar_texts
from sitegauge.llm.multi_index import MultiIndex, min_chunks_for_recall
from sitegauge.llm.passages import find_repeated_passages
from sitegauge.llm.steps import compact_partitions, store
from sitegauge.llm.tables import document_key, read_documents
from sitegauge.llm.words import iter_text_slices

MIN_WORDS = 50

_SPANS_SCHEMA = "array<struct<start: int, end: int>>"
_SPANS_ARROW_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))


def build_banded_search(
    shingle_words: int = 5,
    similarity: float = 0.8,
    recall: float = 0.999,
    max_hashes: int = 96,
) -> ShingleSearch:
    """Build a MinHash LSH search with the widest bands that achieve ``recall`` for pairs at exactly ``similarity``.

    Wider bands cause fewer collisions between dissimilar texts. The defaults give 18 bands of 5 hashes.
    """
    for band_width in range(16, 0, -1):
        index = MultiIndex(
            min_chunks_for_recall(recall, band_width, 0, 1 - similarity), band_width
        )
        if index.length <= max_hashes:
            return ShingleSearch(shingle_words, similarity, index, index.share_key)
    raise ValueError(
        f"{max_hashes} hashes cannot reach a recall of {recall} at a similarity of {similarity}"
    )


def repeated_text(
    documents: DataFrame,
    min_words: int = MIN_WORDS,
    search: ShingleSearch | None = None,
) -> DataFrame:
    """Return each row's ``doc_id``, deduplicated ``text``, ``removed_chars`` and ``removed`` character spans.

    Each line is a paragraph. Paragraphs of at least ``min_words`` words are matched using ``search``, and only the
    first of each connected component, by id and line, is kept. A passage may also start and end inside paragraphs or
    span short ones, so every sequence of ``min_words`` words that occurs in an earlier document is removed too.
    When a removal leaves whitespace on both sides, only the side with more line breaks is kept.

    Texts are never truncated. Those without duplicates, including null and empty ones, are returned unchanged. Every
    row gets a result and other columns are ignored. Null ids sort last, and texts that share an id are ordered by
    hash. Rows with the same id and text are treated as one document, not as duplicates of each other.
    """
    return _with_text_removals(
        documents.select("doc_id", "text"), min_words, search
    ).selectExpr(
        "row.doc_id",
        "coalesce(cut.text, row.text) AS text",
        "coalesce(reduce(cut.removed, 0L, (chars, span) -> chars + span.end - span.start), 0) AS removed_chars",
        f"coalesce(cut.removed, cast(array() AS {_SPANS_SCHEMA})) AS removed",
    )


def drop_repeated_text(
    documents: DataFrame,
    min_words: int = MIN_WORDS,
    search: ShingleSearch | None = None,
) -> DataFrame:
    """Deduplicate text as in :func:`repeated_text` and drop the documents whose text is removed entirely.

    All columns are preserved. If present, ``n_chars`` is recomputed for rows whose text changed.
    """
    updated_row = F.col("row").withField("text", F.col("cut.text"))
    if n_chars_type := dict(documents.dtypes).get("n_chars"):
        updated_row = updated_row.withField(
            "n_chars", F.length("cut.text").cast(n_chars_type)
        )
    retained = _with_text_removals(documents, min_words, search).filter(
        "cut.text IS DISTINCT FROM ''"
    )
    return retained.select(
        F.when(F.isnull("cut"), F.col("row")).otherwise(updated_row).alias("row")
    ).select("row.*")


def _with_text_removals(
    documents: DataFrame, min_words: int, search: ShingleSearch | None
) -> DataFrame:
    """Return each document as ``row``, with its new text and removed spans as ``cut`` (null if unchanged)."""
    texts = documents.select(document_key().alias("document"), "text")
    paragraphs = _find_repeated_paragraphs(
        texts, min_words, search or build_banded_search()
    )
    passages = find_repeated_passages(texts, min_words).select(
        "document", F.array("start", "end").alias("span")
    )
    duplicates = paragraphs.unionByName(passages, allowMissingColumns=True).groupBy(
        "document"
    )
    duplicates = store(
        compact_partitions(
            duplicates.agg(
                F.collect_set("line").alias("lines"),
                F.collect_set("span").alias("spans"),
            )
        )
    )

    keyed_documents = documents.select(
        document_key().alias("document"), F.struct("*").alias("row")
    )
    # Mark the UDF nondeterministic so that the optimizer does not evaluate it again for a filter on its result.
    remove_spans_udf = F.arrow_udf(
        _remove_spans_from_batches, f"text string, removed {_SPANS_SCHEMA}"
    ).asNondeterministic()
    affected_text = F.when(F.isnotnull("lines"), F.col("row.text"))
    return keyed_documents.join(duplicates, "document", "left").select(
        "row", remove_spans_udf(affected_text, "lines", "spans").alias("cut")
    )


def _find_repeated_paragraphs(
    texts: DataFrame, min_words: int, search: ShingleSearch
) -> DataFrame:
    """Return the ``document`` and ``line`` of each paragraph that is not the first in its near-duplicate group."""
    lines = texts.select(
        "document", F.posexplode(F.split("text", "\n")).alias("line", "text")
    )
    candidate_lines = lines.filter(F.octet_length("text") >= 2 * min_words - 1)
    paragraphs = candidate_lines.select(
        F.struct("document", "line").alias("unit"), "text"
    )
    return (
        group_similar_texts(paragraphs, search, min_words)
        .filter("unit <> first")
        .select("unit.*")
    )


def _remove_spans_from_batches(
    batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    result_type = pa.struct({"text": pa.string(), "removed": _SPANS_ARROW_TYPE})
    for columns in batches:
        for row_slice in iter_text_slices(columns[0]):
            documents = zip(*[column[row_slice].to_pylist() for column in columns])
            yield pa.array(
                [
                    _remove_spans(*document) if document[0] else None
                    for document in documents
                ],
                result_type,
            )


def _remove_spans(text: str, line_indices: list[int], spans: list[list[int]]) -> dict:
    """Remove the given lines and byte spans from ``text``, returning the new text and the removed character spans."""
    data = text.encode()
    line_starts = [0, *accumulate(len(line) + 1 for line in data.split(b"\n"))]
    spans = sorted(
        [
            *spans,
            *[[line_starts[line], line_starts[line + 1] - 1] for line in line_indices],
        ]
    )
    retained_spans = _get_retained_spans(data, spans)
    byte_offsets = [
        0,
        *[offset for span in retained_spans for offset in span],
        len(data),
    ]
    segments = [
        data[start:end].decode() for start, end in zip(byte_offsets, byte_offsets[1:])
    ]
    char_offsets = [0, *accumulate(map(len, segments))]
    removed_spans = [
        {"start": start, "end": end}
        for start, end in zip(char_offsets[::2], char_offsets[1::2])
        if start < end
    ]
    return {"text": "".join(segments[1::2]), "removed": removed_spans}


def _get_retained_spans(data: bytes, spans: list[list[int]]) -> list[tuple[int, int]]:
    """Return the byte spans that remain after removing the sorted ``spans``.

    One run of whitespace is kept between retained segments, and none next to a removal at either end of the text.
    """
    retained, removed_end, trailing = [], 0, b""
    for start, end in [*spans, [len(data), len(data)]]:
        segment = data[removed_end:start]
        if segment.strip():
            leading = segment[: len(segment) - len(segment.lstrip())]
            keep_leading = (
                leading.count(b"\n") > trailing.count(b"\n")
                if retained
                else removed_end == 0
            )
            if retained and not keep_leading:
                retained[-1] = (retained[-1][0], retained[-1][1] + len(trailing))
            trailing = segment[len(segment.rstrip()) :] if start < len(data) else b""
            retained.append(
                (
                    removed_end if keep_leading else removed_end + len(leading),
                    start - len(trailing),
                )
            )
        removed_end = max(removed_end, end)
    return retained


def repeated_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate similar paragraphs and verbatim passages of at least 50 words, keeping the first occurrence."""
    return repeated_text(read_documents(spark, data_dir))
