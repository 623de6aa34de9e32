"""Incremental token counts that are updated after edits without re-encoding whole documents.

Each document stores a segment tree whose leaves are runs of pre-tokens. Whether a position is a valid split point
depends only on the two adjacent characters, so an edit invalidates only the leaves covering the edited range plus
one character on either side.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitegauge.llm.ragged import lengths_to_offsets, concat_ranges, row_sums
from sitegauge.llm.segment_tree import Leaves, SegmentTree
from sitegauge.llm.tables import read_documents
from sitegauge.llm.tokenizer import BYTE_BPE_FILE, Tokenizer, resolve_tokenizer_path
from sitegauge.llm.words import SLICE_BYTES, rebatch_rows

# Target number of words per leaf. Smaller values make edits cheaper but trees larger.
LEAF_WORDS = 32

_COUNTS_SCHEMA = (
    "n_tokens bigint, encoded_chars bigint, char_sums array<int>, token_sums array<int>"
)


def count_tokens(documents: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Count the tokens in each document and build its segment tree.

    Returns ``doc_id``, ``text``, ``n_tokens``, ``encoded_chars`` (the number of characters this step encoded), and
    the tree as ``char_sums`` and ``token_sums``. Persist the result and pass it to :func:`apply_edits` with the
    same tokenizer.

    Texts are never truncated, and a null text has zero tokens. Every input row produces an output row regardless
    of its ID. Other columns are ignored.
    """

    def build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tree_iter = map(SegmentTree.over, _build_leaves(batch["text"], tokenizer))
            for chunk in rebatch_rows([batch]):
                trees = list(islice(tree_iter, len(chunk)))
                yield _build_counts_batch(
                    chunk["doc_id"],
                    chunk["text"],
                    trees,
                    [tree.chars[1] for tree in trees],
                )

    texts = documents.select(F.col("doc_id").cast("bigint"), "text")
    return texts.mapInArrow(
        build_trees, f"doc_id bigint, text string, {_COUNTS_SCHEMA}"
    )


def apply_edits(
    token_counts: DataFrame, edits: DataFrame, tokenizer: Tokenizer
) -> DataFrame:
    """Apply one revision's edits to the output of :func:`count_tokens` and add a ``token_change`` column.

    Each edit has a ``doc_id``, a ``start``, the number of ``deleted`` characters and the ``inserted`` text. All
    positions are zero-based character offsets into the text before the revision. Out-of-range positions are
    clamped, overlapping deletions are merged, and a null means nothing is deleted or inserted.

    Edits with a null start or an unknown document are ignored. Edits are deduplicated by document and start,
    keeping the greatest (deleted, inserted) pair, so duplicates are harmless and the number of edits per document
    is bounded by its old plus new characters. An edit applies to every row with its ``doc_id``. A null text is
    treated as empty when edited.
    """
    max_change = F.expr(
        "max(struct(greatest(bigint(deleted), 0) AS deleted, coalesce(inserted, '') AS inserted))"
    )
    edits_by_document = (
        edits.filter("doc_id IS NOT NULL AND start IS NOT NULL")
        .groupBy("doc_id", F.expr("greatest(bigint(start), 0) AS start"))
        .agg(max_change.alias("change"))
        .groupBy("doc_id")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(start, change.deleted, change.inserted))) AS edits"
            )
        )
    )

    def update_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _apply_edits_to_batch(batch, tokenizer)
            for batch in rebatch_rows(batches, 4 * SLICE_BYTES)
        )

    documents = token_counts.select(
        "doc_id", "text", "n_tokens", "char_sums", "token_sums"
    )
    with_edits = documents.join(edits_by_document, "doc_id", "left")
    return with_edits.mapInArrow(
        update_batches,
        f"doc_id bigint, text string, {_COUNTS_SCHEMA}, token_change bigint",
    )


@dataclass
class _EditRegion:
    """A range of adjacent leaf ``nodes``, with its original character span and its (start, end, inserted) edits."""

    nodes: range
    start: int
    end: int
    edits: list[tuple[int, int, str]] = field(default_factory=list)


def _apply_edits_to_batch(
    batch: pa.RecordBatch, tokenizer: Tokenizer
) -> pa.RecordBatch:
    texts = batch["text"].to_pylist()
    trees = list(
        map(
            SegmentTree,
            _to_python_lists(batch["char_sums"]),
            _to_python_lists(batch["token_sums"]),
        )
    )
    regions_by_row = [
        _find_edited_regions(tree, edits or [])
        for tree, edits in zip(trees, batch["edits"].to_pylist())
    ]
    edited_parts = [
        [
            _splice_text(text or "", region.start, region.end, region.edits)
            for region in regions
        ]
        for text, regions in zip(texts, regions_by_row)
    ]
    leaves = _build_leaves(
        pa.array([part for parts in edited_parts for part in parts], pa.string()),
        tokenizer,
    )
    for row, (regions, parts) in enumerate(zip(regions_by_row, edited_parts)):
        if regions:
            replacements = [
                (region.start, region.end, part) for region, part in zip(regions, parts)
            ]
            texts[row] = _splice_text(
                texts[row] or "", 0, trees[row].chars[1], replacements
            )
            trees[row] = trees[row].replaced(
                [(region.nodes, next(leaves)) for region in regions]
            )
    encoded_chars = [sum(map(len, parts)) for parts in edited_parts]
    updated = _build_counts_batch(
        batch["doc_id"], pa.array(texts, batch["text"].type), trees, encoded_chars
    )
    return updated.append_column(
        "token_change", pc.subtract(updated["n_tokens"], batch["n_tokens"])
    )


def _find_edited_regions(tree: SegmentTree, edits: list[dict]) -> list[_EditRegion]:
    regions, length = [], tree.chars[1]
    for edit in edits:
        start = min(edit["start"], length)
        end = min(edit["start"] + edit["deleted"], length)
        (first_leaf, first_start, _), (last_leaf, _, last_end) = tree.locate(
            start - 1
        ), tree.locate(end)
        if not regions or first_leaf >= regions[-1].nodes.stop:
            regions.append(
                _EditRegion(range(first_leaf, first_leaf), first_start, first_start)
            )
        region = regions[-1]
        region.nodes = range(region.nodes.start, max(region.nodes.stop, last_leaf + 1))
        region.end = max(region.end, last_end)
        region.edits.append((start, end, edit["inserted"]))
    return regions


def _splice_text(
    text: str, start: int, end: int, edits: list[tuple[int, int, str]]
) -> str:
    """Return ``text[start:end]`` with ``edits`` applied. The edits must be sorted and within that range."""
    parts = []
    for edit_start, edit_end, inserted in edits:
        parts += [text[start:edit_start], inserted]
        start = max(start, edit_end)
    return "".join([*parts, text[start:end]])


def _build_leaves(texts: pa.Array, tokenizer: Tokenizer) -> Iterator[Leaves]:
    """Yield each text's leaves. A remainder under half a leaf merges into the last leaf, so edits rarely add leaves."""
    for segments in tokenizer.segments(texts):
        word_counts = np.diff(segments.offsets)
        leaf_counts = np.maximum(
            (word_counts + LEAF_WORDS // 2) // LEAF_WORDS, word_counts > 0
        )
        leaf_starts = np.repeat(
            segments.offsets[:-1], leaf_counts
        ) + LEAF_WORDS * concat_ranges(0, leaf_counts)
        leaf_boundaries = np.append(leaf_starts, segments.offsets[-1])
        char_counts = row_sums(
            pc.utf8_length(segments.texts).to_numpy(), leaf_boundaries
        ).tolist()
        token_counts = np.diff(
            segments.ids.offsets.to_numpy()[leaf_boundaries]
        ).tolist()
        leaves, offsets = (
            list(zip(char_counts, token_counts)),
            lengths_to_offsets(leaf_counts).tolist(),
        )
        yield from (leaves[start:stop] for start, stop in zip(offsets, offsets[1:]))


def _to_python_lists(lists: pa.ListArray) -> list[list[int]]:
    return [values.tolist() for values in lists.to_numpy(zero_copy_only=False)]


def _build_counts_batch(
    doc_ids: pa.Array,
    texts: pa.Array,
    trees: list[SegmentTree],
    encoded_chars: list[int],
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "doc_id": doc_ids,
            "text": texts,
            "n_tokens": pa.array([tree.tokens[1] for tree in trees], pa.int64()),
            "encoded_chars": pa.array(encoded_chars, pa.int64()),
            "char_sums": pa.array([tree.chars for tree in trees], pa.list_(pa.int32())),
            "token_sums": pa.array(
                [tree.tokens for tree in trees], pa.list_(pa.int32())
            ),
        }
    )


def token_trees_job(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in every document and build the segment trees needed for incremental updates."""
    return count_tokens(
        read_documents(spark, data_dir),
        Tokenizer(resolve_tokenizer_path(BYTE_BPE_FILE, tokenizer_dir)),
    )
