"""Pack documents into training sequences with best-two-fit (Friesen and Langston, SIAM J. Discrete Math. 1991).

Pieces of equal length are interchangeable, so the bin packing plan is computed from a length histogram whose size
depends only on the capacity. Executors then index the pieces of each length and look up their slots in the plan. The
result is equivalent to packing the whole corpus at once.
"""

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitegauge.llm.ragged import (
    from_lists,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    to_binary,
)
from sitegauge.llm.steps import store
from sitegauge.llm.tables import read_documents
from sitegauge.llm.tokenizer import BYTE_BPE_FILE, Tokenizer, resolve_tokenizer_path
from sitegauge.operators.skew import SPLITS_PER_TASK
from sitegauge.session import get_shuffle_partitions

MAX_SEQUENCE_LENGTH = 1024
END_OF_DOCUMENT_ID = 2

# Minimum length of a swapped-in piece, as a fraction of the capacity. Swapping in short pieces can exhaust those that
# later sequences need to fill gaps, so a plan is computed for each threshold.
SWAP_THRESHOLDS = (0, 1 / 6, 1 / 4, 1 / 3)

_SLOT_COLUMNS = (
    "length",
    "first_number",
    "end_number",
    "first_sequence",
    "per_sequence",
    "first_offset",
)


def tokenize_and_split(
    documents: DataFrame,
    tokenizer: Tokenizer,
    capacity: int = MAX_SEQUENCE_LENGTH,
    end_id: int = END_OF_DOCUMENT_ID,
    id_bytes: int = 4,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and return ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    Only documents longer than ``capacity`` are split: the first piece holds the remainder, and the others are full.
    ``ids`` are little-endian unsigned integers of ``id_bytes`` bytes. Null or empty text yields only ``end_id``. Every
    row is treated as a document, including duplicates and rows with a null id. Extra columns are ignored.
    """
    if id_bytes not in (2, 4) or max(tokenizer.rules.size - 1, end_id) >= 256**id_bytes:
        raise ValueError(
            f"Token ids take 2 or 4 bytes, and these cannot be written in {id_bytes}"
        )

    def split_into_pieces(doc_ids: pa.Array, encoded: pa.ListArray) -> pa.RecordBatch:
        offsets, ids = from_lists(encoded)
        counts = np.diff(offsets) // capacity + 1
        first_lengths = np.diff(offsets) % capacity + 1
        doc_indices = offsets_to_row_indices(lengths_to_offsets(counts))
        piece_indices = concat_ranges(0, counts)
        lengths = np.where(piece_indices == 0, first_lengths[doc_indices], capacity)
        return pa.record_batch(
            {
                "doc_id": doc_ids.take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": first_lengths[doc_indices]
                + piece_indices * capacity
                - lengths,
                "length": lengths,
                "ids": to_binary(
                    lengths_to_offsets(lengths),
                    np.insert(ids, offsets[1:], end_id).astype(f"<u{id_bytes}"),
                ),
            }
        )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_offset = 0
            for encoded in tokenizer.encode(batch["text"]):
                yield split_into_pieces(batch["doc_id"][row_offset:], encoded)
                row_offset += len(encoded)

    texts = documents.select(F.col("doc_id").cast("bigint"), "text")
    return texts.mapInArrow(
        tokenize_batches,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def plan_best_two_fit(
    histogram: dict[int, int], capacity: int
) -> list[tuple[Counter, int]]:
    """Return a packing plan for all pieces, as pairs of a pattern (piece counts by length) and its sequence count."""
    if not all(length and 0 < length <= capacity for length in histogram):
        raise ValueError(f"Pieces must have 1 to {capacity} tokens")
    plans = [
        list(_generate_packing_patterns(histogram, capacity, int(threshold * capacity)))
        for threshold in SWAP_THRESHOLDS
    ]
    return min(plans, key=lambda plan: sum(repeats for _, repeats in plan))


def _generate_packing_patterns(
    histogram: dict[int, int], capacity: int, min_swap_length: int
) -> Iterator[tuple[Counter, int]]:
    """Yield (pattern, repeats). Each pattern repeats until its pieces run out, as fewer pieces cannot improve on it."""
    remaining = np.zeros(capacity + 1, np.int64)
    remaining[list(histogram)] = list(histogram.values())
    while remaining.any():
        pattern = _fill_sequence(remaining.copy(), capacity, min_swap_length)
        repeats = int(
            min(remaining[length] // count for length, count in pattern.items())
        )
        remaining[list(pattern)] -= repeats * np.array(list(pattern.values()))
        yield pattern, repeats


def _fill_sequence(
    remaining: np.ndarray, capacity: int, min_swap_length: int
) -> Counter:
    """Greedily add the longest pieces that fit, then swap the shortest for a pair if that leaves less free space."""
    pattern, free_space = Counter(), capacity
    while len(candidate_lengths := np.flatnonzero(remaining[: free_space + 1])):
        length = int(candidate_lengths[-1])
        pattern[length] = int(min(remaining[length], free_space // length))
        remaining[length] -= pattern[length]
        free_space -= length * pattern[length]

    shortest = min(pattern)
    remaining[:min_swap_length] = 0
    pair = _find_best_fit_pair(remaining, room=shortest + free_space)
    return (
        pattern - Counter([shortest]) + Counter(pair)
        if sum(pair) > shortest
        else pattern
    )


def _find_best_fit_pair(remaining: np.ndarray, room: int) -> list[int]:
    """Return the two lengths with the largest sum that fits in ``room``, or an empty list if no pair fits.

    Ties go to the most balanced pair, which preserves short pieces for later sequences.
    """
    lengths = np.flatnonzero(remaining[:room])
    shorter = np.flatnonzero(2 * lengths <= room)
    longer = np.searchsorted(lengths, room - lengths[shorter], side="right") - 1
    pairs = lengths[np.column_stack([shorter, longer])][
        (longer > shorter) | (remaining[lengths[shorter]] > 1)
    ][::-1]
    return pairs[pairs.sum(axis=1).argmax()].tolist() if len(pairs) else []


def pack_pieces(pieces: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH) -> DataFrame:
    """Add a ``sequence_id`` and the ``offset`` within that sequence to each piece. Both start at 0 and leave no gaps.

    Requires ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``. Pieces of equal length are ordered by a
    hash of their id, which randomizes the corpus order independently of partitioning. Existing ``sequence_id`` and
    ``offset`` columns are overwritten, and all other columns are preserved.
    """
    spark = pieces.sparkSession
    pieces = store(pieces)
    histogram = dict(pieces.groupBy("length").count().collect())
    slots = pa.table(
        list(
            np.array(list(_generate_slots(histogram, capacity)), np.int64)
            .reshape(-1, 6)
            .T
        ),
        _SLOT_COLUMNS,
    )
    assigned_pieces = (
        _index_pieces_by_length(pieces, histogram)
        .join(F.broadcast(spark.createDataFrame(slots)), "length")
        .filter("number >= first_number AND number < end_number")
    )
    row = F.col("row").withField(
        "sequence_id",
        F.expr("first_sequence + (number - first_number) div per_sequence"),
    )
    row = row.withField(
        "offset",
        F.expr("first_offset + (number - first_number) % per_sequence * length"),
    )
    return assigned_pieces.select(row.alias("row")).select("row.*")


def _generate_slots(
    histogram: dict[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    """Yield the range of piece numbers assigned to each length in each pattern; see :data:`_SLOT_COLUMNS`."""
    first_sequence, assigned = 0, Counter()
    for pattern, repeats in plan_best_two_fit(histogram, capacity):
        offset = 0
        for length, count in pattern.items():
            yield length, assigned[length], assigned[
                length
            ] + count * repeats, first_sequence, count, offset
            assigned[length] += count * repeats
            offset += count * length
        first_sequence += repeats


def _index_pieces_by_length(pieces: DataFrame, histogram: dict[int, int]) -> DataFrame:
    """Return each piece as a ``row`` struct, with its ``length`` and a zero-based ``number`` within that length.

    Frequent lengths are split into hash-range buckets to avoid skew. There are at most a few per length and task.
    """
    rows_per_bucket = max(
        sum(histogram.values())
        / (SPLITS_PER_TASK * get_shuffle_partitions(pieces.sparkSession)),
        1,
    )
    num_buckets = [
        math.ceil(histogram.get(length, 0) / rows_per_bucket)
        for length in range(max(histogram, default=0) + 1)
    ]
    rows = pieces.select(
        F.struct("*").alias("row"), "length", F.hash("doc_id", "piece").alias("draw")
    )
    num_buckets_sql = f"array({', '.join(map(str, num_buckets))})[length]"
    rows = rows.withColumn(
        "cell", F.expr(f"(draw + {2**31}) * {num_buckets_sql} div {2**32}")
    )

    cumulative_window = Window.partitionBy("length").orderBy("cell")
    bucket_sizes = rows.groupBy("length", "cell").count()
    bucket_offsets = bucket_sizes.select(
        "length",
        "cell",
        (F.sum("count").over(cumulative_window) - F.col("count")).alias("before"),
    )
    index_in_bucket = (
        F.row_number().over(Window.partitionBy("length", "cell").orderBy("draw", "row"))
        - 1
    )
    return rows.join(F.broadcast(bucket_offsets), ["length", "cell"]).withColumn(
        "number", F.col("before") + index_in_bucket
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with ``n_tokens``, ``doc_ids``, ``offsets`` and the concatenated ``ids``."""
    sequences = packed_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.expr("sort_array(collect_list(struct(offset, doc_id, ids))) AS parts"),
    )
    return sequences.selectExpr(
        "sequence_id",
        "n_tokens",
        "parts.doc_id AS doc_ids",
        "parts.offset AS offsets",
        "reduce(parts.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
    )


def packed_pieces_job(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 1,024-token sequences, and return each piece's position and a checksum of its ids."""
    tokenizer = Tokenizer(resolve_tokenizer_path(BYTE_BPE_FILE, tokenizer_dir))
    pieces = tokenize_and_split(read_documents(spark, data_dir), tokenizer)
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
