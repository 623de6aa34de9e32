"""Tests for sequence packing: each token appears exactly once, no sequence overflows, and packing is efficient."""

import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
import tokenizers

from sitegauge.llm.packing import (
    assemble_sequences,
    plan_best_two_fit,
    tokenize_and_split,
    pack_pieces,
    packed_pieces_job,
)
from sitegauge.llm.tables import read_documents
from sitegauge.llm.tokenizer import BYTE_BPE_FILE, resolve_tokenizer_path
from tests.compare import assert_rows_equal
from tests.llm.made_up import TextGenerator, documents
from tests.llm.test_bpe import encode_with_reference


def expected_pieces(library, rows, capacity):
    for (doc_id, _), ids in zip(
        rows, encode_with_reference(library, [text for _, text in rows])
    ):
        ids = np.array([*ids, 2], "<u4")
        boundaries = sorted({0, *range(len(ids), 0, -capacity)})
        for piece_index, (start, end) in enumerate(zip(boundaries, boundaries[1:])):
            yield doc_id, piece_index, start, end - start, ids[start:end].tobytes()


def validate_and_group_sequences(packed_df, capacity):
    """Group pieces by sequence in offset order, asserting that they are contiguous and fit within ``capacity``."""
    sequences = defaultdict(list)
    for row in sorted(packed_df.collect(), key=lambda row: row.offset):
        sequences[row.sequence_id].append(row)
    for pieces in sequences.values():
        *offsets, end = accumulate([piece.length for piece in pieces], initial=0)
        assert [piece.offset for piece in pieces] == offsets and end <= capacity
    return sequences


def test_plan_replaces_shortest_piece_with_better_fitting_pair():
    # Greedy packing alone would produce three sequences: 5 + 4, 4 + 3 + 2, and 2.
    assert plan_best_two_fit({5: 1, 4: 2, 3: 1, 2: 2}, 10) == [
        ({5: 1, 2: 1, 3: 1}, 1),
        ({4: 2, 2: 1}, 1),
    ]


@pytest.mark.parametrize("bounds", [(1, 100), (20, 50), (1, 30), (30, 70)])
def test_plan_packs_all_pieces_at_least_as_well_as_best_fit_decreasing(bounds):
    lengths = np.random.default_rng(0).integers(*bounds, 1000).tolist()
    free_capacities = []
    for length in sorted(lengths, reverse=True):
        best_fit = min(
            [free for free in free_capacities if free >= length], default=None
        )
        free_capacities.append(
            (
                100
                if best_fit is None
                else free_capacities.pop(free_capacities.index(best_fit))
            )
            - length
        )
    patterns = plan_best_two_fit(Counter(lengths), 100)
    plan = [
        list(pattern.elements())
        for pattern, repeats in patterns
        for _ in range(repeats)
    ]
    assert sorted(sum(plan, [])) == sorted(lengths) and max(map(sum, plan)) <= 100
    assert len(plan) <= len(free_capacities)


def test_plan_stays_small_for_trillions_of_pieces():
    counts = np.random.default_rng(0).integers(1, 10**10, 1024).tolist()
    assert len(plan_best_two_fit(dict(enumerate(counts, 1)), 1024)) < 4096


def test_packing_and_assembly_preserve_edge_case_rows(spark, tokenizer, library):
    generator = TextGenerator()
    rows = [(size, " a" * size) for size in (30, 31, 32, 63, 64)] + [
        (1, None),
        (2, ""),
        (3, generator.text(3000)),
    ]
    rows += [
        (None, "no id"),
        *[(4, "again")] * 40,
        *[(100 + size, generator.text(size)) for size in range(30)],
    ]
    pieces_df = tokenize_and_split(documents(spark, rows), tokenizer, 32)
    packed_df = pack_pieces(pieces_df.selectExpr("*", "-1 AS offset", "1 AS row"), 32)
    assert_rows_equal(
        packed_df.select("doc_id", "piece", "start", "length", "ids"),
        expected_pieces(library, rows, 32),
    )

    def build_expected_sequence(pieces):
        doc_ids, offsets, lengths, ids = zip(
            *[(row.doc_id, row.offset, row.length, row.ids) for row in pieces]
        )
        return sum(lengths), list(doc_ids), list(offsets), b"".join(ids)

    expected = [
        (sequence_id, *build_expected_sequence(pieces))
        for sequence_id, pieces in validate_and_group_sequences(packed_df, 32).items()
    ]
    assert_rows_equal(assemble_sequences(packed_df), expected)
    assert assemble_sequences(
        pack_pieces(tokenize_and_split(documents(spark, []), tokenizer))
    ).isEmpty()


def test_packing_is_independent_of_partitioning(spark, strained_spark):
    columns = (
        "id AS doc_id",
        "0 AS piece",
        "if(id % 3 = 0, 7, id * id % 61 + 1) AS length",
    )
    single_partition_df = spark.range(0, 2000, 1, 1)
    multi_partition_df = strained_spark.range(0, 2000, 1, 7)
    assert_rows_equal(
        pack_pieces(single_partition_df.selectExpr(*columns), 64),
        pack_pieces(multi_partition_df.selectExpr(*columns), 64),
    )


def test_rejects_piece_exceeding_capacity():
    with pytest.raises(ValueError, match="1 to 8 tokens"):
        plan_best_two_fit({9: 1}, 8)


def test_rejects_token_ids_that_overflow_id_bytes(spark, tokenizer):
    with pytest.raises(ValueError, match="cannot be written in 2"):
        tokenize_and_split(documents(spark, []), tokenizer, end_id=2**16, id_bytes=2)


def test_job_packs_sample_data_efficiently(spark, sample_dir):
    library = tokenizers.Tokenizer.from_file(resolve_tokenizer_path(BYTE_BPE_FILE))
    pieces = list(
        expected_pieces(
            library,
            read_documents(spark, sample_dir).select("doc_id", "text").collect(),
            1024,
        )
    )
    packed_df = packed_pieces_job(spark, sample_dir)
    assert_rows_equal(
        packed_df.drop("sequence_id", "offset"),
        [(*piece[:-1], zlib.crc32(piece[-1])) for piece in pieces],
    )
    assert (
        len(validate_and_group_sequences(packed_df, 1024))
        <= 1.02 * sum(piece[3] for piece in pieces) / 1024
    )
