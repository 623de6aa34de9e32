"""Tests for near-duplicate document detection, checked against an all-pairs comparison."""

import numpy as np
import pyarrow as pa
import pytest

from sitegauge.llm import buckets
from sitegauge.llm.components import find_connected_components
from sitegauge.llm.minhash import build_shingle_sets, compute_minhash_signatures
from sitegauge.llm.multi_index import MultiIndex
from sitegauge.llm.near_duplicates import (
    drop_near_duplicates,
    build_hamming_search,
    find_near_duplicate_groups,
    near_duplicates_job,
)
from sitegauge.llm.tables import read_documents
from sitegauge.llm.words import Words
from tests.compare import assert_rows_equal
from tests.llm.brute_force import expected_near_duplicate_rows
from tests.llm.made_up import TextGenerator, documents, preserves_source_columns


@pytest.mark.parametrize(
    "index", [MultiIndex(6, 4), MultiIndex(4, 6, 1), MultiIndex(3, 5, 2)]
)
def test_signatures_within_hamming_radius_always_share_a_key(index):
    rng = np.random.default_rng(0)
    signature = rng.integers(0, 2**16, index.length).astype(np.uint16)
    distances = rng.integers(0, index.length + 1, 3000)
    candidates = signature ^ (
        rng.random((3000, index.length)).argsort(axis=1) < distances[:, None]
    )
    shares_key = (index.keys(candidates) == index.keys(signature[None])).any(axis=1)
    assert (
        shares_key[distances <= index.radius].all()
        and not shares_key[distances == index.radius + 1].all()
    )
    assert np.array_equal(shares_key, index.share_key(signature, candidates))
    assert np.array_equal(
        distances <= index.radius, index.within_radius(signature, candidates)
    )


def test_minhash_distances_follow_binomial_distribution():
    generator = TextGenerator()
    search = build_hamming_search()
    pairs = [
        (" ".join(words[:94]), " ".join(words[10:]))
        for words in map(generator.words, [104] * 2000)
    ]
    shingle_sets = build_shingle_sets(
        Words.of(pa.array([text for pair in pairs for text in pair])), 5
    )
    signatures = compute_minhash_signatures(
        *shingle_sets, search.index.length, search.bits
    )
    distances = (signatures[::2] != signatures[1::2]).sum(axis=1)
    assert search.index == MultiIndex(25, 6, 1)
    assert distances.mean() == pytest.approx(
        150 * 0.2, abs=0.4
    ) and distances.std() == pytest.approx(4.9, abs=0.3)
    assert (distances <= search.index.radius).mean() >= 0.999


def test_groups_match_brute_force_on_edge_case_texts(spark):
    generator = TextGenerator()
    chain_words = generator.words(140)
    long_text = generator.text(60_000)
    texts = [
        None,
        "",
        " \t\n",
        None,
        "one",
        "ONE\r\n",
        "one two",
        "É a",
        "é a",
        "a\xa0b",
        "a b",
        "so " * 99,
        "so " * 5,
    ]
    # Adjacent windows have a Jaccard similarity of exactly 0.8, except those at 20 and 31, which fall just below it.
    texts += [" ".join(chain_words[start : start + 93]) for start in (20, 0, 10, 31)]
    texts += [
        long_text,
        generator.edited(long_text, 50),
        long_text[:200_000] + generator.text(30_000),
    ]
    texts_by_id = dict(enumerate(texts, -3))
    expected = expected_near_duplicate_rows(texts_by_id, 4)
    assert [row[2] for row in expected[13:17]] == [10, 10, 10, 13]
    assert_rows_equal(
        find_near_duplicate_groups(
            documents(spark, texts_by_id.items()), build_hamming_search(shingle_words=4)
        ),
        expected,
    )


def test_groups_match_brute_force_with_hot_buckets(strained_spark, small_blocks):
    generator = TextGenerator(1)
    original = generator.text(150)
    passage = generator.text(60)
    texts = [
        generator.edited(original, num_edits)
        for num_edits in [1] * 70 + [2, 3, 4, 5, 6] * 12
    ] + [generator.text(20)] * 30
    texts += [f"{generator.text(size)} {passage}" for size in range(1, 40)]
    generator.random.shuffle(texts)
    texts_by_id = dict(enumerate(texts))
    assert_rows_equal(
        find_near_duplicate_groups(documents(strained_spark, texts_by_id.items())),
        expected_near_duplicate_rows(texts_by_id, 5),
    )


def test_large_near_duplicate_group_is_compared_in_linear_time(
    spark, small_blocks, monkeypatch
):
    generator = TextGenerator(2)
    original_compare = buckets._compare
    tile_row_counts = []
    original = generator.text(400)

    def counting_compare(tiles_df, *args):
        tile_row_counts.append(tiles_df.count())
        return original_compare(tiles_df, *args)

    monkeypatch.setattr(buckets, "_compare", counting_compare)
    groups_df = find_near_duplicate_groups(
        documents(
            spark, [(doc_id, generator.edited(original, 1)) for doc_id in range(1500)]
        )
    )
    assert {row.component_id for row in groups_df.collect()} == {0}
    assert sum(tile_row_counts) <= 4 * 1500


def test_keeps_one_row_per_group_with_duplicate_or_null_ids(spark):
    first, second, third = [TextGenerator(seed).text(40) for seed in range(3)]
    rows = [
        (5, first),
        (5, first),
        (None, first),
        (7, first),
        (5, second),
        (None, third),
    ]
    source_df = documents(spark, [*rows, (8, None), (8, None), (9, "")])
    deduplicated_df = drop_near_duplicates(source_df)
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"),
        [(5, first), (5, second), (None, third), (8, None), (9, "")],
    )
    assert preserves_source_columns(deduplicated_df, source_df)


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()


def test_job_matches_brute_force_on_sample_data(spark, sample_dir):
    data_dir = sample_dir.replace("sf0.01", "sf0.001")
    texts = dict(read_documents(spark, data_dir).select("doc_id", "text").collect())
    assert_rows_equal(
        near_duplicates_job(spark, data_dir), expected_near_duplicate_rows(texts, 4)
    )


@pytest.mark.parametrize("links_per_task", [10, 1000])
def test_connected_components_are_independent_of_links_per_task(
    spark, monkeypatch, links_per_task
):
    monkeypatch.setattr("sitegauge.llm.components.LINKS_PER_TASK", links_per_task)
    chain = np.random.default_rng(0).permutation(20).tolist()
    edges = [*zip(chain, chain[1:]), (100, 101), (101, 100), (102, 101), (200, 200)]
    labels = dict(
        find_connected_components(
            spark.createDataFrame(edges, "node bigint, other bigint")
        ).collect()
    )
    components = {
        frozenset(node for node in labels if labels[node] == label)
        for label in labels.values()
    }
    assert components == {frozenset(chain), frozenset({100, 101, 102})}
    assert all(labels[label] == label for label in labels.values())
