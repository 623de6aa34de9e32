"""Tests for near-duplicate embedding detection, checked against all-pairs cosine similarity."""

import numpy as np
import pytest

from sitegauge.llm.embedding_duplicates import (
    find_embedding_duplicate_groups,
    learn_rotation,
)
from sitegauge.llm.vectors import normalize_rows
from tests.compare import assert_rows_equal
from tests.llm.brute_force import label_connected_components


def embeddings(spark, rows):
    df = spark.createDataFrame(
        list(rows), "vec_id bigint, embedding array<double>, label int"
    ).coalesce(3)
    return df.selectExpr("*", "0 AS node", "0 AS vector", "0 AS n_links")


def rotate_to_cosine(vectors, cosine, rng):
    """Return unit vectors whose cosine similarity to the given unit vectors is exactly ``cosine``."""
    noise = rng.standard_normal(vectors.shape)
    orthogonal = normalize_rows(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def test_learned_rotation_reduces_quantization_error():
    vectors = np.random.default_rng(0).standard_normal((500, 16)) * np.geomspace(
        4, 0.1, 16
    )
    rotation = learn_rotation(vectors, 16, seed=0)
    random_rotation, _ = np.linalg.qr(
        np.random.default_rng(0).standard_normal((16, 16))
    )
    assert np.allclose(rotation.T @ rotation, np.eye(16))
    assert (
        np.abs(vectors @ rotation).sum()
        > 1.02 * np.abs(vectors @ random_rotation).sum()
    )
    assert np.abs((vectors @ rotation > 0).mean(axis=0) - 0.5).max() < 0.08


def test_links_and_groups_match_brute_force(strained_spark, small_blocks):
    rng = np.random.default_rng(0)
    centres = normalize_rows(rng.standard_normal((60, 32)))
    clustered = rotate_to_cosine(
        np.repeat(centres[:2], [90, 25], axis=0),
        rng.uniform(0.985, 0.999, (115, 1)),
        rng,
    )
    vectors = np.vstack(
        [
            centres,
            3 * clustered,
            np.repeat(centres[:1], 20, axis=0),
            rotate_to_cosine(centres, 0.979, rng),
        ]
    )
    labels = (rng.random(len(vectors)) < 0.2).astype(int)
    adjacency = (normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.98) & (
        labels[:, None] == labels
    )
    component_ids = label_connected_components(
        range(len(vectors)), lambda left, right: adjacency[left, right]
    )
    expected = [
        (vec_id, int(adjacency[vec_id].sum()) - 1, component_id, vec_id == component_id)
        for vec_id, component_id in component_ids.items()
    ]
    source_df = embeddings(
        strained_spark, zip(component_ids, vectors.tolist(), labels.tolist())
    )
    assert_rows_equal(
        find_embedding_duplicate_groups(source_df, recall=0.999999), expected
    )


@pytest.mark.parametrize(("shift", "chunk_errors"), [(0.0, 0), (1.0, 0), (0.0, 1)])
def test_recall_just_above_threshold(spark, shift, chunk_errors):
    rng = np.random.default_rng(1)
    vectors = normalize_rows(rng.standard_normal((1000, 64)) + shift)
    all_vectors = np.vstack([vectors, rotate_to_cosine(vectors, 0.9801, rng)])
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(all_vectors.tolist())]
    groups_df = find_embedding_duplicate_groups(
        embeddings(spark, rows), max_training_vectors=300, chunk_errors=chunk_errors
    )
    link_counts = groups_df.toArrow()["n_links"].to_numpy()
    assert link_counts.max() == 1 and link_counts.mean() >= 0.99


def test_handles_edge_case_rows(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [nan, 1.0], [inf, 1.0]] * 2
    rows = [
        (vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors, 10)
    ] + [(8, [1.0], None), (9, [1.0], None)]
    expected = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    rows += [
        (1, [1.0, 0.0], 1),
        (1, [1.0, 0.0], 1),
        (2, [1e300], 1),
        (None, [1e-300, 1e-302], 1),
        (3, [1.0, 0.0], 2),
    ]
    expected += [
        (1, 3, 1, True),
        (1, 3, 1, True),
        (2, 3, 1, False),
        (None, 3, 1, False),
        (3, 0, 3, True),
    ]
    assert_rows_equal(
        find_embedding_duplicate_groups(embeddings(spark, rows)), expected
    )


def test_empty_input_returns_no_groups(spark):
    assert find_embedding_duplicate_groups(embeddings(spark, [])).isEmpty()
