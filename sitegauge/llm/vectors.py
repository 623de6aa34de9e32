"""Expressions and conversions for columns of dense vectors."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from sitegauge.llm.ragged import from_lists


def is_finite_vector(vector: Column) -> Column:
    """Return whether a vector is non-null and all of its components are finite."""
    return F.coalesce(
        F.forall(vector, lambda component: F.abs(component) < float("inf")),
        F.lit(False),
    )


def to_matrix(vectors: pa.ListArray, dimensions: int) -> np.ndarray:
    """Convert finite vectors to a zero-padded float64 matrix with one row per vector.

    Each row is scaled by a power of two, which preserves cosine similarity exactly and keeps the squared norm from
    overflowing or underflowing.
    """
    offsets, values = from_lists(vectors)
    matrix = np.zeros((len(vectors), dimensions))
    matrix[np.arange(dimensions) < np.diff(offsets)[:, None]] = values
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving all-zero rows unchanged."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)
