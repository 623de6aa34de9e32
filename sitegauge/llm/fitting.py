"""Shared model training utilities: fixed-size count tables aggregated over a corpus, and gradient descent."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sitegauge.llm.ragged import from_binary, matrix_to_binary
from sitegauge.llm.steps import set_default_arrow_batch_size

# Count tables are shuffled in chunks of this many cells, and each chunk is summed by one task.
CELLS_PER_CHUNK = 4096


def aggregate_counts(
    df: DataFrame,
    num_cells: int,
    add_batch: Callable[[np.ndarray, pa.RecordBatch], None],
) -> np.ndarray:
    """Return a table of ``num_cells`` integer counts, accumulated by calling ``add_batch`` on every batch of ``df``.

    Each task builds a partial table. These are summed on the executors, so the driver collects only one table.
    """
    set_default_arrow_batch_size(df.sparkSession)
    num_chunks = -(-num_cells // CELLS_PER_CHUNK)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros((num_chunks, CELLS_PER_CHUNK), np.int64)
        for batch in batches:
            add_batch(table.reshape(-1)[:num_cells], batch)
        nonzero_chunks = np.flatnonzero(table.any(axis=1))
        yield pa.record_batch(
            {"strip": nonzero_chunks, "counts": matrix_to_binary(table[nonzero_chunks])}
        )

    def merge_counts(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = sum(
            _decode_count_chunks(batch["counts"]).sum(axis=0, keepdims=True)
            for batch in batches
        )
        yield pa.record_batch(
            {"strip": pa.array(key), "counts": matrix_to_binary(total)}
        )

    schema = "strip bigint, counts binary"
    totals = (
        df.mapInArrow(count_partition, schema)
        .groupBy("strip")
        .applyInArrow(merge_counts, schema)
        .toArrow()
    )
    table = np.zeros((num_chunks, CELLS_PER_CHUNK), np.int64)
    table[totals["strip"].to_numpy()] = _decode_count_chunks(
        totals["counts"].combine_chunks()
    )
    return table.reshape(-1)[:num_cells]


def _decode_count_chunks(counts: pa.Array) -> np.ndarray:
    return from_binary(counts)[1].view(np.int64).reshape(-1, CELLS_PER_CHUNK)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return np.exp(-np.logaddexp(0, -logits))


def optimize_with_adam(
    parameters: list[np.ndarray],
    gradient_fn: Callable[[], list[np.ndarray]],
    num_steps: int,
    rate: float,
) -> None:
    """Update ``parameters`` in place with Adam (Kingma and Ba, ICLR 2015), decaying the learning rate linearly to zero."""
    first_moments, second_moments = [
        [np.zeros_like(parameter) for parameter in parameters] for _ in range(2)
    ]
    for step in range(1, num_steps + 1):
        for parameter, gradient, m, v in zip(
            parameters, gradient_fn(), first_moments, second_moments
        ):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            direction = m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
            parameter -= rate * (1 - step / num_steps) * direction
