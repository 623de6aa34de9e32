"""Connected components of a graph with integer node ids."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sitegauge.llm.steps import compact_partitions, store, store_measured
from sitegauge.operators.components import connected_components

# Resolving this many edges in memory takes about 50 MB.
LINKS_PER_TASK = 500_000


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Label each node connected by the (``node``, ``other``) edges with a representative node as its ``component``.

    The edges are counted first. If they fit in one task, the iterative distributed contraction is skipped.
    """
    edges, metrics = store_measured(
        compact_partitions(edges.select("node", "other").filter("node <> other"))
    )
    if metrics["row_count"] > LINKS_PER_TASK:
        return store(connected_components(edges))
    return store(
        edges.repartition(1).mapInArrow(
            _label_components_in_memory, "node bigint, component bigint"
        )
    )


def _label_components_in_memory(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Attach each root to its smallest adjacent root and compress paths, until no edge connects two trees."""
    edges = np.hstack(
        [
            np.empty((2, 0), np.int64),
            *[[batch["node"], batch["other"]] for batch in batches],
        ]
    )
    nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    yield pa.record_batch({"node": nodes, "component": nodes[roots]})
