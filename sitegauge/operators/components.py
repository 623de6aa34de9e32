"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitegauge.operators.lookup import Lookup
from sitegauge.storage import materialize_with_metrics


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each connected ``node`` with its ``component``, given ``edges`` between ``node`` and ``other``.

    Each iteration merges every node into the neighbour with the lowest hash. This shrinks any graph by a
    constant factor on average, so chains take a logarithmic number of iterations and the total work is linear.
    Neighbours are aggregated rather than collected into lists, so there is no limit on node degree.
    """
    contractions = []
    edges, metrics = materialize_with_metrics(_deduplicate_edges(edges))
    while metrics["row_count"]:
        leaders = Lookup(
            _find_min_hash_neighbours(edges, step=len(contractions)), ["node"]
        )
        contractions.append(leaders.rows)
        for _ in ("node", "other"):
            edges = leaders.join(edges).selectExpr("other AS node", "leader AS other")
        edges, metrics = materialize_with_metrics(_deduplicate_edges(edges))

    labels = (contractions.pop() if contractions else edges).toDF("node", "component")
    for contraction in reversed(contractions):
        leader_labels = Lookup(labels.withColumnRenamed("node", "leader"), ["leader"])
        labels = leader_labels.join(contraction, "left").selectExpr(
            "node", "coalesce(component, leader) AS component"
        )
    return labels


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    normalized = edges.filter("node <> other").selectExpr(
        "least(node, other) AS node", "greatest(node, other) AS other"
    )
    return normalized.distinct()


def _find_min_hash_neighbours(edges: DataFrame, step: int) -> DataFrame:
    """Return each node's ``leader``: the node with the lowest hash in this step among itself and its neighbours."""
    min_hash_endpoint = (
        f"if(xxhash64({step}, node) < xxhash64({step}, other), node, other)"
    )
    candidates = edges.selectExpr(
        f"{min_hash_endpoint} AS offer", "explode(array(node, other)) AS node"
    )
    return candidates.groupBy("node").agg(
        F.expr(f"min_by(offer, xxhash64({step}, offer)) AS leader")
    )
