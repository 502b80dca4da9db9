"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, min_by, xxhash64

from sensorlake.operators.joins import broadcast_if_small
from sensorlake.session import checkpoint_and_count


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edges ``(a, b)`` with a representative node as its ``component``.

    Each iteration merges every node into the node with the lowest hash among itself and its
    neighbours. This shrinks the graph by a constant factor regardless of topology, so even a long
    chain needs only a logarithmic number of iterations, each on a smaller graph.
    """
    mappings = []
    edges, count = checkpoint_and_count(edges.filter("a != b"))
    while count:
        mappings.append(
            checkpoint_and_count(_merge_neighbours(edges, seed=len(mappings)))
        )
        edges, count = checkpoint_and_count(
            _relabel(edges, broadcast_if_small(*mappings[-1]))
        )

    labels, count = mappings.pop() if mappings else (edges.toDF("node", "component"), 0)
    for mapping, node_count in reversed(mappings):
        final_labels = broadcast_if_small(labels.toDF("component", "_final"), count)
        count = node_count
        labels = mapping.join(final_labels, "component", "left").selectExpr(
            "node", "coalesce(_final, component) AS component"
        )
    return labels


def _merge_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    candidates = edges.selectExpr("stack(4, a, a, a, b, b, a, b, b) AS (node, choice)")
    representative = min_by("choice", xxhash64(lit(seed), "choice"))
    return candidates.groupBy("node").agg(representative.alias("component"))


def _relabel(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    return (
        edges.join(mapping.toDF("a", "_a"), "a")
        .join(mapping.toDF("b", "_b"), "b")
        .filter("_a != _b")
        .selectExpr("least(_a, _b) AS a", "greatest(_a, _b) AS b")
        .distinct()
    )
