"""Connected components by randomized contraction.

Nodes are relabelled with a bijective hash (Bögeholz, Brand and Todor, ICDE 2020) and take their new label from their
two-hop neighborhood (Łącki, Mirrokni and Włodarczyk, 2018).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewatch.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every ``node`` of the undirected bigint edges ``(a, b)`` to a ``component`` ID.

    Each iteration relabels every node with the minimum hash within two hops and merges nodes that share a
    label, until no edges remain. xxhash64 is a bijection on bigints, so disconnected nodes never merge.
    A star of any size takes one iteration. Any other graph loses a constant fraction of its nodes per iteration, so
    even a long chain converges in O(log n) iterations. Nodes that have only self-loops are omitted.

    The edges of high-degree nodes are combined map-side. In joins, each side is shuffled separately, so that
    adaptive query execution can split skewed partitions across tasks.
    """
    label_mappings = []
    edges = _deduplicate_edges(edges)
    while not edges.isEmpty():
        label_mappings.append(_new_names(edges))
        for endpoint in ("a", "b"):
            relabelled_df = edges.withColumnRenamed(endpoint, "node").join(
                label_mappings[-1], "node"
            )
            edges = relabelled_df.drop("node").withColumnRenamed("name", endpoint)
        edges = _deduplicate_edges(edges)

    components_df = edges.toDF("node", "component").limit(0)
    # A component that contracted to one node early is rehashed once per remaining iteration to avoid ID collisions.
    final_label_sql = "name"
    for mapping_df in reversed(label_mappings):
        joined_df = mapping_df.join(components_df.toDF("name", "later"), "name", "left")
        components_df = joined_df.selectExpr(
            "node", f"coalesce(later, {final_label_sql}) AS component"
        )
        final_label_sql = f"xxhash64({final_label_sql})"
    return components_df


def _new_names(edges: DataFrame) -> DataFrame:
    """Compute the new label (``name``) of each ``node``: the minimum hash among the nodes within two hops."""
    directed_edges_df = edges.selectExpr(
        "stack(2, a, xxhash64(b), b, xxhash64(a)) AS (node, neighbor_hash)"
    )
    min_neighbor_df = directed_edges_df.groupBy("node").agg(
        F.min("neighbor_hash").alias("lowest")
    )
    candidates_df = min_neighbor_df.selectExpr(
        "xxhash64(node) AS neighbor_hash", "least(xxhash64(node), lowest) AS name"
    )
    return materialize(
        directed_edges_df.join(candidates_df, "neighbor_hash")
        .groupBy("node")
        .agg(F.min("name").alias("name"))
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return materialize(
        edges.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
