"""Connected components by randomised contraction.

See Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020).
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starvault.operators.joins import lookup_join
from starvault.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a ``component`` label to each ``node`` of the undirected edges (``a``, ``b``).

    The label is one of the component's nodes. Nodes with only self-loops are excluded.
    Each iteration contracts every node into the lowest-ranked of itself and its neighbours. This
    shrinks the graph by a constant factor on average, so even a long chain converges in
    O(log n) iterations, and no iteration collects a node's adjacency list.
    """
    edges = materialize(_normalise_edges(edges))
    contractions = []
    while not edges.isEmpty():
        representatives_df = _select_representatives(edges, len(contractions))
        contractions.append(representatives_df)
        for endpoint in ("a", "b"):
            edges = lookup_join(
                edges.withColumnRenamed(endpoint, "node"),
                representatives_df,
                ["node"],
                "inner",
            )
            edges = edges.drop("node").withColumnRenamed("component", endpoint)
        edges = materialize(_normalise_edges(edges))

    labels_df = (
        contractions.pop() if contractions else _select_representatives(edges, 0)
    )
    for representatives_df in reversed(contractions):
        parent_labels_df = labels_df.selectExpr(
            "node AS component", "component AS merged_into"
        )
        labels_df = lookup_join(
            representatives_df, parent_labels_df, ["component"]
        ).selectExpr("node", "coalesce(merged_into, component) AS component")
    return labels_df


def _normalise_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _select_representatives(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each node to the lowest-ranked of itself and its neighbours.

    The first iteration ranks nodes by value, which immediately contracts any star centred on its
    smallest node; later iterations randomise the ranks by hashing.
    """
    rank_sql = f"xxhash64(candidate, {iteration})" if iteration else "0"
    candidates_df = edges.selectExpr(
        "stack(4, a, a, a, b, b, a, b, b) AS (node, candidate)"
    )
    return candidates_df.groupBy("node").agg(
        expr(f"min(struct({rank_sql}, candidate)).candidate AS component")
    )
