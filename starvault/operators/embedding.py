"""Spectral embedding of a bipartite graph using only joins and aggregations.

This is randomised subspace iteration (Halko, Martinsson and Tropp, SIAM Review 2011) on the
degree-regularised adjacency matrix (Qin and Rohe, NeurIPS 2013).
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id

from starvault.functions.digests import DIGEST_CODEC
from starvault.operators.joins import lookup_join
from starvault.sources.scratch import materialize

# Up to this size the iterations can use broadcast joins, so indexing the nodes is not worth the cost.
MAX_UNINDEXED_EDGES = 100_000

# Added to every degree so that low-degree nodes do not dominate the embedding.
_DEGREE_PRIOR = 10
_EPSILON = 1e-10
_EDGE_WEIGHT_SQL = "1 / sqrt(owner_degree * item_degree) AS weight"


def embed_owners(
    edges: DataFrame,
    dimensions: int = 16,
    passes: int = 3,
    max_named: int = MAX_UNINDEXED_EDGES,
) -> DataFrame:
    """Compute a unit-length embedding ``point`` per ``owner`` from distinct (``owner``, ``item``) edges.

    Owners of related items get similar embeddings even if they share no item. Each iteration is linear
    in the edge count, and only a ``dimensions`` by ``dimensions`` matrix is collected to the driver.
    Above ``max_named`` edges, integer IDs are shuffled instead of node names. The embeddings
    are the same up to floating-point rounding.
    """
    if edges.count() <= max_named:
        for side in ("owner", "item"):
            edges = lookup_join(edges, _compute_degrees(edges, side), [side], "inner")
        return _compute_embeddings(
            materialize(edges.selectExpr("owner", "item", _EDGE_WEIGHT_SQL)),
            "item",
            dimensions,
            passes,
        )

    owners_df = _index_nodes(edges, "owner")
    items_df = _index_nodes(edges, "item")
    edges = lookup_join(
        lookup_join(edges, items_df, ["item"], "inner"), owners_df, ["owner"], "inner"
    )
    edges = edges.selectExpr(
        "owner_id AS owner", "item_id AS item", "item AS item_name", _EDGE_WEIGHT_SQL
    )
    embeddings_df = _compute_embeddings(
        materialize(edges, DIGEST_CODEC), "item_name", dimensions, passes
    )
    return (
        embeddings_df.toDF("owner_id", "point")
        .join(owners_df, "owner_id")
        .select("owner", "point")
    )


def _compute_degrees(edges: DataFrame, side: str) -> DataFrame:
    return edges.groupBy(side).agg(
        expr(f"count(*) + {_DEGREE_PRIOR}D AS {side}_degree")
    )


def _index_nodes(edges: DataFrame, side: str) -> DataFrame:
    """Return one side's nodes with their degree and an ID, materialized to keep the IDs stable."""
    nodes_df = _compute_degrees(edges, side).withColumn(
        f"{side}_id", monotonically_increasing_id()
    )
    return materialize(nodes_df, DIGEST_CODEC)


def _compute_embeddings(
    edges: DataFrame, seed_col: str, dimensions: int, passes: int
) -> DataFrame:
    """Run subspace iteration on weighted edges, initialising each item from a hash of ``seed_col``."""
    axes = [f"x{index}" for index in range(dimensions)]
    random_init_exprs = [
        f"xxhash64({seed_col}, '{axis}') / pow(2, 63) AS {axis}" for axis in axes
    ]
    owners_df = _aggregate_neighbours(
        edges.selectExpr("*", *random_init_exprs), "owner", axes
    )
    for _ in range(passes):
        items_df = materialize(
            _aggregate_neighbours(
                lookup_join(edges, owners_df, ["owner"], "inner"), "item", axes
            )
        )
        owners_df = _aggregate_neighbours(
            lookup_join(edges, _whiten(items_df, axes), ["item"], "inner"),
            "owner",
            axes,
        )

    norm_sql = f"sqrt({' + '.join(f'{axis} * {axis}' for axis in axes)}) AS length"
    unit_vector_sql = ", ".join(
        f"coalesce(try_divide({axis}, length), 0)" for axis in axes
    )
    return owners_df.selectExpr("*", norm_sql).selectExpr(
        "owner", f"array({unit_vector_sql}) AS point"
    )


def _aggregate_neighbours(
    edges: DataFrame, side: str, axes: Sequence[str]
) -> DataFrame:
    return edges.groupBy(side).agg(
        *(expr(f"sum(weight * {axis}) AS {axis}") for axis in axes)
    )


def _whiten(items_df: DataFrame, axes: Sequence[str]) -> DataFrame:
    """Orthonormalise the axes so they do not all converge to the dominant eigenvector (popularity)."""
    gram_rows = (
        items_df.selectExpr(
            "*", f"posexplode(array({', '.join(axes)})) AS (axis, weight)"
        )
        .transform(_aggregate_neighbours, "axis", axes)
        .collect()
    )
    if not gram_rows:
        return items_df
    eigenvalues, eigenvectors = np.linalg.eigh([row[1:] for row in sorted(gram_rows)])
    nonzero_mask = eigenvalues > _EPSILON * eigenvalues.max()
    whitening_matrix = (
        eigenvectors * nonzero_mask / np.sqrt(np.where(nonzero_mask, eigenvalues, 1))
    )
    # A fully unrolled matrix product would generate too much code for the JVM to compile.
    matrix_sql = ", ".join(
        f"array({', '.join(f'{x!r}D' for x in weights)})"
        for weights in whitening_matrix.T.tolist()
    )
    dot_product_sql = " + ".join(
        f"weights[{index}] * {axis}" for index, axis in enumerate(axes)
    )
    whitened_df = items_df.selectExpr(
        "item", f"transform(array({matrix_sql}), weights -> {dot_product_sql}) AS mixed"
    )
    return whitened_df.selectExpr(
        "item", *(f"mixed[{index}] AS {axis}" for index, axis in enumerate(axes))
    )
