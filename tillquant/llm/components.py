"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, expr, greatest, least

from tillquant.sources.tables import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Given undirected edges (``a``, ``b``), map each ``node`` to the smallest node in its component, ``root``.

    Root nodes are omitted from the output. The number of iterations is logarithmic in the length of the longest path.
    A node's neighbours are never collected into a list: they only go through a min aggregation or a shuffle join
    whose skewed partitions Spark can split.
    """
    oriented_edges = materialize(_orient_edges(edges, "a", "b"), "components")
    while not _is_star_forest(oriented_edges):
        symmetric_edges = oriented_edges.unionByName(
            oriented_edges.selectExpr("root AS node", "node AS root")
        )
        large_star = (
            _with_min_root(symmetric_edges)
            .filter("root > node")
            .selectExpr("root", "least(node, lowest) AS lowest")
        )
        small_star = _with_min_root(
            materialize(_orient_edges(large_star, "root", "lowest"), "components")
        )
        new_edges = small_star.select(
            explode(array("node", "root")).alias("node"), "lowest"
        )
        oriented_edges = materialize(
            _orient_edges(new_edges, "node", "lowest"), "components"
        )
    return oriented_edges


def _orient_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Orient edges from the larger endpoint (``node``) to the smaller (``root``); drop self-loops and duplicates."""
    oriented_edges = edges.select(
        greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias("root")
    )
    return oriented_edges.filter("node != root").distinct()


def _with_min_root(edges: DataFrame) -> DataFrame:
    return edges.join(
        materialize(
            edges.groupBy("node").agg(F.min("root").alias("lowest")), "components"
        ),
        "node",
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with an outgoing edge must appear in no other edge."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (node, points)")
    return (
        endpoints.groupBy("node")
        .agg(expr("bool_or(points) AND count(*) > 1 AS tangled"))
        .filter("tangled")
        .isEmpty()
    )
