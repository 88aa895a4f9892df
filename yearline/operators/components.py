"""Connected components using alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
is logarithmic in the length of a path, and the number of edges never increases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearline.operators.joins import broadcast_if_small, lookup_join
from yearline.session import checkpoint_rows


def _with_min_neighbour(edges: DataFrame, endpoint: str) -> DataFrame:
    """Add `lowest`, the minimum smaller neighbour of each edge's `endpoint`, or null if none."""
    min_neighbours = edges.groupBy(F.col("high").alias(endpoint)).agg(
        F.min(edges["low"]).alias("lowest")
    )
    return lookup_join(edges, min_neighbours, [endpoint], "left")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    edges_with_min = _with_min_neighbour(edges, "low")
    return edges_with_min.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    high = F.col("high")
    low = F.col("low")
    lowest = F.col("lowest")
    edges_with_min = _with_min_neighbour(edges, "high")
    return edges_with_min.select(
        F.when(low == lowest, high).otherwise(low), lowest
    ).toDF("high", "low")


def _find_non_star_nodes(edges: DataFrame) -> DataFrame:
    """Return nodes with a smaller neighbour and degree above 1. None remain at convergence."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("points_down", "high")
    )
    is_inner = (F.max("points_down") == 1) & (F.count("*") > 1)
    return (
        endpoints.groupBy("high")
        .agg(is_inner.alias("is_inner"))
        .filter("is_inner")
        .select("high")
    )


def _reduce_to_stars(edges: DataFrame) -> DataFrame:
    """Iterate until every node links directly to the smallest node in its component."""
    edges = checkpoint_rows(edges)
    while not _find_non_star_nodes(edges).isEmpty():
        edges = checkpoint_rows(
            _small_star(checkpoint_rows(_large_star(edges))).distinct()
        )
    return edges


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to the smallest node in its `component`.

    The smallest node of a component has no output row. Most nodes are typically leaves attached to
    one smaller node; they are excluded from the iterations and inherit its component at the end.
    """
    oriented_edges = edge_list.select(
        F.greatest(*edge_list.columns).alias("high"),
        F.least(*edge_list.columns).alias("low"),
    )
    edges = checkpoint_rows(
        oriented_edges.filter(F.col("high") != F.col("low")).distinct()
    )
    inner_nodes = broadcast_if_small(_find_non_star_nodes(edges))
    stars = _reduce_to_stars(lookup_join(edges, inner_nodes, ["high"], "left_semi"))
    leaves = lookup_join(edges, inner_nodes, ["high"], "left_anti")
    leaves_with_root = lookup_join(leaves, stars.toDF("low", "lowest"), ["low"], "left")
    components = stars.union(
        leaves_with_root.select("high", F.coalesce("lowest", "low"))
    )
    return components.toDF("node", "component")
