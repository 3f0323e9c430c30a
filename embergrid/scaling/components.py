"""Connected components using alternating large-star and small-star contractions (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from embergrid.scaling.workspace import materialise_with_metrics, write_and_reload


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    reverse_edge = F.struct(F.col("link").alias("node"), F.col("node").alias("link"))
    return edges.select(F.inline(F.array(F.struct("node", "link"), reverse_edge)))


def _link_range(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(
        F.min("link").alias("least"), F.max("link").alias("greatest")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edge list (``node``, ``link``) with ``root``, its component's minimum node.

    Each iteration reconnects nodes to smaller ones until every component is a star. The number of
    iterations grows with the logarithm of a component's size, not with its diameter.
    """
    node = F.col("node")
    link = F.col("link")
    min_neighbour = F.col("least")
    edges = edges.filter(node != link)
    while True:
        edges = write_and_reload(edges.distinct(), "edges")
        # Convergence check: in a star, a node with a smaller neighbour has no other neighbours.
        neighbour_ranges, metrics = materialise_with_metrics(
            _link_range(_symmetrise_edges(edges)),
            tangled=F.bool_or(
                (min_neighbour < node) & (min_neighbour != F.col("greatest"))
            ),
        )
        if not metrics["tangled"]:
            return neighbour_ranges.select(
                "node", F.least(node, min_neighbour).alias("root")
            )
        large_star_edges = (
            _symmetrise_edges(edges)
            .filter(link > node)
            .join(neighbour_ranges, "node")
            .select(link.alias("node"), F.least(node, min_neighbour).alias("link"))
        )
        edges = large_star_edges.join(_link_range(large_star_edges), "node").select(
            F.when(link == min_neighbour, node).otherwise(link).alias("node"),
            min_neighbour.alias("link"),
        )
