"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
edges never grows, and a chain of n nodes converges in about log n iterations rather than n.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count, greatest, least, when

from adledger.operators.groups import with_group_minimum
from adledger.scratch import materialize, materialize_and_clean_up


def connected_components(links: DataFrame) -> DataFrame:
    """Map each ``node`` to the ``root`` of its component, given undirected edges ``(node, other)``.

    The root is the component's smallest node. Roots and isolated nodes are omitted.
    """
    directed_edges = links.filter(col("node") != col("other")).select(
        greatest("node", "other").alias("node"), least("node", "other").alias("other")
    )
    links = materialize(directed_edges.distinct(), "links")
    while not _is_star_forest(links):
        links = materialize_and_clean_up(
            links.sparkSession, partial(_contract_stars, links), "links"
        )
    return links.withColumnRenamed("other", "root")


# The helpers below assume each edge points from the larger ``node`` to the smaller ``other``.


def _contract_stars(links: DataFrame) -> DataFrame:
    return _small_star(materialize(_large_star(links), "links"))


def _symmetrize_edges(links: DataFrame) -> DataFrame:
    return links.union(links.select("other", "node"))


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node in its neighbourhood."""
    return (
        with_group_minimum(_symmetrize_edges(links), ["node"], "other", "smallest")
        .filter(col("other") > col("node"))
        .select(col("other").alias("node"), least("node", "smallest").alias("other"))
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    is_smallest = col("other") == col("smallest")
    source_node = when(is_smallest, col("node")).otherwise(col("other"))
    return (
        with_group_minimum(links, ["node"], "other", "smallest")
        .select(source_node.alias("node"), col("smallest").alias("other"))
        .distinct()
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    has_smaller = bool_or(col("other") < col("node"))
    not_converged = (has_smaller & (count("*") > 1)).alias("unsettled")
    return (
        _symmetrize_edges(links)
        .groupBy("node")
        .agg(not_converged)
        .filter("unsettled")
        .isEmpty()
    )
