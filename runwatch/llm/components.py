"""Connected components of a graph given as edges, by distributed star contraction.

Each round links every node to the smallest node among its neighbours: first the
larger neighbours of each node, then the smaller ones.  Components become stars
round their smallest node after a number of rounds that grows with the logarithm
of the graph's size.  Neighbourhood minima are aggregated before the shuffle.  Where
they are joined back to the links, those of a node with very many links are broadcast,
so no task gathers all links of a node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runwatch.llm.common import join_groups, stored


def connected_components(edges: DataFrame, purpose: str) -> DataFrame:
    """``(node, component)`` for each node with a link: the smallest node that it reaches, itself included.

    ``edges`` has two columns of the same orderable type.  Repeated edges,
    loops and edges with a null end are allowed and change nothing.  A node that
    is its component's smallest is not listed.
    """
    a, b = edges.columns
    links = edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component"))
    links = stored(edges_between_nodes(links), purpose)
    while not is_star_forest(links):
        links = stored(contract(links, purpose), purpose)
    return links


def edges_between_nodes(links: DataFrame) -> DataFrame:
    return links.where("node > component").distinct()


def is_star_forest(links: DataFrame) -> bool:
    """Whether each node has one link, and none links to a node that has a link of its own."""
    if not links.groupBy("node").count().where("count > 1").isEmpty():
        return False
    centres = links.select(F.col("component").alias("node")).distinct()
    return links.select("node").join(centres, "node", "left_semi").isEmpty()


def contract(links: DataFrame, purpose: str) -> DataFrame:
    """One round: link larger, then smaller neighbours to the smallest node of each neighbourhood."""
    total = links.count()
    down = links.select(F.col("component").alias("node"), F.col("node").alias("neighbour"))
    both = down.union(down.select("neighbour", "node"))
    smallest = both.groupBy("node").agg(
        F.least("node", F.min("neighbour")).alias("smallest"), F.count_if(F.col("neighbour") > F.col("node")).alias("n_rows")
    )
    upper = join_groups(down, smallest.where("n_rows > 0"), ["node"], total)
    upper = stored(upper.select(F.col("neighbour").alias("node"), F.col("smallest").alias("neighbour")).distinct(), purpose)
    lowest = upper.groupBy("node").agg(F.min("neighbour").alias("component"), F.count("*").alias("n_rows"))
    lower = join_groups(upper, lowest, ["node"], total).select("neighbour", "component")
    return edges_between_nodes(lower.union(lowest.select("node", "component")).toDF("node", "component"))
