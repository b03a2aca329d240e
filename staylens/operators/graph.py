"""Connected components over large edge lists, as iterative DataFrame joins.

Listings are linked when some reviewer reviewed both. Instead of emitting every
pair of a reviewer's listings (quadratic for a prolific reviewer), each listing
of a reviewer is linked to that reviewer's smallest listing: a star with the
same connectivity and one edge per (reviewer, listing).

Components are found by contraction. Every node points to its smallest neighbour,
or to itself if it is smaller than all of them; following the pointers to their end
gives trees, each rooted at its smallest node. Every tree becomes one node of a
smaller graph, which is treated in the same way until no edge is left. A tree has at
least two nodes and pointer chains are shortened by doubling, so the number of steps
grows with the logarithm of the graph, also for long chains, and needs no limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.sources.scratch import Scratch


def star_edges(memberships: DataFrame, member: str, group: str) -> DataFrame:
    """Undirected edges (src, dst) linking each member of a group to the group's smallest member."""
    pairs = memberships.select(F.col(member).alias("node"), F.col(group).alias("grp")).distinct()
    hubs = pairs.groupBy("grp").agg(F.min("node").alias("hub"))
    linked = pairs.join(hubs, "grp").filter(F.col("node") != F.col("hub"))
    return linked.select(F.col("node").alias("src"), F.col("hub").alias("dst")).distinct()


def tree_roots(scratch: Scratch, edges: DataFrame, name: str) -> DataFrame:
    """(node, root) for every node with an edge, by following each node's smallest neighbour to the end."""
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    smallest = both.groupBy("src").agg(F.min("dst").alias("dst"))
    roots = scratch.keep(smallest.select(F.col("src").alias("node"), F.least("src", "dst").alias("root")), f"{name}-0")
    step = 0
    while True:
        above = roots.select(F.col("node").alias("root"), F.col("root").alias("next"))
        jumped = roots.join(above, "root").select("node", F.col("next").alias("root"), (F.col("next") != F.col("root")).alias("moved"))
        jumped = scratch.keep(jumped, f"{name}-{step + 1}")
        scratch.drop(f"{name}-{step}")
        step += 1
        roots = jumped.select("node", "root")
        if jumped.filter("moved").isEmpty():
            return roots


def connected_components(spark: SparkSession, nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, component) for every node; component is the smallest node id of its component."""
    scratch = Scratch(spark, "components")
    edges = scratch.keep(edges.select("src", "dst").filter("src != dst").distinct(), "edges-0")
    levels: list[DataFrame] = []
    while not edges.isEmpty():
        depth = len(levels)
        roots = tree_roots(scratch, edges, f"roots-{depth}")
        source = roots.select(F.col("node").alias("src"), F.col("root").alias("a"))
        target = roots.select(F.col("node").alias("dst"), F.col("root").alias("b"))
        between = edges.join(source, "src").join(target, "dst").filter("a != b")
        smaller = between.select(F.least("a", "b").alias("src"), F.greatest("a", "b").alias("dst")).distinct()
        edges = scratch.keep(smaller, f"edges-{depth + 1}")
        scratch.drop(f"edges-{depth}")
        levels.append(roots)
    labels = nodes.select("node").distinct().withColumn("component", F.col("node"))
    for roots in levels:
        above = roots.select(F.col("node").alias("component"), "root")
        labels = labels.join(above, "component", "left").select("node", F.coalesce("root", "component").alias("component"))
    return labels


def co_review_listing_components(spark: SparkSession, reviews: DataFrame) -> DataFrame:
    """Components of listings linked through shared reviewers, with each component's size."""
    nodes = reviews.select(F.col("listing_id").alias("node")).distinct()
    edges = star_edges(reviews, "listing_id", "reviewer_id")
    comps = connected_components(spark, nodes, edges)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comps.join(sizes, "component").select(
        F.col("node").alias("listing_id"), F.col("component").alias("component_id"), "component_size"
    )
