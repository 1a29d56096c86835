"""Connected components of items linked through shared keys, without emitting pairs.

Items that share a key (a signature, an LSH band bucket) belong together, and
so, transitively, do items linked through chains of keys. Each key first
links its items to the key's smallest item only (a star, one edge per item,
never a pair per two items). Components of that graph are then found with
the alternating large-star and small-star steps of Kiveris et al.
("Connected Components in MapReduce and Beyond", 2014): every step rewires
edges towards smaller nodes, the graph stays no larger than it started, and
the number of rounds grows with the square of the logarithm of the node
count, not with the length of the longest chain. Each step is an
aggregation and a join; a node of very high degree is one group combined
map-side and one skewed join key that adaptive execution splits. Edges are
checkpointed every step, so lineage stays one step long.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.session import work_root


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v"))).filter(
        F.col("u") != F.col("v")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node of its neighbourhood."""
    smallest = edges.groupBy("u").agg(F.min("v").alias("mv")).select(
        "u", F.least(F.col("mv"), F.col("u")).alias("m"))
    moved = edges.join(smallest, "u").filter(F.col("v") > F.col("u")).select(
        F.col("v").alias("u"), F.col("m").alias("v"))
    return _both_ways(moved)


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    lower = edges.filter(F.col("v") <= F.col("u"))
    smallest = lower.groupBy("u").agg(F.min("v").alias("m"))
    rewired = lower.join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    own = smallest.select("u", F.col("m").alias("v"))
    upper = edges.filter(F.col("v") > F.col("u"))
    return _both_ways(rewired.unionByName(own).unionByName(upper))


def connected_components(nodes: DataFrame, links: DataFrame, node: str = "node", key: str = "key") -> DataFrame:
    """(node, component, component_size): component is the smallest node of the node's component.

    ``nodes`` holds every node once (isolated ones included); ``links`` holds
    (node, key) pairs. Nodes must be orderable (strings or numbers).
    """
    work_root(nodes.sparkSession)
    pairs = links.select(F.col(node).alias("n"), F.col(key).alias("k")).distinct()
    heads = pairs.groupBy("k").agg(F.min("n").alias("head"))
    star = pairs.join(heads, "k").select(F.col("n").alias("u"), F.col("head").alias("v"))
    edges = _both_ways(star).checkpoint()
    while True:
        before = edges
        edges = _small_star(_large_star(edges).checkpoint()).checkpoint()
        changed = edges.exceptAll(before).limit(1).count() + before.exceptAll(edges).limit(1).count()
        if changed == 0:
            break
    labels = edges.groupBy("u").agg(F.min("v").alias("mv")).select(
        F.col("u").alias("n"), F.least(F.col("mv"), F.col("u")).alias("label"))
    all_nodes = nodes.select(F.col(node).alias("n")).distinct()
    labelled = all_nodes.join(labels, "n", "left").select("n", F.coalesce(F.col("label"), F.col("n")).alias("label"))
    sizes = labelled.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labelled.join(sizes, "label").select(F.col("n").alias(node), F.col("label").alias("component"),
                                                "component_size")
