"""Connected groups of a graph given as verified links.

Every node points to the smallest node known to be connected with it. A round
first hands each node the smallest label among its neighbours' labels, hooks
the trees that links join, and then shortens the chains by following each
pointer's pointer. Labels only fall, and once no link joins two labels the
loop ends. The graph stays distributed, and each round starts from written rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.llm.storage import stored


def connected_labels(links: DataFrame) -> DataFrame:
    """(doc_id, label) for each node of the (a, b) links; label is its group's smallest node."""
    edges = stored(links.select("a", "b").distinct().filter(F.col("a") != F.col("b")), "edges")
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    labels = stored(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("label")).withColumnRenamed(
        "a", "doc_id"), "labels")
    while True:
        near = labels.toDF("a", "near")
        far = labels.toDF("b", "far")
        ends = edges.join(near, "a").join(far, "b").select("near", "far").filter(F.col("near") != F.col("far"))
        if ends.isEmpty():
            return labels
        # The root of the larger label joins the tree of the smaller one.
        hooks = ends.select(F.greatest("near", "far").alias("doc_id"), F.least("near", "far").alias("low")).groupBy(
            "doc_id").agg(F.min("low").alias("low"))
        hooked = stored(labels.join(hooks, "doc_id", "left").select(
            "doc_id", F.least("label", F.coalesce("low", "label")).alias("label")), "labels")
        for _ in range(2):
            parents = hooked.toDF("label", "up")
            hooked = hooked.join(parents, "label").select("doc_id", F.col("up").alias("label"))
        labels = stored(hooked, "labels")
