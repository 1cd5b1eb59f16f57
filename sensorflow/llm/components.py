"""Connected components of a graph given as an edge table, by alternating star steps.

Every step replaces edges by edges to smaller neighbours without changing which nodes are
connected; after a few steps each component is a star around its smallest node. No node's
neighbours are ever gathered: a step is one minimum per node and one join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.llm.batches import stored


def _star(edges: DataFrame, small: bool) -> DataFrame:
    """edges: (node, root) with node > root. small: look at smaller neighbours only, else at all."""
    seen = edges if small else edges.union(edges.select("root", "node"))
    least = seen.groupBy(F.col("node").alias("hub")).agg(F.min("root").alias("least"))
    least = least.withColumn("least", F.least("hub", "least"))
    linked = seen.join(least, seen["node"] == least["hub"])
    if small:
        out = linked.select(F.explode(F.array("node", "root")).alias("node"), F.col("least").alias("root"))
    else:
        out = linked.where("root > node").select(F.col("root").alias("node"), F.col("least").alias("root"))
    return out.where("node <> root").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for each node that has an edge and is not the smallest of its component, which is the root.

    edges: two columns of one orderable type. Loops, repeats and edges with a null are allowed and change nothing.
    """
    a, b = (F.col(f"`{c}`") for c in edges.columns)
    edges = stored(edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
                   .where(a.isNotNull() & b.isNotNull() & (a != b)).distinct(), "edges")
    while True:
        # A star has no node that is both a member and a root, and each member has one root.
        roots = edges.select(F.col("root").alias("node")).distinct()
        if edges.join(roots, "node", "left_semi").isEmpty() and edges.groupBy("node").count().where("count > 1").isEmpty():
            return edges
        edges = stored(_star(_star(edges, small=False), small=True), "edges")
