"""Connected components of a graph whose edges are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagstream.session import written


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges ``(a, b)``; a component is named after its least node.

    Each round gives every node the least label next to it and then merges nodes of one
    label, so the graph shrinks quickly and the number of rounds grows with the logarithm
    of its size. Labels and edges stay in Spark; the rounds end when no edge is left.
    """
    edges = written(edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "edges")
    labels = None
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        step = written(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("to")).select(F.col("a").alias("node"), "to"), "labels")
        if labels is None:
            labels = step.withColumnRenamed("to", "component")
        else:
            labels = labels.join(step, F.col("component") == step["node"], "left").select(labels["node"], F.coalesce("to", "component").alias("component"))
        labels = written(labels, "labels")
        of_a, of_b = step.toDF("a", "to_a"), step.toDF("b", "to_b")
        moved = edges.join(of_a, "a").join(of_b, "b").select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b"))
        edges = written(moved.where("a <> b").distinct(), "edges")
    if labels is None:
        return edges.toDF("node", "component")
    return labels
