"""Fully distributed computation of a graph's connected components."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from hearthline.llm.corpus import store


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a (``node``, ``other``) edge list to its component's ``root``.

    The root is the component's smallest node and has no output row. Each iteration links a node
    to its minimum neighbour's minimum neighbour (pointer jumping) and rewires its other edges to
    their endpoints' minimum neighbours. Path lengths halve, so even long chains converge in a few
    iterations, and no node's adjacency list is ever collected in one place.
    """
    edges = store(_canonicalize_edges(input_edges, col("node"), col("other")))
    while True:
        parents = store(
            edges.groupBy("node").agg(
                F.min("other").alias("parent"), count("*").alias("degree")
            )
        )
        next_hops = parents.select(
            col("node").alias("other"), col("parent").alias("next")
        )
        tree = parents.withColumnRenamed("parent", "other").join(
            next_hops, "other", "left"
        )
        if tree.where((col("degree") > 1) | col("next").isNotNull()).isEmpty():
            return parents.select("node", col("parent").alias("root"))
        joined = edges.join(parents, "node").join(next_hops, "other", "left")
        src = when(col("other") == col("parent"), col("node")).otherwise(col("parent"))
        edges = store(_canonicalize_edges(joined, src, coalesce("next", "other")))


def _canonicalize_edges(df: DataFrame, src: Column, dst: Column) -> DataFrame:
    """Orient edges from the higher node to the lower, dropping self-loops and duplicates."""
    edges = df.select(greatest(src, dst), least(src, dst)).toDF("node", "other")
    return edges.where(col("node") != col("other")).distinct()
