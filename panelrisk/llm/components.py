"""Connected components of a graph that Spark holds as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelrisk.llm.storage import stored


def component_labels(links: DataFrame) -> DataFrame:
    """`node, label` for every node of the links `a, b`; the label is the component's smallest node.

    Each round points the larger neighbours of every node at its smallest neighbour, then does the
    same for the smaller ones; paths shrink by more than half. A round is two aggregations and two
    joins, so a node with very many links is split like any skewed join side.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    before = None
    while True:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        wide = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v").distinct()
        low = wide.groupBy("u").agg(F.min("v").alias("m"))
        near = wide.join(low, "u").select(F.explode(F.array(F.struct(F.col("u"), F.col("m")), F.struct(F.col("v").alias("u"), F.col("m")))).alias("e"))
        edges = stored(near.select(F.col("e.u").alias("u"), F.col("e.m").alias("v")).where("u <> v").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    pointed = edges.select(F.col("u").alias("node"), F.col("v").alias("label"))
    return pointed.union(edges.select(F.col("v").alias("node"), F.col("v").alias("label")).distinct())
