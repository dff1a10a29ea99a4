"""Connected components of a link table, computed with joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from pulsekit.session import cut_lineage


def components(links: DataFrame) -> DataFrame:
    """Label every node of links(a, b) with the smallest node it can reach: (node, component).

    Each pass first connects every node's larger neighbours to the smallest
    one around it, then does the same among the smaller neighbours. Trees
    flatten into stars in about log(longest path) passes; rows never outgrow
    the links. A link with a null end is ignored.
    """
    edges = cut_lineage(
        links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    while not stars(edges):
        both = edges.union(edges.select("v", "u"))
        around = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(around, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.explode(F.array(
            F.struct(F.col("v").alias("u"), F.col("m").alias("v")), F.struct("u", F.col("m").alias("v")))).alias("e"))
        edges = cut_lineage(small.select("e.u", "e.v").where("u <> v").distinct())
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        edges.select("v", "v").distinct())


def stars(edges: DataFrame) -> bool:
    """Whether every node has one smaller neighbour at most, which has none itself."""
    ends = edges.select(F.col("u").alias("node"), F.lit(1).alias("up")).union(edges.select("v", F.lit(None).cast("int")))
    return ends.groupBy("node").agg(F.count("up").alias("ups"), F.count("*").alias("n")).where(
        "ups > 1 or ups = 1 and n > 1").isEmpty()
