"""Connected components of a graph of links, by alternating star contraction over stored links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import cut_lineage


def _stars(links: DataFrame) -> DataFrame:
    """Tie every larger neighbour of a node, and the node itself, to its smallest neighbour."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _small_stars(links: DataFrame) -> DataFrame:
    """Tie every smaller neighbour of a node, and the node itself, to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    rest = links.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return rest.unionByName(least.select("a", F.col("least").alias("b"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component is named by its smallest node.

    ``a`` and ``b`` are of one orderable type. Links to oneself and rows with a null end say nothing and
    are ignored; repeated links count once. Work per step is proportional to the links, a node with very
    many neighbours is only ever aggregated, and the number of steps is logarithmic in the longest chain.
    """
    links = cut_lineage(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct())
    mark = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark or not now[0]:
            break
        mark = now
        links = cut_lineage(_small_stars(_stars(links)))
    names = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return names.unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
