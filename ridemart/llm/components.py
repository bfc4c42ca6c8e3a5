"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridemart.llm.workspace import Workspace


def connected_components(edges: DataFrame, work: Workspace) -> DataFrame:
    """Columns ``node`` and ``root`` for every node that has an edge.

    ``edges`` has the long columns ``a`` and ``b``; ``root`` is the smallest
    node of the component. Each step links the larger neighbours of every node,
    then its smaller ones, to the smallest neighbour; after few steps every
    component is a star. A node's neighbours are only ever reduced to their
    minimum, so a node with very many of them needs no task of its own.
    """
    now = work.store(_ordered(edges).distinct())
    state = None
    while state != (state := _fingerprint(now)):
        both = now.union(now.select("b", "a")).toDF("u", "v")
        least = both.groupBy("u").agg(F.min("v").alias("m"))
        wide = work.store(
            both.join(least.withColumn("m", F.least("u", "m")), "u")
            .where("v > u")
            .select(F.col("v").alias("a"), F.col("m").alias("b"))
            .distinct()
        )
        least = wide.groupBy("a").agg(F.min("b").alias("m"))
        after = work.store(
            wide.join(least, "a")
            .select(F.explode(F.array(F.struct("a", "m"), F.struct(F.col("b").alias("a"), "m"))))
            .select("col.a", F.col("col.m").alias("b"))
            .where("a != b")
            .distinct()
        )
        work.drop(now, wide)
        now = after
    roots = now.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("root"))
    return now.toDF("node", "root").union(roots)


def _ordered(edges: DataFrame) -> DataFrame:
    """Each edge from its larger to its smaller node, without loops."""
    return edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b")


def _fingerprint(edges: DataFrame) -> tuple:
    """Equal for equal sets of edges: their number and the sum of their hashes."""
    hashed = F.xxhash64("a", "b").cast("decimal(20,0)")
    return tuple(edges.agg(F.count("*"), F.sum(hashed)).first())
