"""Connected components of a distributed edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaysight.llm.store import landed


def components(edges: DataFrame) -> DataFrame:
    """Label each node of `edges` (a, b: BIGINT) with the smallest node it is linked with.

    Returns node, component. Rounds of large-star and small-star steps (each node's larger, then
    its smaller neighbours are hung on the smallest one) until the edges form stars. The number of
    rounds grows with the logarithm of the longest path; a hub's neighbours are never gathered in
    one row. Loops and repeated edges don't matter; no edges give no rows.
    """
    current = landed(_distinct(edges.select("a", "b")), "links")
    state = _state(current)
    while True:
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
        large = _distinct(both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        # every edge now leads from a node to a smaller one
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        current = landed(_distinct(small.select("e.*")), "links")
        before, state = state, _state(current)
        if state == before:
            break
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _distinct(edges: DataFrame) -> DataFrame:
    """Each edge once, larger node first, without loops."""
    return edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
