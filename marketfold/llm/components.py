"""Connected components of a graph whose edges are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketfold.llm.tables import Scratch


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Vertex and smallest vertex of its component, for vertices with an edge.

    ``edges`` has two bigint columns, ``u`` and ``v``.  Two steps alternate
    until nothing changes: every vertex links its larger neighbours to its
    smallest one, then its smaller neighbours likewise.  The number of edges
    never grows, and what is left are stars around the smallest vertices.  A
    vertex with very many neighbours costs one partial minimum per task and
    one skewed join side, which adaptive execution splits.
    """
    def smallest(near: DataFrame) -> DataFrame:
        return near.groupBy("u").agg(F.min("v").alias("m"))

    edges = scratch.write(
        edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "edges")
    state = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (both.join(smallest(both), "u").where("v > u")
                 .select(F.col("v").alias("u"), F.least("m", "u").alias("v")).distinct())
        # the smaller neighbours of a vertex are those it points to
        near = scratch.write(large.where("u <> v"), "edges")
        small = near.join(smallest(near), "u")
        moved = (small.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(small.select("u", F.col("m").alias("v"))).distinct())
        after = scratch.write(moved, "edges")
        scratch.drop(edges, near)
        edges, before = after, state
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("u").alias("vertex"), F.col("v").alias("component")).union(
                edges.select(F.col("v").alias("vertex"), F.col("v").alias("component")).distinct())
