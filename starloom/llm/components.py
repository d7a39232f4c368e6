"""Connected components of an edge table, found by distributed star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.storage import materialize


def _to_smallest(edges: DataFrame, keep_self: bool) -> DataFrame:
    """Link the neighbours ``b`` of every ``a`` (and ``a`` itself) to the smallest node among them."""
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
    linked = edges.join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    if keep_self:
        linked = linked.unionByName(least.select("a", F.col("root").alias("b")))
    return linked.where("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, its component's smallest node, for every node of ``edges`` (a, b) that is not itself a root.

    Each round links every node's larger neighbours to its smallest one, then
    the other way round, until all edges end in roots. Nodes and edges stay in
    Spark; the driver compares one count and one checksum a round.
    """
    edges = materialize(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("root"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        edges = materialize(_to_smallest(larger, keep_self=True), "edges")
