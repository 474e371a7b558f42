"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelflow.llm.saving import saved


def components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges`` (a, b) reaches.

    Returns ``node`` and ``component_id``, one row per node that reaches a
    smaller one. Every round links each node's larger neighbours to its
    smallest one and then each node's smaller neighbours to the smallest, until
    all edges point at their component's smallest node. Edges that do so from
    the start take no round. No round has more rows than there are edges, and
    each is written to the checkpoint folder.
    """
    edges = (
        edges.where("a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
        .transform(saved)
    )
    while True:
        ends = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
        neighbours = (
            edges.select(F.inline(ends))
            .groupBy("a")
            .agg(F.min("b").alias("low"), F.max("b").alias("high"))
            .transform(saved)
        )
        # A node with a smaller neighbour must have no other one.
        if neighbours.where("low < a and low < high").isEmpty():
            return edges.toDF("node", "component_id")
        smallest = neighbours.select(F.col("a").alias("b"), F.least("a", "low").alias("low"))
        large = edges.join(smallest, "b").select("a", F.col("low").alias("b"))
        small = large.join(large.groupBy("a").agg(F.min("b").alias("low")), "a")
        edges = (
            small.select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
            .where("a <> b")
            .distinct()
            .transform(saved)
        )
