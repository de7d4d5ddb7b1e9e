"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.session import scratch_path
from flowlens.sources.files import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: ``node``, ``component``.

    ``links`` has columns ``a`` and ``b`` of one orderable type; direction, repeats, self-links
    and NULLs don't matter, and nodes without a link to another node are absent. Every step
    points all nodes around a node, itself included, at the smallest of them, which about halves the
    longest way to a component's smallest node. A step's links are written to the shared
    checkpoint folder, so the plan stays short and a lost executor costs only its own tasks.
    """
    spark = links.sparkSession

    def stored(edges: DataFrame) -> DataFrame:
        return materialize(edges.distinct(), scratch_path(spark, "links"))

    def around(edges: DataFrame) -> DataFrame:
        """Every link seen from both of its ends, with the smallest node around the end it is seen from."""
        seen = edges.unionAll(edges.select(F.col("low").alias("high"), F.col("high").alias("low"))).toDF("node", "other")
        least = seen.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
        return seen.join(least, "node")

    def fingerprint(edges: DataFrame):
        return edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low")), F.bit_xor(F.xxhash64("low", "high"))).first()

    edges = stored(links.where("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")))
    state = fingerprint(edges)
    while True:
        # Larger neighbours move to the smallest node around; then each node and its smaller neighbours do.
        outward = stored(around(edges).where("other > node").select(F.col("other").alias("high"), F.col("least").alias("low")))
        smallest = outward.groupBy("high").agg(F.min("low").alias("least"))
        moved = outward.join(smallest, "high").where("low != least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        edges, before = stored(moved.unionAll(smallest.toDF("high", "low"))), state
        state = fingerprint(edges)
        if state == before:
            return edges.toDF("node", "component").unionAll(edges.select("low", "low").distinct())
