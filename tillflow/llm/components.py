"""Connected components of a graph that no single task can hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.storage import written


def connected_components(links: DataFrame) -> DataFrame:
    """Each linked node with the smallest node it can reach: ``node``, ``component``.

    ``links`` has the ids of linked nodes in its columns ``a`` and ``b``; order,
    repeats and loops don't matter.  Alternating star contraction: every node
    hands its larger neighbours, then its smaller ones, to the smallest
    neighbour, until only stars are left.  Links never grow in number, and a
    node with many links is only ever aggregated and joined.
    """
    links = written(links.where("a != b").select(F.greatest("a", "b").alias("high"),
                                                 F.least("a", "b").alias("low")).distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if state == before or not state[0]:
            return links.select(F.col("high").alias("node"), F.col("low").alias("component")) \
                .union(links.select("low", "low")).distinct()
        before = state
        both = links.union(links.select("low", "high")).toDF("node", "other")
        least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("low"))
        large = both.where("other > node").join(least, "node").select(F.col("other").alias("high"), "low") \
            .distinct()
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(least, "high").where("low != least").select("low", "least").union(least)
        links = written(small.toDF("high", "low").distinct(), "links")
