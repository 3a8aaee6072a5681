"""Connected components of a graph that is held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.joins import lookup_left
from strata.session import work_root


def connected_components(links: DataFrame, left: str = "left", right: str = "right") -> DataFrame:
    """The smallest node that each linked node can reach: columns ``node`` and ``component``.

    Alternates two steps until nothing changes: every node passes its larger
    neighbours, then its smaller ones, to the smallest node it knows. Each step
    takes a minimum per node and joins it back, with the links of nodes that
    have very many spread over all tasks, and long chains shrink to half or less
    each time. Every round is checkpointed to the shared folder.
    """
    work_root(links.sparkSession)
    edges = links.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v")) \
        .filter("u <> v").distinct().checkpoint()
    before = None
    while True:
        both = edges.union(edges.select("v", "u"))
        lowest = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m")).withColumnRenamed("u", "of")
        large = lookup_left(both, lowest, "u", "of").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        smallest = large.groupBy("u").agg(F.min("v").alias("m")).withColumnRenamed("u", "of")
        small = lookup_left(large, smallest, "u", "of").select(F.explode(F.array(
            F.struct(F.col("v").alias("u"), F.col("m").alias("v")), F.struct("u", F.col("m").alias("v")))).alias("e")) \
            .select("e.*").filter("u <> v").distinct()
        edges = small.checkpoint()
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    ends = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return ends.union(edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
