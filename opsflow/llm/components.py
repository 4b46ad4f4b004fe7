"""Connected components of a link table, in a few rounds of joins, without collecting any component."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsflow.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) of every node in ``links`` (columns ``a`` and ``b``, long).

    Alternates two steps until nothing changes: every node tells its larger neighbours the smallest node it sees, then
    the same to its smaller ones. Links shrink to stars around the smallest nodes in about the logarithm of the longest
    path. Each round is kept in shared storage, so its plan stays short and survives lost executors.
    """
    pairs = cut_lineage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter(
        "a > b").distinct())
    state = _state(pairs)
    while True:
        ways = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = ways.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        pairs = ways.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = pairs.groupBy("a").agg(F.min("b").alias("least"))
        inner = pairs.join(least, "a").filter("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        pairs = cut_lineage(inner.unionByName(least.withColumnRenamed("least", "b")).distinct())
        previous, state = state, _state(pairs)
        if state == previous:
            members = pairs.select(F.col("a").alias("node"), F.col("b").alias("component"))
            return members.unionByName(pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def _state(pairs: DataFrame) -> tuple:
    return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
