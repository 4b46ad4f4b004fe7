"""A Merkle tree over the records of a dataset: one digest for all, one for each group, and a proof for every record.

The records of a group are the leaves of a binary tree; the groups' roots are the leaves of one more. Whoever holds a record
and its proof can recompute the root and so show that the record is part of the dataset, unchanged.

A leaf keeps its row at all levels. On level k the node over rows ``n * 2^k`` and up lies on the first of them, so its sibling is
always exactly ``2^k`` rows away: ``lag`` or ``lead`` by a fixed offset, by whether the node is a right or a left child. Windows
cover aligned blocks of rows, never a whole group. The roots of a group's blocks are the leaves of the same step again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsflow.llm.storage import stored

#: Levels that one pass climbs: windows hold two to this power rows.
LEVELS = 12


def record_digest(*values: str | Column) -> Column:
    """SHA-256 (lowercase hex) of fields, each written as its length in bytes, a colon and its text; ``-`` for null."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*[_field(t) for t in texts]), 256)


def _field(text: Column) -> Column:
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def add_proofs(records: DataFrame, group: str, order: str, leaf: str = "leaf", levels: int = LEVELS) -> DataFrame:
    """Return ``records`` plus ``subroot`` (of its group), ``root`` (of all) and ``proof``.

    ``proof`` lists the siblings from the leaf to the root, each with ``left`` (whether it comes first); where a node has none,
    its digest is empty. :func:`fold` puts them together. ``leaf`` holds digests, such as :func:`record_digest` gives. Leaves
    are ordered by ``order`` (nulls first), equal ones by digest; groups by name, null first. Repeated rows are leaves of their
    own. A null leaf counts as an empty digest. Columns of the input named like an added one are replaced.
    """
    kept = [c for c in records.columns if c not in ("subroot", "root", "proof")]
    rows = records.select(F.struct(*kept).alias("row"), F.coalesce(F.col(leaf), F.lit("")).alias("node"),
                          F.col(group).cast("string").alias("name"), F.col(order).alias("key"))
    placed = _placed(rows.withColumn("tree", _field(F.col("name"))), "key", "node")
    climbed = _climb(placed, levels)
    roots = placed.filter("place = 0").select("tree", "name").join(
        climbed.filter("place = 0").select("tree", F.col("top").alias("node")), "tree")
    above = _climb(_placed(roots.select(F.lit("").alias("tree"), "node", "name", F.col("tree").alias("below")), "name"), levels)
    above = above.select(F.col("below").alias("tree"), F.col("top").alias("root"), F.col("proof").alias("above"))
    return climbed.join(above, "tree").select("row.*", F.col("top").alias("subroot"), "root",
                                              F.concat("proof", "above").alias("proof"))


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, side: F.sha2(
        F.when(side["left"], F.concat(side["digest"], node)).otherwise(F.concat(node, side["digest"])), 256))


def _placed(rows: DataFrame, *order: str) -> DataFrame:
    """Add ``place``, the row's number in its tree from 0, and ``size``, the tree's number of rows.

    Rows are sorted over all tasks; only counts of each tree in each task are added up.
    """
    keys = ["tree", *order, F.monotonically_increasing_id()]  # equal rows may go to several tasks
    sorted_rows = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    sorted_rows = stored(sorted_rows.withColumn("at", F.monotonically_increasing_id()), "manifest")
    part = F.shiftright("at", 33).alias("part")
    counts = sorted_rows.groupBy("tree", part).agg(F.min("at").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    counts = counts.select("tree", "part", (F.sum("n").over(tree.orderBy("part")) - F.col("n") - F.col("first")).alias("shift"),
                           F.sum("n").over(tree).alias("size"))
    return sorted_rows.withColumn("part", part).join(counts, ["tree", "part"]).withColumn(
        "place", F.col("at") + F.col("shift")).drop("part", "at", "shift")


def _climb(rows: DataFrame, levels: int) -> DataFrame:
    """Add ``top``, the root of each row's tree, and ``proof``, the siblings on the way there."""
    largest = rows.agg(F.max("size")).first()[0] or 1
    block = Window.partitionBy("tree", "block").orderBy("place")
    nodes = rows.withColumn("block", F.shiftright("place", levels))
    sides = []
    for level in range(min(levels, (largest - 1).bit_length())):
        gap = 1 << level
        slot = F.shiftright("place", level) % 2
        has_node = (F.col("place") % gap == 0) & (F.col("size") > gap)  # a level of one node is the root's
        side = F.when(slot == 1, F.lag("node", gap).over(block)).otherwise(F.lead("node", gap).over(block))
        nodes = nodes.withColumn(f"side{level}", F.when(has_node, F.coalesce(side, F.lit(""))))
        nodes = nodes.withColumn("node", F.when(has_node & (slot == 0), F.sha2(F.concat("node", f"side{level}"), 256)).otherwise(
            F.col("node")))
        # a row's own node of this level lies on the nearest row before it that has one
        digest = F.last(f"side{level}", ignorenulls=True).over(block)
        sides.append(F.struct((slot == 1).alias("left"), digest.alias("digest")))
    none = F.array().cast("array<struct<left:boolean,digest:string>>")
    proof = F.filter(F.array(*sides), lambda s: s["digest"].isNotNull()) if sides else none
    done = nodes.select(*rows.columns, "block", F.first("node").over(block).alias("top"), proof.alias("proof"))
    if largest <= 1 << levels:
        return done.drop("block")
    blocks = done.filter(F.col("place") % (1 << levels) == 0).select(
        "tree", F.col("top").alias("node"), F.col("block").alias("place"), F.ceil(F.col("size") / (1 << levels)).alias("size"))
    above = _climb(blocks, levels).select("tree", F.col("place").alias("block"), F.col("top").alias("root"),
                                          F.col("proof").alias("above"))
    return done.join(above, ["tree", "block"]).select(*rows.columns, F.col("root").alias("top"),
                                                      F.concat("proof", "above").alias("proof"))
