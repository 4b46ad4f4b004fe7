"""Manifests against trees built one node at a time, on small rows made up here."""

import hashlib

import pytest
from pyspark.sql import functions as F

from opsflow.llm import merkle_manifest


def sha(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def tree(nodes):
    """Root, and for each leaf its siblings on the way there."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, node in enumerate(at):
            sibling = node ^ 1
            proofs[i].append((node % 2 == 1, nodes[sibling] if sibling < len(nodes) else ""))
            at[i] = node // 2
        nodes = [sha(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], proofs


def rows():
    """Groups of many sizes, one without name, one with a non-ASCII name, repeated rows, nulls and columns that clash."""
    sizes = {None: 5, "b": 1, "a": 2, "é": 3, "": 8, "c": 37}
    made = [(i, g, f"text {i}" if i % 4 else None, "x", 7) for g, n in sizes.items() for i in range(n)]
    return [*made, made[-1], made[-1], (None, "c", "no id", "x", 7)]


@pytest.mark.parametrize("levels", [12, 2])
def test_manifest_matches_trees_built_by_hand(spark, levels):
    """Also with blocks of four rows, so that trees span several passes."""
    docs = spark.createDataFrame(rows(), "id long, name string, text string, node string, root long").repartition(3)
    docs = docs.withColumn("leaf", merkle_manifest.record_digest("id", "name", "text"))
    found = merkle_manifest.add_proofs(docs, "name", "id", levels=levels)
    assert found.columns == ["id", "name", "text", "node", "leaf", "subroot", "root", "proof"]
    groups = {}
    for i, g, t, *_ in rows():
        groups.setdefault(g, []).append((i is not None, i or 0, sha(field(i), field(g), field(t))))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    subtrees = {g: tree([leaf for *_, leaf in sorted(groups[g])]) for g in names}
    root, above = tree([subtrees[g][0] for g in names])
    want = sorted((str(g), leaf, subtrees[g][0], root, str(proof + above[names.index(g)]))
                  for g in names for (*_, leaf), proof in zip(sorted(groups[g]), subtrees[g][1], strict=True))
    got = found.withColumn("folded", merkle_manifest.fold(F.col("leaf"), F.col("proof"))).collect()
    assert sorted((str(r.name), r.leaf, r.subroot, r.root, str([tuple(s) for s in r.proof])) for r in got) == want
    assert all(r.folded == r.root for r in got)


def test_changed_records_fail(spark):
    docs = spark.range(20).select("id", F.lit("g").alias("name"), merkle_manifest.record_digest("id").alias("leaf"))
    found = merkle_manifest.add_proofs(docs, "name", "id")
    folded = merkle_manifest.fold(merkle_manifest.record_digest(F.col("id") + F.when(F.col("id") == 3, 1).otherwise(0)), F.col("proof"))
    assert [r.id for r in found.filter(folded != F.col("root")).collect()] == [3]


def test_no_records(spark):
    none = spark.createDataFrame([], "id long, name string, leaf string")
    assert merkle_manifest.add_proofs(none, "name", "id").count() == 0
