"""Near-duplicate documents: an exact similarity join on sets of word shingles.

Two documents link when the Jaccard similarity of their shingle sets reaches a threshold. Each document is filed under
the few shingles that come first in one fixed order: two sets as similar as asked must share one of them. The order puts
shingles that are frequent in the corpus last, after a count sketch of fixed size, so a passage that many documents share
does not bring them together. Documents under one shingle form a tile for each band of set sizes.

Only links that can change a component are looked at. First every document is compared with one centre of its tile and of
the neighbouring ones, which joins large groups of copies with one comparison each. Then only documents that share a tile
but not yet a component are compared. A candidate pair passes two tests: hashed bitmaps, whose bit counts bound the overlap
from above, then the intersection of the sorted shingle arrays.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsflow.llm import words as W
from opsflow.llm.components import connected_components
from opsflow.llm.storage import stored

#: Counters of the frequency sketch, and how many travel in one row.
SLOTS, SLOT_ROW = 1 << 20, 1 << 14
#: Bits of the largest bitmap. Larger sets fill it more and are more often left to the exact test.
MOST_BITS = 1 << 13


def near_duplicate_groups(docs: DataFrame, shingle: int = 5, percent: int = 80, doc_id: str = "doc_id",
                          text: str = "text") -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (smallest id reachable over links), a row for each row.

    Documents link when ``100 * |A and B| >= percent * |A or B|`` for their sets of ``shingle`` consecutive words (runs of
    anything but ASCII white space, A-Z as a-z). A text of fewer words is one shingle as a whole. Null and empty texts have
    an empty set and link with nothing. Rows without id have no component and link nothing. Ids must be integers; rows with
    equal ids count as one place that all their texts lead to.
    """
    source = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    source = source.withColumn("text_key", F.xxhash64("text"))
    frequency = docs.sparkSession.sparkContext.broadcast(_frequencies(source, shingle))
    sets = stored(source.mapInArrow(
        lambda b: _signatures(b, frequency.value, shingle, percent),
        "doc_id long, text_key long, set_key long, n_shingles int, prefix array<long>, bits array<long>"), "shingle-sets")
    # equal sets are one node, named by its smallest id
    nodes = stored(sets.filter("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("set_key").agg(
        F.min(F.struct("doc_id", "text_key")).alias("first"), F.first("n_shingles").alias("n"),
        F.first("prefix").alias("prefix"), F.first("bits").alias("bits")).select(
            F.col("first.doc_id").alias("node"), F.col("first.text_key").alias("text_key"), "set_key", "n", "prefix",
            "bits"), "shingle-nodes")
    filed = nodes.select(F.posexplode("prefix").alias("position", "key"), "set_key", "n",
                         _band(F.col("n"), percent).alias("band"))
    sizes = filed.groupBy("key").agg(F.count("*").alias("size")).filter("size > 1")
    shared = stored(filed.join(sizes, "key"), "shingle-tiles")

    verify = partial(_linked, nodes=nodes, source=source, shingle=shingle, percent=percent)
    links = verify(_with_centres(shared)).unionByName(_same_id(sets))
    links = stored(links, "links")
    links = links.unionByName(stored(verify(_between_components(shared, nodes, connected_components(links), percent)), "links"))
    component = connected_components(links)
    # components are named by set; give them the smallest document id
    named = nodes.select("node", "set_key").join(component, nodes["set_key"] == component["node"], "left").select(
        nodes["node"], "set_key", F.coalesce("component", "set_key").alias("component"))
    smallest = named.groupBy("component").agg(F.min("node").alias("component_id"))
    named = named.join(smallest, "component").select("set_key", "component_id")
    return sets.join(named, "set_key", "left").select(
        "doc_id", F.col("n_shingles").cast("long").alias("n_shingles"),
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))


def drop_near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """One row for each group of near duplicates, the one with the smallest ``doc_id``; all rows that link with nothing.

    Columns are unchanged. Rows without id all stay, and rows that repeat an id stay or go together.
    """
    groups = near_duplicate_groups(docs, shingle, percent)
    gone = groups.filter("component_id < doc_id").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)


def _same_id(sets: DataFrame) -> DataFrame:
    """Links from the smallest of the sets that stand under one id to each of the others."""
    own = sets.filter("n_shingles > 0 AND doc_id IS NOT NULL").select("doc_id", "set_key")
    several = own.groupBy("doc_id").agg(F.min("set_key").alias("a"), F.max("set_key").alias("b")).filter("a < b")
    return own.join(several.select("doc_id", "a"), "doc_id").filter("a < set_key").select(
        "a", F.col("set_key").alias("b")).distinct()


def _band(size: Column, percent: int) -> Column:
    """Similar sets lie in the same band of sizes or in neighbouring ones."""
    return F.floor(F.log(size) / F.lit(np.log(100 / percent))).cast("int")


def _with_centres(shared: DataFrame) -> DataFrame:
    """Each set with the centre of a tile it is in, for its own and the neighbouring bands of sizes.

    The centre of a tile is the set whose filed shingles are the most widely shared: among edited copies, which are filed
    under the rare shingles of their edits first, that is the one closest to the original.
    """
    weight = shared.groupBy("set_key").agg(F.sum("size").alias("weight"))
    weighed = shared.join(weight, "set_key")
    centres = weighed.groupBy("key", "band").agg(F.max(F.struct("weight", "set_key")).alias("centre"))
    centres = centres.groupBy("key").agg(F.map_from_entries(F.collect_list(F.struct("band", "centre"))).alias("centres"))
    near = shared.join(centres, "key").select("set_key", "centres", "band", F.explode(F.array(*map(F.lit, (-1, 0, 1)))).alias("side"))
    near = near.select("set_key", "side", F.expr("centres[band + side]").alias("centre")).filter("centre.set_key != set_key")
    best = near.groupBy("set_key", "side").agg(F.max("centre").alias("best"))
    return best.select(F.least("set_key", "best.set_key").alias("a"), F.greatest("set_key", "best.set_key").alias("b")).distinct()


def _between_components(shared: DataFrame, nodes: DataFrame, component: DataFrame, percent: int) -> DataFrame:
    """Pairs that share a tile but no component, leaving out pairs inside each key's largest component.

    Two sets are looked at under the first key they share; what comes before it in either list stands in one of them only, so
    late positions rule a pair out, and so do the bitmaps.
    """
    placed = shared.select("key", "position", "set_key", "n").join(
        component.withColumnRenamed("node", "set_key"), "set_key", "left")
    placed = placed.withColumn("component", F.coalesce("component", "set_key"))
    largest = placed.groupBy("key", "component").count().groupBy("key").agg(
        F.max(F.struct("count", "component")).alias("largest"), F.count("*").alias("components"))
    open_keys = largest.filter("components > 1").select("key", F.col("largest.component").alias("largest"))
    placed = stored(placed.join(open_keys, "key").join(nodes.select("set_key", "bits"), "set_key"), "open-tiles")
    few = placed.filter("component != largest").select(
        "key", *[F.col(c).alias(f"{c}_x") for c in ("position", "set_key", "n", "component", "bits")])
    other = (F.col("component") != F.col("component_x")) & (
        (F.col("component") == F.col("largest")) | (F.col("set_key") < F.col("set_key_x")))
    early = (F.col("position") + F.col("position_x")) * (100 + percent) <= (F.col("n") + F.col("n_x")) * (100 - percent)
    alike = _may_link(*map(F.col, ("n", "bits", "n_x", "bits_x")), percent)
    return few.join(placed, (few["key"] == placed["key"]) & other & early & alike).select(
        F.least("set_key_x", "set_key").alias("a"), F.greatest("set_key_x", "set_key").alias("b")).distinct()


def _may_link(n: Column, bits: Column, m: Column, other: Column, percent: int) -> Column:
    """Whether sizes and bitmaps leave room for enough overlap.

    Each set bit without a counterpart is a shingle, or several, that the other set lacks.
    """
    width = F.least(F.size(bits), F.size(other))
    x, y = _folded(bits, width), _folded(other, width)
    ones = lambda b: F.aggregate(b, F.lit(0), lambda n, v: n + F.bit_count(v))
    both = ones(F.zip_with(x, y, lambda a, b: a.bitwiseAND(b)))
    most = F.least(n - ones(x), m - ones(y)) + both
    return (F.least(n, m) * 100 >= F.greatest(n, m) * percent) & (most * 100 >= (n + m - most) * percent)


def _folded(bits: Column, width: Column) -> Column:
    """A bitmap of twice the width laid onto itself. Sets of similar size differ no more than that in width."""
    half = F.zip_with(F.slice(bits, F.lit(1), width), F.slice(bits, width + 1, width), lambda a, b: a.bitwiseOR(b))
    return F.when(F.size(bits) > width, half).otherwise(bits)


def _linked(pairs: DataFrame, nodes: DataFrame, source: DataFrame, shingle: int, percent: int) -> DataFrame:
    """The pairs of sets that are similar enough."""
    for side in ("a", "b"):
        pairs = pairs.join(nodes.select(F.col("set_key").alias(side), *[
            F.col(c).alias(f"{c}_{side}") for c in ("n", "bits", "node", "text_key")]), side)
    pairs = pairs.filter(_may_link(*map(F.col, ("n_a", "bits_a", "n_b", "bits_b")), percent)).drop(
        "n_a", "n_b", "bits_a", "bits_b")
    pairs = stored(pairs, "candidates")
    for side in ("a", "b"):
        text = source.select(F.col("doc_id").alias(f"node_{side}"), F.col("text_key").alias(f"text_key_{side}"),
                             F.col("text").alias(f"text_{side}"))
        pairs = pairs.join(text, [f"node_{side}", f"text_key_{side}"])
    return pairs.select("a", "b", "text_a", "text_b").mapInArrow(
        lambda b: _similar(b, shingle, percent), "a long, b long").distinct()


def _shingles(table: W.WordTable, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of every shingle; a row of fewer words is one shingle."""
    at, hashes = W.row_grams(table, size)
    rows, found = [table.row[at]], [hashes]
    for few in range(1, size):
        start = table.first[:-1][table.counts == few]
        if len(start):
            at, hashes = W.row_grams(table, few)
            use = np.isin(at, start)
            rows.append(table.row[at[use]])
            found.append(W.mix(hashes[use] + W.U64(few)))
    return np.concatenate(rows), np.concatenate(found)


def _frequencies(source: DataFrame, shingle: int) -> np.ndarray:
    """How many shingles of the corpus fall on each of SLOTS hash slots: a sketch of fixed size, whatever the corpus."""
    parts = source.select("text").mapInArrow(lambda b: _slot_counts(b, shingle), "part int, counts binary")
    rows = parts.repartition(SLOTS // SLOT_ROW, "part").mapInArrow(_add_up, "part int, counts binary").collect()
    total = np.zeros((SLOTS // SLOT_ROW, SLOT_ROW), np.int64)
    for row in rows:
        total[row.part] += np.frombuffer(row.counts, np.int64)
    return total.ravel()


def _slot_counts(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    total = np.zeros(SLOTS, np.int64)
    for batch in batches:
        for table in W.word_tables(batch["text"], W.FOLDED):
            total += np.bincount(_slot(_shingles(table, shingle)[1]), minlength=SLOTS)
    if total.any():
        yield _slot_rows(dict(enumerate(total.reshape(-1, SLOT_ROW))))


def _slot(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> W.U64(64 - SLOTS.bit_length() + 1)).astype(np.int64)


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, counts in zip(batch["part"].to_pylist(), batch["counts"], strict=True):
            total[part] = total.get(part, 0) + np.frombuffer(counts.as_buffer(), np.int64)
    if total:
        yield _slot_rows(total)


def _slot_rows(total: dict[int, np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), pa.array([t.tobytes() for t in total.values()])],
                                      ["part", "counts"])


def _signatures(batches: Iterator[pa.RecordBatch], frequency: np.ndarray, shingle: int,
                percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for table in W.word_tables(batch["text"], W.FOLDED):
            rows = len(table.counts)
            row, hashes = _shingles(table, shingle)
            order = np.lexsort((hashes, frequency[_slot(hashes)], row))
            row, hashes = row[order], hashes[order]
            new = np.ones(len(row), bool)
            new[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
            row, hashes = row[new], hashes[new]
            n = np.bincount(row, minlength=rows)
            first = np.r_[0, np.cumsum(n)]
            sums = np.r_[W.U64(0), np.cumsum(W.mix(hashes))]
            filed = np.arange(len(row)) - first[row] < (n + 1 + (-percent * n) // 100)[row]
            width = 1 << np.ceil(np.log2(np.clip(4 * n, 64, MOST_BITS))).astype(np.int64)
            start = np.r_[0, np.cumsum(width)]
            bits = np.zeros(start[-1], np.uint8)
            bits[start[row] + (hashes & (width - 1)[row].astype(W.U64)).astype(np.int64)] = 1
            bits = np.packbits(bits, bitorder="little").view(np.int64)
            here = slice(table.rows.start, table.rows.stop)
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"][here], batch["text_key"][here],
                W.longs(W.mix((sums[first[1:]] - sums[first[:-1]]) + n.astype(W.U64))), pa.array(n.astype(np.int32)),
                pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(filed)][first].astype(np.int32)),
                                         W.longs(hashes[filed])),
                pa.ListArray.from_arrays(pa.array((start // 64).astype(np.int32)), pa.array(bits))],
                ["doc_id", "text_key", "set_key", "n_shingles", "prefix", "bits"])


def _similar(batches: Iterator[pa.RecordBatch], shingle: int, percent: int) -> Iterator[pa.RecordBatch]:
    """The pairs whose sorted shingle arrays have enough in common."""
    for batch in batches:
        for a in W.word_tables(batch["text_a"], W.FOLDED):
            here = batch.slice(a.rows.start, a.rows.stop - a.rows.start)
            keys_a, row_a = _row_sets([a], shingle)
            keys_b, row_b = _row_sets(W.word_tables(here["text_b"], W.FOLDED), shingle)
            _, common, _ = np.intersect1d(keys_a, keys_b, assume_unique=True, return_indices=True)
            size_a, size_b, both = (np.bincount(r, minlength=len(here)) for r in (row_a, row_b, row_a[common]))
            yield here.select(["a", "b"]).filter(pa.array(100 * both >= percent * (size_a + size_b - both)))


def _row_sets(tables: Iterable[W.WordTable], shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (row, shingle) keys in ascending order, and the row of each. Rows count from the first table's start."""
    keys, rows, base = [], [], None
    for table in tables:
        base = table.rows.start if base is None else base
        row, hashes = _shingles(table, shingle)
        row = row + (table.rows.start - base)
        keys.append(W.mix(hashes + row.astype(W.U64)))
        rows.append(row)
    found, at = np.unique(np.concatenate(keys), return_index=True)
    return found, np.concatenate(rows)[at]
