"""SimHash fingerprints: 128 bits that stay close when a text changes a little, and a search for close ones.

The terms of a text are its runs of three words. Each votes with the bits of its hash, once and once more every time its count
doubles, so that a repeated word doesn't drown the rest, and each bit of the fingerprint follows the majority. The share of
differing bits measures the angle between the term vectors of two texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opsflow.llm import words as W
from opsflow.llm.packing import pack, unpack

BITS, TERM_WORDS = 128, 3
#: Byte value to eight byte-wide counters, so that one 64-bit addition counts eight votes.
_LANES = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).view(np.uint64)[:, 0]


def add_fingerprints(docs: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """Return ``docs`` plus the fingerprint of ``text`` as 32 hex digits.

    Equal texts have equal fingerprints. A text of one or two words is one term; without words, or null, the
    fingerprint is all zeros. Long texts need no more memory than a fixed slice and their word hashes.
    """
    rows = pack(docs, text, fingerprint="''")
    schema = T.StructType([T.StructField(f.name, f.dataType, True) for f in rows.schema])
    found = rows.mapInArrow(_fingerprints, schema).withColumnRenamed("fingerprint", name)
    return unpack(found, docs, text, [name])


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digits = []
        for table in W.word_tables(batch["_text"], W.PLAIN):
            digits += [d.tobytes().hex() for d in simhash(table)]
        yield batch.set_column(batch.schema.get_field_index("fingerprint"), "fingerprint", pa.array(digits, pa.string()))


def simhash(table: W.WordTable) -> np.ndarray:
    """(rows, 16) bytes: the majority of each bit over the terms of a row."""
    n = len(table.counts)
    at, hashes = W.row_grams(table, TERM_WORDS)
    row = table.row[at]
    for size in range(1, TERM_WORDS):
        few = table.first[:-1][table.counts == size]
        if len(few):
            at, whole = W.row_grams(table, size)
            use = np.isin(at, few)
            row, hashes = np.r_[row, table.row[at[use]]], np.r_[hashes, whole[use]]
    # one entry for each row and term: the pair is told by a hash of both
    _, at, counts = np.unique(W.mix(hashes ^ W.mix(row.astype(W.U64))), return_index=True, return_counts=True)
    at = np.repeat(at, np.frexp(counts)[1])
    at = at[np.argsort(row[at], kind="stable")]
    row, hashes = row[at], hashes[at]
    votes = np.zeros((n, BITS), np.int64)
    terms = np.bincount(row, minlength=n)
    if len(row):
        # byte counters hold 255 votes: add up in groups of a row's terms that cannot overflow
        place = np.arange(len(row)) - np.r_[0, np.cumsum(terms)[:-1]][row]
        group = np.flatnonzero(place % 255 == 0)
        for half in range(BITS // 64):
            lanes = _LANES[W.mix(hashes + W.U64(half)).view(np.uint8).reshape(-1, 8)]
            sums = np.add.reduceat(lanes, group, axis=0).view(np.uint8)
            np.add.at(votes[:, half * 64:half * 64 + 64], row[group], sums)
    return np.packbits(2 * votes > terms[:, None], axis=1)


def likeness(a: Column, b: Column) -> Column:
    """Estimated cosine of two texts' term vectors, 0 to 1, from their fingerprints."""
    share = distance(a, b) / F.lit(float(BITS))
    return F.greatest(F.lit(0.0), F.cos(F.lit(np.pi) * share))


def distance(a: Column, b: Column) -> Column:
    """Differing bits of two fingerprints."""
    parts = [_bits(a, at).bitwiseXOR(_bits(b, at)) for at in range(0, BITS // 4, 8)]
    return sum((F.bit_count(p) for p in parts[1:]), F.bit_count(parts[0]))


def _bits(digits: Column, at: int) -> Column:
    return F.conv(F.substring(digits, at + 1, 8), 16, 10).cast("long")


def near_fingerprints(prints: DataFrame, radius: int = 3, name: str = "fingerprint") -> DataFrame:
    """All pairs ``left`` < ``right`` of distinct fingerprints that differ in at most ``radius`` bits.

    The digits are cut into ``radius + 2`` blocks. At most ``radius`` of them can hold a difference, so a close pair
    agrees in two blocks at least: for every choice of two blocks there is one table keyed by both. Repeated
    fingerprints count once; null ones are left out.
    """
    digits, blocks = BITS // 4, radius + 2
    if not 0 <= radius <= digits // 2 - 2:
        raise ValueError("radius is too large for tables of two blocks")
    bounds = [digits * i // blocks for i in range(blocks + 1)]
    block = [F.substring(name, lo + 1, hi - lo) for lo, hi in zip(bounds, bounds[1:], strict=False)]
    keys = F.array(*[F.concat(F.lit(f"{i},{j}:"), block[i], block[j]) for i, j in combinations(range(blocks), 2)])
    table = prints.select(name).filter(F.col(name).isNotNull()).distinct().select(name, F.explode(keys).alias("key"))
    left = table.withColumnRenamed(name, "left")
    right = table.withColumnRenamed(name, "right")
    close = (F.col("left") < F.col("right")) & (distance(F.col("left"), F.col("right")) <= radius)
    return left.join(right, (left["key"] == right["key"]) & close).select("left", "right").distinct()
