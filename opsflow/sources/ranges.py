"""Tables kept by key range, for keys that mostly grow: a batch of new rows rewrites only the last range.

Each range is a part of a versioned store, named by its lowest possible key. A range that has grown to twice the wanted size is
cut at its quantiles when it is next rewritten, so ranges stay alike however unevenly keys are spread.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opsflow.sources import store

PREFIX = "rows/"
LOWEST = -(1 << 63)
#: Rows of a range; choose it so that a table has at most a few thousand ranges.
RANGE_ROWS = 5_000_000
#: A rewritten range is cut into this many at most.
_CUTS = 1000


def bounds(spark: SparkSession, root: str) -> list[int]:
    """The lowest possible key of every range, ascending."""
    names = [p.rpartition("=")[2] for p in store.parts(spark, root) if p.startswith(PREFIX)]
    return sorted(map(int, names)) or [LOWEST]


def range_of(key: str, lower: list[int]) -> Column:
    """The range of a key: its lower bound, found by halving the list of bounds."""

    def pick(some: list[int]) -> str:
        if len(some) == 1:
            return f"{some[0]}L"
        half = len(some) // 2
        return f"if(`{key}` < {some[half]}L, {pick(some[:half])}, {pick(some[half:])})"

    return F.expr(pick(lower))


def read(spark: SparkSession, root: str) -> DataFrame | None:
    """The published table, or None before the first commit."""
    return store.read_parts(spark, root, PREFIX)


def merge(spark: SparkSession, root: str, batch: DataFrame, key: str, combine: Callable[[DataFrame, DataFrame], DataFrame],
          changed: dict[str, DataFrame] | None = None, meta: dict | None = None, range_rows: int = RANGE_ROWS) -> list[int]:
    """Replace the ranges that hold keys of ``batch`` by ``combine(old rows, batch)`` and publish them with the parts ``changed``.

    Returns the rewritten ranges. ``batch`` is read several times and should be stored or cached. ``key`` is a long and never
    null; ``combine`` keeps every key of both.
    """
    lower = bounds(spark, root)
    touched = [r[0] for r in batch.select(range_of(key, lower)).distinct().collect()]
    old = store.read_parts(spark, root, PREFIX, names={f"{PREFIX}range={low}" for low in touched})
    if touched:
        keys = batch.select(key) if old is None else batch.select(key).unionByName(old.select(key))
        cuts = F.percentile_approx(key, [i / _CUTS for i in range(1, _CUTS)], 10_000)
        sizes = keys.groupBy(range_of(key, lower).alias("low")).agg(F.count("*").alias("n"))
        large = {r.low: min(-(-r.n // range_rows), _CUTS) for r in sizes.collect() if r.n > 2 * range_rows}
        if large:
            found = keys.where(range_of(key, lower).isin(list(large))).groupBy(range_of(key, lower).alias("low")).agg(
                cuts.alias("cuts")).collect()
            new = {r.cuts[i * _CUTS // large[r.low] - 1] for r in found for i in range(1, large[r.low])}
            touched = sorted({*touched, *new})
            lower = sorted({*lower, *new})
    merged = batch if old is None else combine(old, batch)
    split = [(PREFIX, merged.withColumn("range", range_of(key, lower)), "range", touched)] if touched else []
    store.commit(spark, root, changed or {}, partitioned=split, meta_values=meta)
    return touched
