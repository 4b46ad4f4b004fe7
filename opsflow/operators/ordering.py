"""Order-dependent steps made skew-proof by splitting time into buckets.

A window over all rows of one key (one user, one database) puts that key in one task; when a key holds a third
of the data, that task holds a third of the data. These helpers first work inside ``(key, time bucket)``
partitions and then stitch neighbouring buckets together from one summary row per bucket, so the number of
rows any single task sorts is bounded by the rows of one bucket plus the number of buckets of one key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsflow.functions.time import epoch_micros


def gap_sessions(rows: DataFrame, keys: list[str], ts: str, gap_seconds: int) -> DataFrame:
    """Group rows per key into sessions: a new session starts after more than ``gap_seconds`` of silence.

    Rows are first reduced to one summary per ``(key, gap-sized bucket)``: any two rows in one bucket lie less
    than one gap apart, so a bucket never splits a session. A window then runs over these summaries, at most one
    per gap of the key's time span, however many rows the key holds. Returns ``keys``, ``session_start``,
    ``session_end`` and ``requests`` (rows in the session).
    """
    return stitch_sessions(bucket_summaries(rows, keys, ts, gap_seconds), keys, gap_seconds)


def bucket_number(ts: Column, gap_seconds: int) -> Column:
    return F.floor(epoch_micros(ts) / F.lit(gap_seconds * 1_000_000))


def bucket_summaries(rows: DataFrame, keys: list[str], ts: str, gap_seconds: int) -> DataFrame:
    """One row per (key, bucket): first and last time and the row count (a map-side-combined aggregation)."""
    return rows.groupBy(*keys, bucket_number(F.col(ts), gap_seconds).alias("_bucket")).agg(
        F.min(ts).alias("_first"), F.max(ts).alias("_last"), F.count(F.lit(1)).alias("_rows")
    )


def stitch_sessions(summaries: DataFrame, keys: list[str], gap_seconds: int) -> DataFrame:
    """Sessions from bucket summaries (``_bucket, _first, _last, _rows``): a bucket opens a new session when its
    first time lies more than the gap after the previous bucket's last time."""
    gap_us = gap_seconds * 1_000_000
    w = Window.partitionBy(*keys).orderBy("_bucket")
    prev_last = F.lag("_last").over(w)
    starts = F.when(
        prev_last.isNull() | ((epoch_micros(F.col("_first")) - epoch_micros(prev_last)) > F.lit(gap_us)), 1
    ).otherwise(0)
    numbered = summaries.withColumn("_new", starts).withColumn(
        "_session", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return numbered.groupBy(*keys, "_session").agg(
        F.min("_first").alias("session_start"), F.max("_last").alias("session_end"),
        F.sum("_rows").alias("requests"),
    ).drop("_session")


def day_bucket(ts: str) -> Column:
    return F.to_date(F.col(ts))


def nearest_marked(rows: DataFrame, keys: list[str], ts: str, marked: Column, distinct: bool = False) -> DataFrame:
    """Add ``prev_marked`` and ``next_marked``: the latest marked ``ts`` strictly before each row and the earliest
    strictly after it, within the same key. Works per ``(key, day)`` and then carries marks across days.

    Rows are laid out by ``(key, day)`` once; with ``distinct`` the rows equal in ``(key, ts)`` are collapsed in
    that same layout, and the windows and day summaries reuse it, so the rows move through one shuffle.
    """
    mark_ts = F.when(marked, F.col(ts))
    day = "_day"
    base = rows.withColumn(day, day_bucket(ts)).repartition(*keys, day)
    if distinct:
        base = base.dropDuplicates([*keys, day, ts])
    base = base.withColumn("_mark_ts", mark_ts)
    w = Window.partitionBy(*keys, day).orderBy(ts)
    local = base.withColumn(
        "_local_prev", F.max("_mark_ts").over(w.rowsBetween(Window.unboundedPreceding, -1))
    ).withColumn("_local_next", F.min("_mark_ts").over(w.rowsBetween(1, Window.unboundedFollowing)))
    days = base.groupBy(*keys, day).agg(F.max("_mark_ts").alias("_day_last"), F.min("_mark_ts").alias("_day_first"))
    wd = Window.partitionBy(*keys).orderBy(day)
    carried = days.select(
        *keys, day,
        F.max("_day_last").over(wd.rowsBetween(Window.unboundedPreceding, -1)).alias("_carry_prev"),
        F.min("_day_first").over(wd.rowsBetween(1, Window.unboundedFollowing)).alias("_carry_next"),
    )
    joined = local.join(carried, [*keys, day], "inner")
    return joined.select(
        *[c for c in rows.columns],
        F.coalesce("_local_prev", "_carry_prev").alias("prev_marked"),
        F.coalesce("_local_next", "_carry_next").alias("next_marked"),
    )


def previous_row(rows: DataFrame, keys: list[str], ts: str, values: list[str]) -> DataFrame:
    """Add ``previous_ts`` and ``previous_<value>`` from the row with the next-lower ``ts`` of the same key.

    ``ts`` must be unique per key. Works per ``(key, day)`` with ``lag`` and takes the first row of each day's
    predecessor from the last row of the latest earlier day that has rows.
    """
    day = "_day"
    base = rows.withColumn(day, day_bucket(ts))
    w = Window.partitionBy(*keys, day).orderBy(ts)
    local = base.withColumn("previous_ts", F.lag(ts).over(w))
    for v in values:
        local = local.withColumn(f"previous_{v}", F.lag(v).over(w))
    last_of_day = base.groupBy(*keys, day).agg(
        F.max_by(F.struct(F.col(ts).alias("t"), *[F.col(v) for v in values]), F.col(ts)).alias("_last")
    )
    wd = Window.partitionBy(*keys).orderBy(day)
    carried = last_of_day.select(*keys, day, F.lag("_last").over(wd).alias("_carry"))
    joined = local.join(carried, [*keys, day], "inner").withColumn("_first", F.col("previous_ts").isNull())
    first_of_day = F.col("_first")
    out = joined.withColumn("previous_ts", F.when(first_of_day, F.col("_carry.t")).otherwise(F.col("previous_ts")))
    for v in values:
        out = out.withColumn(
            f"previous_{v}", F.when(first_of_day, F.col(f"_carry.{v}")).otherwise(F.col(f"previous_{v}"))
        )
    return out.drop(day, "_carry", "_first")
