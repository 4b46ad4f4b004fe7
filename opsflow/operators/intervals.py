"""Interval extracts and table builds: lagged replay, closed-bound export, trailing refresh, widening."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsflow.functions.time import floor_minutes, ntz


def replay_interval(src: DataFrame, ts_col: str, start: str, end: str, lag_days: int = 7) -> DataFrame:
    """Rows changed in ``[start - lag, end - lag)``, unaltered; bounds compared with no time-zone shift."""
    lo = ntz(start) - F.make_dt_interval(F.lit(lag_days))
    hi = ntz(end) - F.make_dt_interval(F.lit(lag_days))
    return src.where((F.col(ts_col) >= lo) & (F.col(ts_col) < hi))


def replay_run_start(ts_col: str, width_minutes: int = 10, lag_days: int = 7) -> Column:
    """The start of the run that copies a row: its change time rounded down to the grid, plus the lag."""
    return floor_minutes(F.col(ts_col), width_minutes) + F.make_dt_interval(F.lit(lag_days))


def replay_all(src: DataFrame, ts_col: str, width_minutes: int = 10, lag_days: int = 7) -> DataFrame:
    """Every run of the replay at once: each row with a change time, tagged with the run that copies it."""
    return src.where(F.col(ts_col).isNotNull()).withColumn("run_start", replay_run_start(ts_col, width_minutes, lag_days))


def export_files(src: DataFrame, ts_col: str, width_minutes: int = 60, grid_offset_minutes: int = 0) -> DataFrame:
    """Closed-bound interval export: each row lands in the file ``[s, s + width]`` containing it; a row exactly
    on a boundary lands in both neighbouring files. Adds ``file_start`` and ``file_end``.

    ``grid_offset_minutes`` shifts the grid, for schedules kept in another zone whose offset is not a whole
    number of intervals (a UTC hourly schedule seen from a +05:30 zone starts files at half past).
    """
    offset = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(grid_offset_minutes))
    start = floor_minutes(F.col(ts_col) - offset, width_minutes) + offset
    width = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(width_minutes))
    on_boundary = F.col(ts_col) == start
    starts = F.when(on_boundary, F.array(start - width, start)).otherwise(F.array(start))
    return src.where(F.col(ts_col).isNotNull()).withColumn("file_start", F.explode(starts)).withColumn(
        "file_end", F.col("file_start") + width
    )


def widen_key(df: DataFrame, key: str = "id") -> DataFrame:
    """The key cast to a 64-bit integer; a null key fails the job at run time, so nothing is written."""
    checked = F.when(F.col(key).isNull(), F.raise_error(F.lit(f"null {key} found; table left unchanged"))).otherwise(
        F.col(key).cast("long")
    )
    return df.withColumn(key, F.coalesce(checked, F.lit(0)))  # never null, and declared so


def id_ranges(df: DataFrame, key: str = "id", step: int = 1000) -> DataFrame:
    """Tag rows with their half-open key range ``[range_start, range_start + step)``."""
    return df.withColumn("range_start", (F.floor(F.col(key) / F.lit(step)) * F.lit(step)).cast("long"))


def as_documents(df: DataFrame, key: str = "id") -> DataFrame:
    """One JSON document per row holding every column except the key; nulls omitted, times to the microsecond."""
    others = [c for c in df.columns if c != key]
    doc = F.to_json(F.struct(*others), {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"})
    return df.select(F.col(key).alias("doc_id"), doc.alias("doc"))


def unfinished_slots(runs: DataFrame) -> DataFrame:
    """Stretches of each workflow's schedule that never succeeded, as ranges to run again.

    The schedule's period is the most frequent gap between scheduled runs (the shortest of equally frequent ones); longer gaps hold
    missed slots. They are counted, not listed, and belong to the stretch that the slot before them is in: a stretch is told by
    the number of finished slots before it. Days are ordered on their own first, so that no task orders all runs of one workflow.
    """
    day, by_time = ["dag_id", "_day"], Window.partitionBy("dag_id", "_day").orderBy("at")
    slots = runs.where(F.col("run_id").startswith("scheduled__")).groupBy("dag_id", F.unix_micros("execution_date").alias("at")).agg(
        F.coalesce(F.max(F.col("state") == "success"), F.lit(False)).cast("int").alias("_done"))
    slots = slots.withColumn("_day", F.expr("at div 86400000000"))
    by_day = Window.partitionBy("dag_id").orderBy("_day")
    days = slots.groupBy(*day).agg(F.min("at").alias("_first"), F.sum("_done").alias("_finished")).select(
        *day, F.lead("_first").over(by_day).alias("_next_day"),
        (F.sum("_finished").over(by_day) - F.col("_finished")).alias("_earlier"))
    slots = slots.join(days, day).select(
        "dag_id", "at", "_done", (F.coalesce(F.lead("at").over(by_time), "_next_day") - F.col("at")).alias("_gap"),
        (F.col("_earlier") + F.sum("_done").over(by_time)).alias("_stretch"))
    period = slots.where("_gap IS NOT NULL").groupBy("dag_id", "_gap").count().groupBy("dag_id").agg(
        F.max_by("_gap", F.struct("count", -F.col("_gap"))).alias("_period"))
    # whole periods that end before the next run does start
    slots = slots.join(period, "dag_id", "left").withColumn("_missed", F.coalesce(F.expr("(_gap - 1) div _period"), F.lit(0)))
    open_slots = slots.where("_done = 0 OR _missed > 0")
    start = F.col("at") + F.when(F.col("_done") == 1, F.col("_period")).otherwise(0)
    stop = F.col("at") + F.col("_missed") * F.coalesce("_period", F.lit(0))
    return open_slots.groupBy("dag_id", "_stretch").agg(
        F.timestamp_micros(F.min(start)).alias("first_slot"), F.timestamp_micros(F.max(stop)).alias("last_slot"),
        F.sum(1 - F.col("_done") + F.col("_missed")).alias("slots"), F.sum("_missed").alias("missed"))
