"""Incremental mirroring: cursor plans, changed-row predicates, batches, upserts, high-water marks, cursors.

A cursor row names a target table, its key (first name of the column list), a change column and two marks:
the last key copied and the last change time copied. Rows past either mark are the changed rows. The marks are
turned into literal predicates, so each source scan reads only changed rows (the ``OR`` reaches Parquet as a
pushed filter) and one scan serves every cursor on that source.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Target tables whose source table has a different name (compared in lower case).
SOURCE_ALIASES = {"access_log_v2": "access_log", "payments_v2": "payments"}
DEFAULT_TIME_MARK = _dt.datetime(2000, 1, 1, 0, 0, 0)
BATCH_CAP = 100_000

RULES = ("id_or_time", "id_or_default_time", "id_only", "time_only", "full")


def source_table_column(table_name: Column) -> Column:
    lowered = F.lower(table_name)
    mapped = lowered
    for alias, source in SOURCE_ALIASES.items():
        mapped = F.when(lowered == F.lit(alias), F.lit(source)).otherwise(mapped)
    return mapped


def rule_column(max_id: Column, values: Column, change_column: Column) -> Column:
    return (
        F.when(max_id.isNotNull() & values.isNotNull(), F.lit("id_or_time"))
        .when(max_id.isNotNull() & change_column.isNotNull(), F.lit("id_or_default_time"))
        .when(max_id.isNotNull(), F.lit("id_only"))
        .when(values.isNotNull(), F.lit("time_only"))
        .otherwise(F.lit("full"))
    )


def sync_plan(cursors: DataFrame) -> DataFrame:
    """Enabled cursors resolved to source table, key column, change column, changed-row rule and cap flag."""
    enabled = cursors.where(F.coalesce(F.col("is_exists_id"), F.lit(False)))
    rule = rule_column(F.col("max_id"), F.col("values"), F.col("column_identifier"))
    return enabled.select(
        "id",
        source_table_column(F.col("table_name")).alias("source_table"),
        F.trim(F.substring_index(F.col("list_of_column"), ",", 1)).alias("key_column"),
        F.col("column_identifier").alias("change_column"),
        rule.alias("rule"),
        rule.startswith("id").alias("capped"),
    )


@dataclass(frozen=True)
class Cursor:
    """One enabled cursor, collected to the driver (cursor tables hold one row per mirrored table)."""

    id: int
    database_name: str
    table_name: str
    source_table: str
    key_column: str
    change_column: str | None
    columns: tuple[str, ...]
    max_id: int | None
    values: _dt.datetime | None
    lookback_seconds: int = 0

    @property
    def rule(self) -> str:
        if self.max_id is not None and self.values is not None:
            return "id_or_time"
        if self.max_id is not None:
            return "id_or_default_time" if self.change_column else "id_only"
        if self.values is not None:
            return "time_only"
        return "full"

    def by_key(self) -> Column:
        if self.max_id is None:
            return F.lit(False)
        return F.col(self.key_column) > F.lit(self.max_id)

    def changed(self) -> Column:
        """Strict comparisons on literal marks, written so the whole predicate reaches the Parquet reader.

        A null change time makes its comparison null, which a filter treats as false: it never matches.
        """
        change = F.col(self.change_column) if self.change_column else None
        time_mark = self.values if self.values is not None else DEFAULT_TIME_MARK
        if self.values is not None and self.lookback_seconds:
            # Re-read changes written in the same instant as the mark; the upsert makes re-reading harmless.
            time_mark = time_mark - _dt.timedelta(seconds=self.lookback_seconds)
        time_test = (change > F.lit(time_mark).cast("timestamp_ntz")) if change is not None else None
        rule = self.rule
        if rule in ("id_or_time", "id_or_default_time"):
            return self.by_key() | time_test if time_test is not None else self.by_key()
        if rule == "id_only":
            return self.by_key()
        if rule == "time_only":
            return time_test if time_test is not None else F.lit(False)
        return F.lit(True)


def enabled_cursors(cursors: DataFrame, available: set[str], lookback_seconds: int = 0) -> list[Cursor]:
    """Collect the enabled cursor rows whose source table is among ``available``."""
    rows = (
        cursors.where(F.coalesce(F.col("is_exists_id"), F.lit(False)))
        .select("id", "database_name", "table_name", "column_identifier", "list_of_column", "max_id", "values",
                source_table_column(F.col("table_name")).alias("source_table"))
        .collect()
    )
    out = []
    for r in rows:
        if r["source_table"] not in available:
            continue
        columns = tuple(c.strip() for c in r["list_of_column"].split(",") if c.strip())
        out.append(Cursor(
            id=r["id"], database_name=r["database_name"], table_name=r["table_name"], source_table=r["source_table"],
            key_column=columns[0], change_column=r["column_identifier"], columns=columns, max_id=r["max_id"],
            values=r["values"], lookback_seconds=lookback_seconds,
        ))
    return sorted(out, key=lambda c: c.id)


def changed_rows(sources: dict[str, DataFrame], cursors: list[Cursor], extra: list[str] | None = None) -> DataFrame | None:
    """(cursor_id, key, change_ts, by_key) for every cursor and changed source row, one scan per source table.

    The scan keeps rows passing any of its cursors' predicates (pushed to the reader); each row is then tagged
    with the cursors it passes. ``extra`` carries more source columns along.
    """
    extra = extra or []
    parts = []
    by_source: dict[str, list[Cursor]] = {}
    for c in cursors:
        by_source.setdefault(c.source_table, []).append(c)
    for name, group in sorted(by_source.items()):
        src = sources[name]
        any_changed = group[0].changed()
        for c in group[1:]:
            any_changed = any_changed | c.changed()
        tags = F.array_compact(F.array(*[
            F.when(F.coalesce(c.changed(), F.lit(False)), F.struct(
                F.lit(c.id).cast("int").alias("cursor_id"),
                F.col(c.key_column).cast("long").alias("key"),
                (F.col(c.change_column).cast("timestamp_ntz") if c.change_column
                 else F.lit(None).cast("timestamp_ntz")).alias("change_ts"),
                c.by_key().alias("by_key"),
            )) for c in group
        ]))
        parts.append(src.where(any_changed).select(F.explode(tags).alias("_c"), *extra).select("_c.*", *extra))
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def batch_marks(changed: DataFrame) -> DataFrame:
    """Per cursor: changed rows, largest key and largest non-null change time (compared as numbers/instants)."""
    return changed.groupBy("cursor_id").agg(
        F.count(F.lit(1)).alias("batch_rows"), F.max("key").alias("max_key"), F.max("change_ts").alias("max_change")
    )


def capped_batch_bound(keys: DataFrame, cap: int = BATCH_CAP, sorted_at_most: int = 10_000) -> int | None:
    """The largest of the ``cap`` lowest values of ``key`` (null for no keys); the batch itself is then a plain filter.

    Keys are counted by ranges of equal width, the range that the cap falls into is cut finer, and so on until few enough keys
    are left to sort. Only counts move between tasks until then, a thousand a round.
    """
    low, high, n = keys.agg(F.min("key"), F.max("key"), F.count("key")).first()
    if n <= cap:
        return high
    while True:
        within = keys.where(F.col("key").between(low, high))
        if n <= sorted_at_most or low == high:
            return within.select("key").orderBy("key").limit(cap).agg(F.max("key")).first()[0]
        shift = next(s for s in range(64) if (high >> s) - (low >> s) < 1000)
        counts = within.groupBy(F.shiftright("key", shift).alias("range")).count().orderBy("range").collect()
        for part, n in counts:
            if n >= cap:
                break
            cap -= n
        low, high = max(low, part << shift), min(high, (part + 1 << shift) - 1)


def upsert(target: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Batch rows replace target rows with the same key; other target rows stay; deletes never propagate."""
    return target.join(batch.select(key), key, "left_anti").unionByName(batch)


def upsert_with_origin(target: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    kept = target.join(batch.select(key), key, "left_anti").withColumn("origin", F.lit("target"))
    return kept.unionByName(batch.withColumn("origin", F.lit("batch")))


def advance_cursors(cursors: DataFrame, marks: DataFrame, now: str, mode: str = "monotonic") -> DataFrame:
    """New cursor table: synced rows take the batch marks, get ``last_sync_at = now`` and ``batch_rows``.

    ``marks`` has one row per synced cursor (``cursor_id, batch_rows, max_key, max_change``), including empty
    batches. ``mode="monotonic"`` never moves a mark back (greatest of old and new, nulls ignored);
    ``mode="compat"`` takes the batch maxima, keeping the old mark only when the maximum is null.
    """
    joined = cursors.join(marks.withColumnRenamed("cursor_id", "id"), "id", "left")
    synced = F.col("batch_rows").isNotNull()
    has_change_col = F.col("column_identifier").isNotNull()
    if mode == "monotonic":
        new_id = F.greatest(F.col("max_id"), F.col("max_key"))
        new_values = F.when(has_change_col, F.greatest(F.col("values"), F.col("max_change"))).otherwise(F.col("values"))
    elif mode == "compat":
        new_id = F.coalesce(F.col("max_key"), F.col("max_id"))
        new_values = F.when(has_change_col, F.coalesce(F.col("max_change"), F.col("values"))).otherwise(F.col("values"))
    else:
        raise ValueError(f"unknown mode {mode!r}")
    from opsflow.functions.time import ntz

    return joined.select(
        "id", "database_name", "table_name", "is_exists_id",
        F.when(synced, new_id).otherwise(F.col("max_id")).alias("max_id"),
        "column_identifier",
        F.when(synced, new_values).otherwise(F.col("values")).alias("values"),
        "list_of_column",
        F.when(synced, ntz(now)).otherwise(F.col("last_sync_at")).alias("last_sync_at"),
        "batch_rows",
    )


def row_digest(columns: list[str]) -> Column:
    """The first 16 bytes of the SHA-256 of the columns, each with its length, so that neither nulls nor shifted text can look
    alike. As bytes they take a quarter of the digest's hex text wherever rows are compared."""
    texts = [F.col(f"`{c}`").cast("string") for c in columns]
    digest = F.sha2(F.concat(*[F.coalesce(F.concat(F.length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)
    return F.unhex(F.substring(digest, 1, 32))


def reconcile(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Keys missing from the target, present with any column different (null-safe), or extra in the target.

    Rows are compared by digest, so only keys and digests are shuffled.
    """
    cols = [c for c in source.columns if c != key]
    s = source.select(key, row_digest(cols).alias("_s"))
    t = target.select(key, row_digest(cols).alias("_t"))
    status = (
        F.when(F.col("_t").isNull(), F.lit("missing"))
        .when(F.col("_s").isNull(), F.lit("extra"))
        .when(F.col("_s") != F.col("_t"), F.lit("different"))
    )
    return s.join(t, key, "full").select(key, status.alias("status")).where(F.col("status").isNotNull())
