"""Mirror jobs: the plan, changed rows, marks, lag, and the committed mirror cycle in two cursor modes.

A cycle mirrors the tables of all cursors side by side. Each stages its batch once (marks are taken from the staged rows, so
they always describe what was written), upserts it into the cursor's own target and publishes target and cursor in one commit.
One table's failure leaves the others in sync. A rerun after a failure before the commit sees the old cursor and produces the
same batch; the upsert is idempotent, so target and cursor come out the same.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsflow.functions.frames import shape
from opsflow.functions.time import epoch_micros, ntz
from opsflow.operators import mirror as M
from opsflow.session import scratch_dir
from opsflow.sources import ranges, store
from opsflow.sources.files import read_delimited, write_delimited
from opsflow.sources.tables import SYNC_CURSORS, read_table

NOW = "2024-03-31 00:00:00"
SOURCE_TABLES = ("ledger", "access_log", "payments")
CURSOR_COLUMNS = (
    "id int, database_name string, table_name string, is_exists_id boolean, max_id bigint, "
    "column_identifier string, values timestamp_ntz, list_of_column string, last_sync_at timestamp_ntz"
)
REPORT_COLUMNS = (
    "id int, database_name string, table_name string, is_exists_id boolean, max_id bigint, values timestamp_ntz, "
    "last_sync_at timestamp_ntz, batch_rows bigint"
)
STATUS_COLUMNS = (
    "id int, max_id bigint, values timestamp_ntz, last_sync_at timestamp_ntz, batch_rows bigint, target_rows bigint, "
    "behind_rows bigint"
)
CURSOR_BACKUP = "cursors_backup"


def _sources(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, base_dir, name) for name in SOURCE_TABLES}


def mirror_sync_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each enabled cursor resolved into source, key, change column and changed-row rule."""
    return shape(
        M.sync_plan(read_table(spark, base_dir, "sync_cursors")),
        "id int, source_table string, key_column string, change_column string, rule string, capped boolean",
    )


def _changed(spark: SparkSession, base_dir: str) -> tuple[list[M.Cursor], DataFrame | None]:
    sources = _sources(spark, base_dir)
    cursors = M.enabled_cursors(read_table(spark, base_dir, "sync_cursors"), set(sources))
    return cursors, M.changed_rows(sources, cursors)


def _cursor_ids(spark: SparkSession, cursors: list[M.Cursor]) -> DataFrame:
    return spark.createDataFrame([(c.id,) for c in cursors], "cursor_id int")


def mirror_changed_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every (cursor, changed source row), uncapped."""
    cursors, changed = _changed(spark, base_dir)
    if changed is None:
        return spark.createDataFrame([], "cursor_id int, key bigint, change_ts timestamp_ntz, by_key boolean")
    return shape(changed, "cursor_id int, key bigint, change_ts timestamp_ntz, by_key boolean")


def mirror_high_water_marks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per enabled cursor with a source: changed rows, largest key and largest change time."""
    cursors, changed = _changed(spark, base_dir)
    ids = _cursor_ids(spark, cursors)
    marks = ids.join(M.batch_marks(changed), "cursor_id", "left") if changed is not None else ids
    marks = marks.select("cursor_id", F.coalesce("batch_rows", F.lit(0)).alias("batch_rows"), "max_key", "max_change")
    return shape(marks, "cursor_id int, batch_rows bigint, max_key bigint, max_change timestamp_ntz")


def mirror_lag_report(spark: SparkSession, base_dir: str, now: str = NOW) -> DataFrame:
    """How far each enabled mirror lags: rows waiting, rows past the id mark, oldest waiting change."""
    cursors, _ = _changed(spark, base_dir)
    ids = _cursor_ids(spark, cursors)
    changed = mirror_changed_rows(spark, base_dir)
    lag = changed.groupBy("cursor_id").agg(
        F.count(F.lit(1)).alias("pending_rows"), F.count_if("by_key").alias("pending_by_key"),
        F.min("change_ts").alias("oldest_change"),
    )
    table = read_table(spark, base_dir, "sync_cursors").select(F.col("id").alias("cursor_id"), "last_sync_at")
    out = ids.join(lag, "cursor_id", "left").join(table, "cursor_id", "left").select(
        "cursor_id",
        F.coalesce("pending_rows", F.lit(0)).alias("pending_rows"),
        F.coalesce("pending_by_key", F.lit(0)).alias("pending_by_key"),
        "oldest_change",
        F.floor((epoch_micros(ntz(now)) - epoch_micros(F.col("oldest_change"))) / F.lit(1_000_000)).alias(
            "lag_seconds"),
        "last_sync_at",
    )
    return shape(out, "cursor_id int, pending_rows bigint, pending_by_key bigint, oldest_change timestamp_ntz, "
                      "lag_seconds bigint, last_sync_at timestamp_ntz")


def _cursor_root(store_root: str, cursor_id: int) -> str:
    """The store of one cursor: its mark and its target, which are published together."""
    return f"{store_root}/cursor-{cursor_id}"


def load_cursors(spark: SparkSession, store_root: str, initial: DataFrame | None) -> DataFrame:
    """The current cursor table: the one of the last cycle; else ``initial``; else the CSV backup.

    A mark holds only together with the target it was committed with, so marks come from the cursors' own stores. Without
    target, marks from the backup would skip every row that the lost target held: they are cleared, and the next cycle loads
    the source in full.
    """
    if store.has_part(spark, store_root, "cursors"):
        table = store.read(spark, store_root, "cursors")
    elif initial is not None:
        table = initial
    else:
        saved = read_delimited(spark, f"{store_root}/{CURSOR_BACKUP}", SYNC_CURSORS)
        table = saved.withColumns({c: F.lit(None).cast(saved.schema[c].dataType) for c in ("max_id", "values")})
    return _with_committed(spark, store_root, shape(table, CURSOR_COLUMNS))


def _with_committed(spark: SparkSession, store_root: str, table: DataFrame) -> DataFrame:
    """The cursor table with the rows that cursors have committed since."""
    roots = [_cursor_root(store_root, r.id) for r in table.select("id").collect()]
    done = [shape(store.read(spark, root, "cursor"), CURSOR_COLUMNS) for root in roots if store.has_part(spark, root, "cursor")]
    if not done:
        return table
    committed = done[0]
    for row in done[1:]:
        committed = committed.unionByName(row)
    return table.join(F.broadcast(committed.select("id")), "id", "left_anti").unionByName(committed)


def _sync(spark: SparkSession, source: DataFrame, root: str, cursor_row: DataFrame, c: M.Cursor, now: str, mode: str,
          cap: int | None, range_rows: int) -> None:
    """Mirror one cursor's table and commit its target and its mark."""
    with store.staging(spark, root) as staging:
        rows = source.where(c.changed())
        if cap is not None and c.max_id is not None:
            bound = M.capped_batch_bound(rows.select(F.col(c.key_column).cast("long").alias("key")), cap)
            rows = rows.where(F.col(c.key_column) <= F.lit(bound).cast("long"))
        rows = rows.select(*c.columns)
        rows.write.parquet(staging)
        staged = spark.read.schema(rows.schema).parquet(staging)
        change = F.col(c.change_column).cast("timestamp_ntz") if c.change_column else F.lit(None).cast("timestamp_ntz")
        marks = staged.agg(
            F.lit(c.id).cast("int").alias("cursor_id"), F.count(F.lit(1)).alias("batch_rows"),
            F.max(F.col(c.key_column).cast("long")).alias("max_key"), F.max(change).alias("max_change"))
        advanced = M.advance_cursors(cursor_row, marks, now, mode)
        ranges.merge(spark, root, staged, c.key_column, lambda old, new: M.upsert(old, new, c.key_column),
                     {"cursor": shape(advanced, f"{CURSOR_COLUMNS}, batch_rows bigint")}, range_rows=range_rows)


def run_mirror_cycle(
    spark: SparkSession,
    sources: dict[str, DataFrame],
    store_root: str,
    initial_cursors: DataFrame | None = None,
    now: str = NOW,
    mode: str = "monotonic",
    cap: int | None = None,
    range_rows: int = ranges.RANGE_ROWS,
    lookback_seconds: int = 0,
    side_by_side: int = 4,
) -> DataFrame:
    """One mirror cycle for every enabled cursor; returns the committed cursor report.

    Every cursor has its own target, kept by key range, about ``range_rows`` rows each; a batch of new ids rewrites only the last
    range. ``side_by_side`` tables are mirrored at a time. If some fail, the others are committed first, then an
    ``ExceptionGroup`` names the failed ones; their marks and targets stay as they were.

    ``lookback_seconds`` re-reads changes just before the time mark, for sources whose writers can commit late within the same
    second. ``mode="monotonic"`` reads every changed row and never moves a mark back. ``mode="compat"`` reads the
    ``cap`` (default 100,000) lowest changed keys when an id mark is set and lets the marks take the batch
    maxima, as the original job did.
    """
    if mode == "monotonic" and cap is not None:
        raise ValueError("a capped batch with monotonic cursors would skip the rows left past the cap")
    table = load_cursors(spark, store_root, initial_cursors)
    rows = table.collect()
    table = spark.createDataFrame(rows, table.schema)
    cursors = M.enabled_cursors(table, set(sources), lookback_seconds)
    if mode == "compat" and cap is None:
        cap = M.BATCH_CAP

    def sync(c: M.Cursor) -> None:
        row = spark.createDataFrame([r for r in rows if r.id == c.id], table.schema)
        _sync(spark, sources[c.source_table], _cursor_root(store_root, c.id), row, c, now, mode, cap, range_rows)

    failed = {}
    with ThreadPoolExecutor(side_by_side) as pool:
        runs = {c: pool.submit(inheritable_thread_target(spark)(sync), c) for c in cursors}
        for c, run in runs.items():
            if error := run.exception():
                error.add_note(f"while mirroring {c.database_name}.{c.table_name} (cursor {c.id})")
                failed[c] = error
    synced = [c.id for c in cursors if c not in failed]
    if synced or not cursors:
        counts = spark.createDataFrame([], "id int, batch_rows bigint")
        for i in synced:
            counts = counts.unionByName(store.read(spark, _cursor_root(store_root, i), "cursor").select("id", "batch_rows"))
        current = _with_committed(spark, store_root, table)
        store.commit(spark, store_root, {
            "cursors": current, "report": shape(current.join(counts, "id", "left"), REPORT_COLUMNS)})
        write_delimited(store.read(spark, store_root, "cursors"), f"{store_root}/{CURSOR_BACKUP}")
    if failed:
        raise ExceptionGroup(f"{len(failed)} of {len(cursors)} tables were not mirrored", list(failed.values()))
    return store.read(spark, store_root, "report")


def mirror_status(spark: SparkSession, sources: dict[str, DataFrame], store_root: str) -> DataFrame:
    """Every cursor after the last cycle: marks, batch size, rows of its target, and source rows that the target lacks or holds
    differently. The last three are null for cursors that were not synced."""
    report = store.read(spark, store_root, "report")
    counts = None
    for c in M.enabled_cursors(store.read(spark, store_root, "cursors"), set(sources)):
        target = mirror_target(spark, store_root, c.id)
        source = sources[c.source_table].select(*c.columns)
        target = source.limit(0) if target is None else target
        behind = M.reconcile(source, target, c.key_column).agg(F.count_if(F.col("status") != "extra").alias("behind_rows"))
        row = target.agg(F.lit(c.id).alias("id"), F.count("*").alias("target_rows")).join(behind)
        counts = row if counts is None else counts.unionByName(row)
    if counts is None:
        counts = spark.createDataFrame([], "id int, target_rows bigint, behind_rows bigint")
    return shape(report.join(counts, "id", "left"), STATUS_COLUMNS)


def mirror_sync(spark: SparkSession, base_dir: str, store_root: str | None = None, now: str = NOW) -> DataFrame:
    """One monotonic mirror cycle into empty targets; returns the advanced cursor table."""
    root = store_root or scratch_dir(spark, "mirror_sync")
    report = run_mirror_cycle(spark, _sources(spark, base_dir), root,
                              read_table(spark, base_dir, "sync_cursors"), now, "monotonic")
    return shape(report, REPORT_COLUMNS)


def mirror_sync_compat(spark: SparkSession, base_dir: str, store_root: str | None = None, now: str = NOW) -> DataFrame:
    """One capped mirror cycle with fall-back cursors, as the original job ran it."""
    root = store_root or scratch_dir(spark, "mirror_sync_compat")
    report = run_mirror_cycle(spark, _sources(spark, base_dir), root,
                              read_table(spark, base_dir, "sync_cursors"), now, "compat")
    return shape(report, REPORT_COLUMNS)


def mirror_target(spark: SparkSession, store_root: str, cursor_id: int) -> DataFrame | None:
    """The committed target of one cursor (None before its first commit)."""
    return ranges.read(spark, _cursor_root(store_root, cursor_id))


def upsert_with_origin(target: DataFrame, batch: DataFrame, key: str = "id") -> DataFrame:
    return shape(M.upsert_with_origin(target, batch, key),
                 "id bigint, amount decimal(18,2), date_modified timestamp_ntz, origin string")


def reconcile(source: DataFrame, target: DataFrame, key: str = "id") -> DataFrame:
    return shape(M.reconcile(source, target, key), "id bigint, status string")


_ENABLED_SQL = """
SELECT *, CASE lower(table_name) WHEN 'access_log_v2' THEN 'access_log' WHEN 'payments_v2' THEN 'payments'
                                 ELSE lower(table_name) END AS src,
       trim(split_part(list_of_column, ',', 1)) AS key_column
FROM sync_cursors WHERE is_exists_id
"""

MIRROR_SYNC_PLAN_SQL = f"""
SELECT id, src AS source_table, key_column, column_identifier AS change_column,
       CASE WHEN max_id IS NOT NULL AND "values" IS NOT NULL THEN 'id_or_time'
            WHEN max_id IS NOT NULL AND column_identifier IS NOT NULL THEN 'id_or_default_time'
            WHEN max_id IS NOT NULL THEN 'id_only'
            WHEN "values" IS NOT NULL THEN 'time_only' ELSE 'full' END AS rule,
       max_id IS NOT NULL AS capped
FROM ({_ENABLED_SQL})
"""

_CHANGE_SQL = {
    "ledger": "CASE c.column_identifier WHEN 'date_modified' THEN s.date_modified WHEN 'date_created' "
              "THEN s.date_created WHEN 'trn_date' THEN s.trn_date END",
    "access_log": "CASE c.column_identifier WHEN 'date_created' THEN s.date_created END",
    "payments": "CASE c.column_identifier WHEN 'date_created' THEN s.date_created WHEN 'payment_date' "
                "THEN s.payment_date END",
}


def _changed_sql(source: str) -> str:
    chg = _CHANGE_SQL[source]
    return f"""
SELECT c.id AS cursor_id, s.id AS key, {chg} AS change_ts, coalesce(s.id > c.max_id, false) AS by_key
FROM ({_ENABLED_SQL}) c JOIN {source} s ON c.src = '{source}'
WHERE CASE WHEN c.max_id IS NOT NULL AND c."values" IS NOT NULL
             THEN s.id > c.max_id OR coalesce({chg} > c."values", false)
           WHEN c.max_id IS NOT NULL AND c.column_identifier IS NOT NULL
             THEN s.id > c.max_id OR coalesce({chg} > TIMESTAMP '2000-01-01 00:00:00', false)
           WHEN c.max_id IS NOT NULL THEN s.id > c.max_id
           WHEN c."values" IS NOT NULL THEN coalesce({chg} > c."values", false)
           ELSE true END
"""


MIRROR_CHANGED_ROWS_SQL = " UNION ALL ".join(_changed_sql(s) for s in SOURCE_TABLES)

_SYNCED_SQL = f"""
SELECT id AS cursor_id FROM ({_ENABLED_SQL}) WHERE src IN ('ledger', 'access_log', 'payments')
"""

MIRROR_HIGH_WATER_MARKS_SQL = f"""
WITH ch AS ({MIRROR_CHANGED_ROWS_SQL})
SELECT e.cursor_id, count(ch.key) AS batch_rows, max(ch.key) AS max_key, max(ch.change_ts) AS max_change
FROM ({_SYNCED_SQL}) e LEFT JOIN ch ON ch.cursor_id = e.cursor_id GROUP BY e.cursor_id
"""

MIRROR_LAG_REPORT_SQL = f"""
WITH ch AS ({MIRROR_CHANGED_ROWS_SQL})
SELECT e.cursor_id, count(ch.key) AS pending_rows, count(*) FILTER (WHERE ch.by_key) AS pending_by_key,
       min(ch.change_ts) AS oldest_change,
       CAST(floor((epoch_us(TIMESTAMP '2024-03-31 00:00:00') - epoch_us(min(ch.change_ts))) / 1e6) AS BIGINT)
         AS lag_seconds,
       any_value(k.last_sync_at) AS last_sync_at
FROM ({_SYNCED_SQL}) e LEFT JOIN ch ON ch.cursor_id = e.cursor_id JOIN sync_cursors k ON k.id = e.cursor_id
GROUP BY e.cursor_id
"""

MIRROR_SYNC_SQL = f"""
WITH m AS ({MIRROR_HIGH_WATER_MARKS_SQL})
SELECT k.id, k.database_name, k.table_name, k.is_exists_id,
       CASE WHEN m.cursor_id IS NULL THEN k.max_id ELSE greatest(k.max_id, m.max_key) END AS max_id,
       CASE WHEN m.cursor_id IS NULL OR k.column_identifier IS NULL THEN k."values"
            ELSE greatest(k."values", m.max_change) END AS "values",
       CASE WHEN m.cursor_id IS NULL THEN k.last_sync_at ELSE TIMESTAMP '2024-03-31 00:00:00' END AS last_sync_at,
       m.batch_rows
FROM sync_cursors k LEFT JOIN m ON m.cursor_id = k.id
"""

MIRROR_SYNC_COMPAT_SQL = f"""
WITH ch AS ({MIRROR_CHANGED_ROWS_SQL}),
r AS (SELECT ch.*, row_number() OVER (PARTITION BY ch.cursor_id ORDER BY ch.key) AS rn FROM ch),
b AS (SELECT r.* FROM r JOIN sync_cursors k ON k.id = r.cursor_id WHERE k.max_id IS NULL OR r.rn <= 100000),
m AS (SELECT e.cursor_id, count(b.key) AS batch_rows, max(b.key) AS max_key, max(b.change_ts) AS max_change
      FROM ({_SYNCED_SQL}) e LEFT JOIN b ON b.cursor_id = e.cursor_id GROUP BY e.cursor_id)
SELECT k.id, k.database_name, k.table_name, k.is_exists_id,
       CASE WHEN m.cursor_id IS NULL THEN k.max_id ELSE coalesce(m.max_key, k.max_id) END AS max_id,
       CASE WHEN m.cursor_id IS NULL OR k.column_identifier IS NULL THEN k."values"
            ELSE coalesce(m.max_change, k."values") END AS "values",
       CASE WHEN m.cursor_id IS NULL THEN k.last_sync_at ELSE TIMESTAMP '2024-03-31 00:00:00' END AS last_sync_at,
       m.batch_rows
FROM sync_cursors k LEFT JOIN m ON m.cursor_id = k.id
"""
