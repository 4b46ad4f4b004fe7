"""Metadata retention jobs over ``dag_runs`` and ``workflows``: expiry lists, dry runs, purges and the commit."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opsflow.functions.frames import shape
from opsflow.functions.time import utc_date
from opsflow.operators import retention as R
from opsflow.operators.intervals import unfinished_slots
from opsflow.session import scratch_dir
from opsflow.sources import store
from opsflow.sources.tables import SCHEMAS, read_table

NOW = "2024-03-31 00:00:00"
ROW_COLUMNS = "table_name string, row_key string"

DAILY_CLEANUP = (
    R.Policy("workflows", "dag_id", "last_parsed_time"),
    R.Policy("dag_runs", "id", "execution_date", keep=R.KeepLast("dag_id", scope="global")),
)
PURGE = (
    R.Policy("workflows", "dag_id", "last_parsed_time", strict=True),
    R.Policy("dag_runs", "id", "start_date", strict=True),
)


def _expired(spark: SparkSession, base_dir: str, now: str, max_age_days: int | None):
    limit = R.cutoff(now, max_age_days)
    runs = read_table(spark, base_dir, "dag_runs")
    workflows = read_table(spark, base_dir, "workflows")
    expired_runs = R.expire_keep_last(runs, "execution_date", limit, R.KeepLast("dag_id", scope="global"))
    expired_workflows = workflows.where(R.is_expired(F.col("last_parsed_time"), limit))
    return runs, workflows, expired_runs, expired_workflows


def _as_rows(expired_runs: DataFrame, expired_workflows: DataFrame) -> DataFrame:
    return expired_runs.select(F.lit("dag_runs").alias("table_name"), F.col("id").cast("string").alias("row_key")).unionByName(
        expired_workflows.select(F.lit("workflows").alias("table_name"), F.col("dag_id").alias("row_key"))
    )


def metadata_retention(spark: SparkSession, base_dir: str, now: str = NOW, max_age_days: int | None = 2) -> DataFrame:
    """Rows the daily metadata cleanup removes: old runs not protected by keep-last, and old workflows."""
    _, _, runs, workflows = _expired(spark, base_dir, now, max_age_days)
    return shape(_as_rows(runs, workflows), ROW_COLUMNS)


def retention_dry_run(spark: SparkSession, base_dir: str, now: str = NOW, max_age_days: int | None = 2) -> DataFrame:
    """Per table, what the cleanup would remove and keep; nothing is deleted."""
    runs, workflows, expired_runs, expired_workflows = _expired(spark, base_dir, now, max_age_days)
    flagged_runs = runs.join(expired_runs.select("id", F.lit(True).alias("_x")), "id", "left")
    flagged_wf = workflows.join(expired_workflows.select("dag_id", F.lit(True).alias("_x")), "dag_id", "left")

    def counts(df: DataFrame, name: str, weight=None) -> DataFrame:
        w = F.lit(1) if weight is None else weight
        gone = F.coalesce(F.col("_x"), F.lit(False))
        return df.agg(
            F.sum(F.when(gone, w).otherwise(0)).cast("long").alias("expired_rows"),
            F.sum(F.when(~gone, w).otherwise(0)).cast("long").alias("kept_rows"),
        ).select(F.lit(name).alias("table_name"), F.coalesce("expired_rows", F.lit(0)).alias("expired_rows"),
                 F.coalesce("kept_rows", F.lit(0)).alias("kept_rows"))

    tag_entries = F.coalesce(F.size(F.col("tags")), F.lit(0))
    tag_entries = F.when(tag_entries < 0, 0).otherwise(tag_entries)
    out = counts(flagged_runs, "dag_runs").unionByName(counts(flagged_wf, "workflows")).unionByName(
        counts(flagged_wf, "workflow_tags", tag_entries)
    )
    return shape(out, "table_name string, expired_rows bigint, kept_rows bigint")


def keep_last_group_scope(spark: SparkSession, base_dir: str, now: str = NOW) -> DataFrame:
    """Old runs not equal to their own workflow's latest scheduled run."""
    runs = read_table(spark, base_dir, "dag_runs")
    expired = R.expire_keep_last(runs, "execution_date", R.cutoff(now, 2), R.KeepLast("dag_id", scope="group"))
    return shape(expired, "id bigint")


def metastore_purge(spark: SparkSession, base_dir: str, run_ts: str = NOW, offset_hours: int = 41) -> DataFrame:
    """Rows strictly older than the run time minus 41 hours; no keep-last rule, nothing archived."""
    limit = R.cutoff(run_ts, offset_hours=offset_hours)
    runs = read_table(spark, base_dir, "dag_runs").where(R.is_expired(F.col("start_date"), limit, strict=True))
    workflows = read_table(spark, base_dir, "workflows").where(
        R.is_expired(F.col("last_parsed_time"), limit, strict=True)
    )
    return shape(_as_rows(runs, workflows), ROW_COLUMNS)


def expired_workflow_tags(spark: SparkSession, base_dir: str, now: str = NOW) -> DataFrame:
    """Tags of workflows whose catalog entry expires."""
    workflows = read_table(spark, base_dir, "workflows")
    expired = workflows.where(R.is_expired(F.col("last_parsed_time"), R.cutoff(now, 2)))
    return shape(R.expired_tags(workflows, expired), "dag_id string, tag string")


def dag_run_failure_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs and failures per workflow and UTC day."""
    return shape(
        R.run_stats_by_day(read_table(spark, base_dir, "dag_runs")),
        "dag_id string, day date, runs bigint, failed bigint, succeeded bigint, failure_rate double",
    )


def workflow_backfill_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ranges of scheduled times to run again per workflow: those skipped by the scheduler and those that never succeeded."""
    return shape(unfinished_slots(read_table(spark, base_dir, "dag_runs")),
                 "dag_id string, first_slot timestamp, last_slot timestamp, slots bigint, missed bigint")


def dag_run_duration_quantiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median and 95th percentile run duration per workflow."""
    return shape(
        R.run_duration_quantiles(read_table(spark, base_dir, "dag_runs")),
        "dag_id string, n bigint, p50 double, p95 double",
    )


def apply_retention(spark: SparkSession, metadata_root: str, now: str = NOW, max_age_days: int | None = 2,
                    dry_run: bool = False, policies: Sequence[R.Policy] = DAILY_CLEANUP,
                    offset_hours: int | None = None) -> DataFrame:
    """Delete what the policies expire from the metadata store at ``metadata_root``; returns the deleted rows' keys.

    Each policy names a part of the store; a part that is not there is left out. When workflows expire, their tags go with
    them: the ``workflow_tags`` part holds the tags of the others. All survivors are committed together as one new
    version. In dry-run mode nothing is written.
    """
    limit = R.cutoff(now, max_age_days, offset_hours)
    report = spark.createDataFrame([], ROW_COLUMNS)
    survivors = {}
    for policy in policies:
        if not store.has_part(spark, metadata_root, policy.table):
            continue
        rows = store.read(spark, metadata_root, policy.table)
        gone = policy.expired(rows, limit)
        survivors[policy.table] = rows.join(gone.select(policy.key), policy.key, "left_anti")
        if policy.table == "workflows":
            survivors["workflow_tags"] = survivors[policy.table].select("dag_id", F.explode("tags").alias("tag"))
        report = report.unionByName(gone.select(
            F.lit(policy.table).alias("table_name"), F.col(policy.key).cast("string").alias("row_key")))
    if not dry_run and survivors:
        store.commit(spark, metadata_root, survivors)
    return report


def purge_metastore(spark: SparkSession, metadata_root: str, run_ts: str = NOW, offset_hours: int = 41,
                    dry_run: bool = False) -> DataFrame:
    """Delete runs and workflows strictly older than the run time minus 41 hours; returns the deleted rows' keys."""
    return apply_retention(spark, metadata_root, run_ts, dry_run=dry_run, policies=PURGE, offset_hours=offset_hours)


LIMITS = (
    R.Limit("dag_runs", "execution_date", keep=R.KeepLast("dag_id"), group="dag_id"),
    R.Limit("workflows", "last_parsed_time", hours=41, strict=True, tags="workflow_tags"),
    R.Limit("sessions", "snapshot_ts", strict=True, keep=R.KeepLast("server", "true"), group="server"),
    R.Limit("probes", "probe_ts", keep=R.KeepLast("db", "errno IS NULL"), group="db"),
    R.Limit("task_fail", "execution_date"),
)
POLICY_COLUMNS = "table_name string, group_key string, deleted_rows bigint, kept_rows bigint"
NO_DAY = "none"


def _by_day(df: DataFrame, age_column: str) -> DataFrame:
    age = F.col(age_column)
    day = utc_date(age) if df.schema[age_column].dataType == T.TimestampType() else F.to_date(age)
    return df.withColumn("day", F.coalesce(day.cast("string"), F.lit(NO_DAY)))


def store_by_day(spark: SparkSession, root: str, table: str, df: DataFrame, age_column: str) -> None:
    """Lay out a table of the store at ``root`` by day, so that whole days can expire without being read."""
    rows = _by_day(df, age_column)
    days = [r.day for r in rows.select("day").distinct().collect()]
    gone = {p for p in store.parts(spark, root) if p.startswith(f"{table}/")} - {f"{table}/day={d}" for d in days}
    store.commit(spark, root, {}, partitioned=[(f"{table}/", rows, "day", days)], dropped=gone)


def enforce_limits(spark: SparkSession, root: str, limits: Sequence[R.Limit] = LIMITS, now: str = NOW, dry_run: bool = False,
                   key: str = "dag_id") -> DataFrame:
    """Delete what has expired from the tables at ``root`` and return, per table and group, how many rows went and stayed.

    Each limit holds for one table, laid out by day; a table that isn't there is skipped. Days of which nothing is left are
    dropped, and only days of which a part stays are rewritten: the one on the limit, and those with protected rows. All
    tables change in one commit, details together with the rows they belong to. A dry run only reports.
    """
    reports = [spark.createDataFrame([], POLICY_COLUMNS)]
    rewritten, dropped, details = [], [], {}
    for limit in limits:
        rows = store.read_parts(spark, root, f"{limit.table}/")
        if rows is None:
            continue
        flagged = limit.flagged(_by_day(rows.drop("day"), limit.age_column), now)
        group = F.col(limit.group).cast("string") if limit.group else F.lit("-")
        reports.append(flagged.groupBy(group.alias("group_key")).agg(
            F.count_if("expired").alias("deleted_rows"), F.count_if(~F.col("expired")).alias("kept_rows")).select(
                F.lit(limit.table).alias("table_name"), "group_key", "deleted_rows", "kept_rows"))
        if dry_run:
            continue
        days = flagged.groupBy("day").agg(F.count_if("expired").alias("gone"), F.count_if(~F.col("expired")).alias("kept")).collect()
        dropped += [f"{limit.table}/day={d.day}" for d in days if not d.kept]
        mixed = [d.day for d in days if d.gone and d.kept]
        if mixed:
            left = flagged.where(F.col("day").isin(mixed) & ~F.col("expired")).drop("expired")
            rewritten.append((f"{limit.table}/", left, "day", mixed))
        if limit.tags and store.has_part(spark, root, limit.tags):
            gone = flagged.where("expired").select(key).distinct()
            details[limit.tags] = store.read(spark, root, limit.tags).join(gone, key, "left_anti")
    report = reduce(DataFrame.unionByName, reports)
    if dry_run:
        return report
    store.commit(spark, root, details | {"retention_report": report}, partitioned=rewritten, dropped=dropped)
    return store.read(spark, root, "retention_report")


def retention_policy_run(spark: SparkSession, base_dir: str, store_root: str | None = None) -> DataFrame:
    """Copy the monitored tables into a store and delete what has expired there, each table by its own limit."""
    root = store_root or scratch_dir(spark, "retention")
    for limit in LIMITS:
        if limit.table in SCHEMAS:
            store_by_day(spark, root, limit.table, read_table(spark, base_dir, limit.table), limit.age_column)
    workflows = read_table(spark, base_dir, "workflows")
    store.commit(spark, root, {"workflow_tags": workflows.select("dag_id", F.explode("tags").alias("tag"))})
    return shape(enforce_limits(spark, root), POLICY_COLUMNS)


POLICY_RUN_SQL = """
WITH latest AS (
  SELECT 'dag_runs' AS t, max(execution_date AT TIME ZONE 'UTC') AS ts FROM dag_runs WHERE external_trigger = false GROUP BY dag_id
  UNION SELECT 'sessions', max(snapshot_ts) FROM sessions GROUP BY server
  UNION SELECT 'probes', max(probe_ts) FROM probes WHERE errno IS NULL GROUP BY db
), r AS (
  SELECT 'dag_runs' AS t, dag_id AS g, execution_date AT TIME ZONE 'UTC' AS ts, TIMESTAMP '2024-03-29 00:00:00' AS until FROM dag_runs
  UNION ALL SELECT 'workflows', '-', last_parsed_time AT TIME ZONE 'UTC', TIMESTAMP '2024-03-29 06:59:59.999999' FROM workflows
  UNION ALL SELECT 'sessions', server, snapshot_ts, TIMESTAMP '2024-03-28 23:59:59.999999' FROM sessions
  UNION ALL SELECT 'probes', db, probe_ts, TIMESTAMP '2024-03-29 00:00:00' FROM probes
), f AS (
  SELECT r.t, r.g, coalesce(r.ts <= r.until, false) AND l.t IS NULL AS gone FROM r LEFT JOIN latest l ON l.t = r.t AND l.ts = r.ts
)
SELECT t AS table_name, g AS group_key, count(*) FILTER (WHERE gone) AS deleted_rows, count(*) FILTER (WHERE NOT gone) AS kept_rows
FROM f GROUP BY t, g
"""

_RUNS_EXPIRED_SQL = """
SELECT id FROM dag_runs
WHERE execution_date <= TIMESTAMPTZ '2024-03-31 00:00:00+00' - INTERVAL 2 DAY
  AND execution_date NOT IN (SELECT max(execution_date) FROM dag_runs WHERE external_trigger = false
                             GROUP BY dag_id HAVING max(execution_date) IS NOT NULL)
"""
_WF_EXPIRED_SQL = """
SELECT dag_id FROM workflows WHERE last_parsed_time <= TIMESTAMPTZ '2024-03-31 00:00:00+00' - INTERVAL 2 DAY
"""

METADATA_RETENTION_SQL = f"""
SELECT 'dag_runs' AS table_name, CAST(id AS VARCHAR) AS row_key FROM ({_RUNS_EXPIRED_SQL})
UNION ALL SELECT 'workflows', dag_id FROM ({_WF_EXPIRED_SQL})
"""

RETENTION_DRY_RUN_SQL = f"""
SELECT 'dag_runs' AS table_name, count(*) FILTER (WHERE id IN ({_RUNS_EXPIRED_SQL})) AS expired_rows,
       count(*) FILTER (WHERE id NOT IN ({_RUNS_EXPIRED_SQL})) AS kept_rows FROM dag_runs
UNION ALL
SELECT 'workflows', count(*) FILTER (WHERE dag_id IN ({_WF_EXPIRED_SQL})),
       count(*) FILTER (WHERE dag_id NOT IN ({_WF_EXPIRED_SQL})) FROM workflows
UNION ALL
SELECT 'workflow_tags', coalesce(sum(coalesce(len(tags), 0)) FILTER (WHERE dag_id IN ({_WF_EXPIRED_SQL})), 0)::BIGINT,
       coalesce(sum(coalesce(len(tags), 0)) FILTER (WHERE dag_id NOT IN ({_WF_EXPIRED_SQL})), 0)::BIGINT
FROM workflows
"""

KEEP_LAST_GROUP_SCOPE_SQL = """
WITH m AS (SELECT dag_id, max(execution_date) AS p FROM dag_runs WHERE external_trigger = false GROUP BY dag_id)
SELECT r.id FROM dag_runs r LEFT JOIN m ON m.dag_id = r.dag_id
WHERE r.execution_date <= TIMESTAMPTZ '2024-03-31 00:00:00+00' - INTERVAL 2 DAY
  AND r.execution_date IS DISTINCT FROM m.p
"""

METASTORE_PURGE_SQL = """
SELECT 'dag_runs' AS table_name, CAST(id AS VARCHAR) AS row_key FROM dag_runs
WHERE start_date < TIMESTAMPTZ '2024-03-31 00:00:00+00' - INTERVAL 41 HOUR
UNION ALL
SELECT 'workflows', dag_id FROM workflows
WHERE last_parsed_time < TIMESTAMPTZ '2024-03-31 00:00:00+00' - INTERVAL 41 HOUR
"""

EXPIRED_WORKFLOW_TAGS_SQL = f"""
SELECT DISTINCT dag_id, unnest(tags) AS tag FROM workflows WHERE dag_id IN ({_WF_EXPIRED_SQL})
"""

DAG_RUN_FAILURE_RATES_SQL = """
SELECT dag_id, CAST(execution_date AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS runs,
       count(*) FILTER (WHERE state = 'failed') AS failed, count(*) FILTER (WHERE state = 'success') AS succeeded,
       CASE WHEN count(*) FILTER (WHERE state IN ('failed', 'success')) > 0
            THEN count(*) FILTER (WHERE state = 'failed')
                 / count(*) FILTER (WHERE state IN ('failed', 'success')) END AS failure_rate
FROM dag_runs GROUP BY 1, 2
"""

BACKFILL_PLAN_SQL = """
WITH s AS (SELECT dag_id, epoch_us(execution_date) AS slot, bool_or(coalesce(state = 'success', false)) AS done
           FROM dag_runs WHERE starts_with(run_id, 'scheduled__') GROUP BY ALL),
g AS (SELECT *, lead(slot) OVER (PARTITION BY dag_id ORDER BY slot) - slot AS gap FROM s),
p AS (SELECT dag_id, gap AS period FROM g WHERE gap IS NOT NULL GROUP BY dag_id, gap
      QUALIFY row_number() OVER (PARTITION BY dag_id ORDER BY count(*) DESC, gap) = 1),
a AS (SELECT dag_id, slot, done, 0 AS missed FROM s UNION ALL
      SELECT dag_id, unnest(range(slot + period, slot + gap, period)), false, 1 FROM g JOIN p USING (dag_id) WHERE gap > period),
n AS (SELECT *, row_number() OVER (PARTITION BY dag_id ORDER BY slot) - row_number() OVER (PARTITION BY dag_id, done ORDER BY slot) AS part
      FROM a)
SELECT dag_id, make_timestamp(min(slot)) AS first_slot, make_timestamp(max(slot)) AS last_slot, count(*) AS slots,
       CAST(sum(missed) AS BIGINT) AS missed
FROM n WHERE NOT done GROUP BY dag_id, part
"""
