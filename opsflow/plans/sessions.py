"""Session-monitoring jobs over the ``sessions`` snapshot table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsflow.functions.frames import shape
from opsflow.operators import sessions as S
from opsflow.session import scratch_dir
from opsflow.sources.files import read_delimited, write_delimited
from opsflow.sources.tables import SESSIONS, read_table


def _snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.distinct_snapshots(read_table(spark, base_dir, "sessions"))


def _active(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active sessions, each once. Copies are equal, so the filter goes before the shuffle that drops them."""
    return S.distinct_snapshots(S.active_sessions(read_table(spark, base_dir, "sessions")))


def busy_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users with fifty or more active sessions in one server snapshot."""
    return shape(
        S.busy_users(_active(spark, base_dir)),
        "server string, snapshot_ts timestamp_ntz, user_name string, sessions bigint",
    )


BUSY_COLUMNS = "server string, snapshot_ts timestamp_ntz, user_name string, sessions bigint"
LONG_RUNNING_COLUMNS = (
    "server string, snapshot_ts timestamp_ntz, id bigint, user_name string, host string, db string, "
    "command string, state string, query_id bigint, total_time bigint"
)


def long_running_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active sessions running longer than thirty minutes, with their summed time."""
    return shape(S.long_running(_active(spark, base_dir)), LONG_RUNNING_COLUMNS)


def session_digest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per snapshot, the alert text listing each long-running session."""
    return shape(
        S.session_digest(S.long_running(_active(spark, base_dir))),
        "server string, snapshot_ts timestamp_ntz, sessions bigint, digest string",
    )


def time_by_user_command(spark: SparkSession, base_dir: str) -> DataFrame:
    """Older report: time over 6000 seconds per user and command, labelled ``user - command``."""
    long = read_table(spark, base_dir, "sessions").where(F.col("time_s") > 6000)  # before the shuffle that drops copies
    return shape(
        S.time_by_user_command(S.distinct_snapshots(long)),
        "server string, snapshot_ts timestamp_ntz, user_name string, command string, total_time bigint, label string",
    )


def lock_wait_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sessions waiting on a lock per snapshot, the longest wait and the users involved."""
    return shape(
        S.lock_waits(_snapshots(spark, base_dir)),
        "server string, snapshot_ts timestamp_ntz, waiting bigint, longest_wait bigint, users bigint",
    )


def session_load_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly session load per server."""
    return shape(
        S.load_trend(_snapshots(spark, base_dir)),
        "server string, hour timestamp_ntz, snapshots bigint, avg_sessions double, max_sessions bigint, "
        "avg_active double",
    )


def session_monitor(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five-minute check: busy users and long-running sessions in one alert table."""
    return shape(
        S.monitor_alerts(S.without_empty_text(_active(spark, base_dir))),
        "server string, snapshot_ts timestamp_ntz, kind string, subject string, value bigint",
    )


def write_session_monitor(snapshots: DataFrame, alerts_path: str, digest_path: str) -> None:
    """Write the alert table and the per-snapshot digest texts; no intermediate files."""
    deduped = S.distinct_snapshots(S.active_sessions(S.without_empty_text(snapshots)))
    S.monitor_alerts(deduped).write.mode("append").parquet(alerts_path)
    S.session_digest(S.long_running(deduped)).write.mode("append").parquet(digest_path)


def session_time_quantiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median, 95th and 99th percentile of time in state over active sessions, per server."""
    q = S.time_quantiles(_active(spark, base_dir))
    out = q.select("server", "n", *[F.col("q")[i].alias(n) for i, n in enumerate(["p50", "p95", "p99"])])
    return shape(out, "server string, n bigint, p50 bigint, p95 bigint, p99 bigint")


ROUND_TRIP_COLUMNS = (
    "server string, snapshot_ts timestamp_ntz, id bigint, user_name string, host string, db string, "
    "command string, time_s bigint, state string, query_id bigint, progress double, info string"
)


def delimited_round_trip(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Write the snapshots as headed caret-separated text and read them back with the declared schema."""
    path = path or scratch_dir(spark, "delimited_round_trip")
    write_delimited(read_table(spark, base_dir, "sessions"), path, sep="^")
    return shape(read_delimited(spark, path, SESSIONS, sep="^"), ROUND_TRIP_COLUMNS)


_ACTIVE_SQL = (
    "NOT coalesce(command IN ('Sleep', 'Daemon'), false) AND NOT coalesce(state = 'User sleep', false)"
)

BUSY_USERS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM sessions)
SELECT server, snapshot_ts, user_name, count(command) AS sessions
FROM d WHERE {_ACTIVE_SQL} AND user_name IS NOT NULL
GROUP BY server, snapshot_ts, user_name HAVING count(command) >= 50
"""

LONG_RUNNING_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM sessions),
a AS (
  SELECT server, snapshot_ts, id, coalesce(user_name, '-') AS user_name, coalesce(host, '-') AS host,
         coalesce(db, '-') AS db, coalesce(command, '-') AS command, coalesce(state, '-') AS state, query_id, time_s
  FROM d
  WHERE {_ACTIVE_SQL} AND coalesce(time_s, 0) > 1800 AND NOT coalesce(command IN ('Binlog Dump', 'Killed'), false)
)
SELECT server, snapshot_ts, id, user_name, host, db, command, substr(state, 1, 12) AS state, query_id,
       sum(time_s)::BIGINT AS total_time
FROM a GROUP BY server, snapshot_ts, id, user_name, host, db, command, state, query_id
"""

TIME_BY_USER_COMMAND_SQL = """
WITH d AS (SELECT DISTINCT * FROM sessions)
SELECT server, snapshot_ts, user_name, command, sum(time_s)::BIGINT AS total_time,
       user_name || ' - ' || command AS label
FROM d
WHERE time_s > 6000 AND command NOT IN ('Sleep', 'Daemon') AND user_name IS NOT NULL AND command IS NOT NULL
GROUP BY server, snapshot_ts, user_name, command
"""

LOCK_WAIT_SQL = """
WITH d AS (SELECT DISTINCT * FROM sessions)
SELECT server, snapshot_ts, count(*) AS waiting, max(time_s) AS longest_wait, count(DISTINCT user_name) AS users
FROM d WHERE starts_with(state, 'Waiting for') AND ends_with(state, 'lock')
GROUP BY server, snapshot_ts
"""

SESSION_LOAD_TREND_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM sessions),
s AS (
  SELECT server, snapshot_ts, count(*) AS total, count(*) FILTER (WHERE {_ACTIVE_SQL}) AS active
  FROM d GROUP BY server, snapshot_ts
)
SELECT server, date_trunc('hour', snapshot_ts) AS hour, count(*) AS snapshots, avg(total) AS avg_sessions,
       max(total) AS max_sessions, avg(active) AS avg_active
FROM s GROUP BY server, date_trunc('hour', snapshot_ts)
"""

SESSION_MONITOR_SQL = f"""
WITH b AS ({BUSY_USERS_SQL}), l AS ({LONG_RUNNING_SQL})
SELECT server, snapshot_ts, 'busy_user' AS kind, user_name AS subject, sessions AS value FROM b
UNION ALL
SELECT server, snapshot_ts, 'long_running' AS kind, CAST(id AS VARCHAR) AS subject, total_time AS value FROM l
"""

DELIMITED_ROUND_TRIP_SQL = """
SELECT server, snapshot_ts, id, user_name, host, db, command, time_s, state, query_id, progress, info FROM sessions
"""

_DURATION_SQL = """
(CASE WHEN total_time // 86400 = 0 THEN '' WHEN total_time // 86400 = 1 THEN '1 day, '
      ELSE CAST(total_time // 86400 AS VARCHAR) || ' days, ' END)
|| CAST((total_time % 86400) // 3600 AS VARCHAR) || ':' || lpad(CAST((total_time % 3600) // 60 AS VARCHAR), 2, '0')
|| ':' || lpad(CAST(total_time % 60 AS VARCHAR), 2, '0')
"""

SESSION_DIGEST_SQL = f"""
WITH l AS ({LONG_RUNNING_SQL})
SELECT server, snapshot_ts, count(*) AS sessions,
       string_agg(
         CAST(id AS VARCHAR) || chr(10) || 'Server: ' || server || chr(10) || 'User: ' || user_name || chr(10)
         || 'Host: ' || host || chr(10) || 'DB: ' || db || chr(10) || 'Command: ' || command || chr(10)
         || 'State: ' || state || chr(10) || 'Query ID: ' || CAST(query_id AS VARCHAR) || chr(10)
         || 'Time: ' || {_DURATION_SQL} || chr(10) || chr(10),
         '' ORDER BY id, user_name, host, db, command, state, query_id) AS digest
FROM l GROUP BY server, snapshot_ts
"""
