"""One morning report over all monitoring checks of the database hosts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opsflow.functions.frames import shape
from opsflow.plans import hosts, sessions
from opsflow.sources.tables import read_table

_COUNTS = ["probes", "failed_probes", "long_running", "disk_alerts", "degraded_checks"]
_PEAKS = ["peak_sessions", "max_use_pct"]


def _on_day(rows: DataFrame, host: str, time: str, **measures: Column) -> DataFrame:
    """Measures of each row under its host, named without the prefix of its connection, and its day."""
    name = F.regexp_replace(host, "^ssh-", "") if host == "conn_id" else F.col(host)
    return rows.select(name.alias("host"), F.to_date(time).alias("day"), *[m.alias(c) for c, m in measures.items()])


def fleet_daily_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per database host and day: failed logins, session peaks, long sessions, disk alerts and degraded cluster checks.

    Every check hands in its measures under host and day, and one aggregation adds them up. A host that any check has seen that day
    has a row; what was not measured counts 0, or is null for peaks.
    """
    one = F.lit(1)
    probes = read_table(spark, base_dir, "probes").groupBy("db", "probe_ts").agg(F.max(F.col("errno").isNotNull()).alias("failed"))
    load = read_table(spark, base_dir, "sessions").select("server", "snapshot_ts", "id").distinct().groupBy("server", "snapshot_ts").count()
    degraded = hosts.cluster_membership_alert(spark, base_dir).where("degraded")
    parts = [
        _on_day(probes, "db", "probe_ts", probes=one, failed_probes=F.col("failed").cast("int")),
        _on_day(load, "server", "snapshot_ts", peak_sessions=F.col("count")),
        _on_day(sessions.long_running_sessions(spark, base_dir), "server", "snapshot_ts", long_running=one),
        _on_day(read_table(spark, base_dir, "host_output"), "conn_id", "snapshot_ts"),
        _on_day(hosts.disk_usage_parse(spark, base_dir), "conn_id", "snapshot_ts", max_use_pct=F.col("use_pct")),
        _on_day(hosts.disk_usage_alert(spark, base_dir), "conn_id", "snapshot_ts", disk_alerts=one),
        _on_day(degraded, "conn_id", "snapshot_ts", degraded_checks=one),
    ]
    report = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).groupBy("host", "day").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in _COUNTS], *[F.max(c).alias(c) for c in _PEAKS])
    return shape(report, "host string, day date, probes bigint, failed_probes bigint, peak_sessions bigint, long_running bigint, "
                         "max_use_pct int, disk_alerts bigint, degraded_checks bigint")


_HOST_DAY = "regexp_replace(conn_id, '^ssh-', '') AS host, CAST(snapshot_ts AS DATE) AS day"
_SERVER_DAY = "server AS host, CAST(snapshot_ts AS DATE) AS day"

FLEET_REPORT_SQL = f"""
WITH p AS (SELECT db AS host, CAST(probe_ts AS DATE) AS day, count(DISTINCT probe_ts) AS probes,
                  count(DISTINCT probe_ts) FILTER (errno IS NOT NULL) AS failed_probes FROM probes GROUP BY ALL),
n AS (SELECT server, snapshot_ts, count(DISTINCT id) AS n FROM sessions GROUP BY ALL),
s AS (SELECT {_SERVER_DAY}, max(n) AS peak_sessions FROM n GROUP BY ALL),
l AS (SELECT {_SERVER_DAY}, count(*) AS long_running FROM ({sessions.LONG_RUNNING_SQL}) GROUP BY ALL),
u AS (SELECT {_HOST_DAY}, max(use_pct) AS max_use_pct FROM ({hosts.DISK_USAGE_PARSE_SQL}) GROUP BY ALL),
a AS (SELECT {_HOST_DAY}, count(*) AS disk_alerts FROM ({hosts.DISK_USAGE_ALERT_SQL}) GROUP BY ALL),
c AS (SELECT {_HOST_DAY}, count(*) AS degraded_checks FROM ({hosts.CLUSTER_MEMBERSHIP_ALERT_SQL}) WHERE degraded GROUP BY ALL),
k AS (SELECT host, day FROM p UNION SELECT host, day FROM s UNION SELECT {_HOST_DAY} FROM host_output)
SELECT host, day, coalesce(probes, 0) AS probes, coalesce(failed_probes, 0) AS failed_probes, peak_sessions,
       coalesce(long_running, 0) AS long_running, max_use_pct,
       coalesce(disk_alerts, 0) AS disk_alerts, coalesce(degraded_checks, 0) AS degraded_checks
FROM k LEFT JOIN p USING (host, day) LEFT JOIN s USING (host, day) LEFT JOIN l USING (host, day) LEFT JOIN u USING (host, day)
LEFT JOIN a USING (host, day) LEFT JOIN c USING (host, day)
"""
