"""Availability jobs over the ``probes`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from opsflow.functions.frames import shape
from opsflow.operators import probes as P
from opsflow.sources.tables import read_table

CLASSIFIED_COLUMNS = "db string, probe_ts timestamp_ntz, ip string, status string, valid_ string"
ALERT_COLUMNS = "db string, probe_ts timestamp_ntz, ip string, status string, mention boolean"


def _probes(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.distinct_probes(read_table(spark, base_dir, "probes"))


def probe_classification(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct probe with its status text."""
    return shape(P.classify(_probes(spark, base_dir)), CLASSIFIED_COLUMNS)


def append_status_history(classified: DataFrame, history_path: str) -> None:
    """Append ``(db, status, valid_)`` to the status history, by column name."""
    classified.select("db", "status", "valid_").write.mode("append").parquet(history_path)


def database_status_alert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five-minute availability alerts; the cluster target alerts only on the hour, without mentions."""
    return shape(P.outage_alerts(P.classify(_probes(spark, base_dir))), ALERT_COLUMNS)


def outage_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of consecutive failed probes with start, end, length and recovery."""
    return shape(
        P.outages(read_table(spark, base_dir, "probes")),
        "db string, start_ts timestamp_ntz, end_ts timestamp_ntz, failed_probes bigint, recovered_ts timestamp_ntz, "
        "main_errno int",
    )


def server_availability(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily share of probes that connected, per database."""
    return shape(
        P.daily_availability(_probes(spark, base_dir)),
        "db string, day date, probes bigint, connected bigint, availability double",
    )


_DISTINCT_PROBES_SQL = "SELECT DISTINCT ON (db, probe_ts) * FROM probes"

_STATUS_SQL = """
CASE WHEN errno IS NULL THEN 'Connected'
     WHEN errno = 1045 THEN 'Something is wrong with your user name or password'
     WHEN errno = 1049 THEN 'Database does not exist'
     ELSE coalesce(error, 'error ' || CAST(errno AS VARCHAR)) END
"""

PROBE_CLASSIFICATION_SQL = f"""
WITH p AS ({_DISTINCT_PROBES_SQL})
SELECT db, probe_ts, ip, {_STATUS_SQL} AS status, 'Y' AS valid_ FROM p
"""

DATABASE_STATUS_ALERT_SQL = f"""
WITH c AS ({PROBE_CLASSIFICATION_SQL})
SELECT db, probe_ts, ip, status, NOT starts_with(db, 'cluster') AS mention FROM c
WHERE status <> 'Connected' AND (NOT starts_with(db, 'cluster') OR minute(probe_ts) = 0)
"""

OUTAGE_INTERVALS_SQL = f"""
WITH p AS ({_DISTINCT_PROBES_SQL}),
o AS (SELECT db, probe_ts, errno,
             max(CASE WHEN errno IS NULL THEN probe_ts END) OVER (PARTITION BY db ORDER BY probe_ts
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_ok,
             min(CASE WHEN errno IS NULL THEN probe_ts END) OVER (PARTITION BY db ORDER BY probe_ts
                 ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_ok
      FROM p),
f AS (SELECT * FROM o WHERE errno IS NOT NULL),
e AS (SELECT db, prev_ok, errno, count(*) AS n FROM f GROUP BY ALL),
m AS (SELECT db, prev_ok, arg_max(errno, n * 100000 - errno) AS main_errno FROM e GROUP BY ALL)
SELECT f.db, min(probe_ts) AS start_ts, max(probe_ts) AS end_ts, count(*) AS failed_probes,
       min(next_ok) AS recovered_ts, any_value(m.main_errno) AS main_errno
FROM f JOIN m ON f.db = m.db AND f.prev_ok IS NOT DISTINCT FROM m.prev_ok
GROUP BY f.db, f.prev_ok
"""

SERVER_AVAILABILITY_SQL = f"""
WITH p AS ({_DISTINCT_PROBES_SQL})
SELECT db, CAST(probe_ts AS DATE) AS day, count(*) AS probes, count(*) FILTER (WHERE errno IS NULL) AS connected,
       count(*) FILTER (WHERE errno IS NULL) / count(*) AS availability
FROM p GROUP BY 1, 2
"""
