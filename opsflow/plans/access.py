"""Access-log jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opsflow.functions.frames import shape
from opsflow.operators import access as A
from opsflow.session import scratch_dir
from opsflow.sources.files import read_delimited, write_one_file
from opsflow.sources.tables import read_table


def _access(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "access_log")


SESSION_COLUMNS = "adm_mst_user_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, requests bigint"


def access_user_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-user sessions separated by more than thirty minutes of inactivity."""
    return shape(A.user_sessions(_access(spark, base_dir)), SESSION_COLUMNS)


FAILURE_COLUMNS = "adm_mst_user_id bigint, hour timestamp_ntz, failures bigint"


def login_failures_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Failed portal logins per user and hour."""
    return shape(A.login_failures_by_hour(_access(spark, base_dir)), FAILURE_COLUMNS)


def access_log_user_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily requests, distinct addresses, first and last access per user."""
    return shape(
        A.user_daily_activity(_access(spark, base_dir)),
        "adm_mst_user_id bigint, day date, requests bigint, distinct_ips bigint, first_seen timestamp_ntz, "
        "last_seen timestamp_ntz",
    )


def access_distinct_ips_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct client addresses per day."""
    return shape(A.distinct_addresses_per_day(_access(spark, base_dir)), "day date, rows bigint, distinct_ips bigint")


def access_top_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten most requested paths per day."""
    return shape(A.top_paths(_access(spark, base_dir)), "day date, rank int, path string, requests bigint")


def access_volume_anomaly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hours whose volume departs from the hour-of-day baseline by more than three deviations."""
    return shape(
        A.volume_anomalies(_access(spark, base_dir)),
        "hour timestamp_ntz, requests bigint, mean double, std double, z double",
    )


def access_heavy_hitters_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Client addresses with at least one percent of all requests."""
    return shape(A.heavy_hitters(_access(spark, base_dir)), "ip_address string, approx_rows bigint")


def access_log_transfer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each access-log row with the half-open hour that copies it to the archive."""
    return shape(A.hourly_transfer(_access(spark, base_dir)), "hour_start timestamp_ntz, id bigint")


def _whole_hour(bound) -> Column:
    """A bound as a local time. One off the hour is refused: it would replace an hour by a part of its rows."""
    time = dt.datetime.fromisoformat(str(bound))
    if time.tzinfo or time.minute or time.second or time.microsecond:
        raise ValueError(f"{bound} is not a whole hour of local time")
    return F.lit(str(time)).cast("timestamp_ntz")


def transfer_hours(access: DataFrame, archive_path: str, start=None, end=None) -> DataFrame:
    """Copy the rows of ``[start, end)`` (all hours when not given) into the archive, one partition per hour.

    Bounds must be whole hours. Dynamic partition overwrite replaces exactly the hours written, so a rerun of an hour
    replaces it. The source is only read. Returns the ids that a purge may remove, for callers that enable it: those found in
    the archive afterwards, so a row that reaches the source meanwhile is never purged unarchived.
    """
    rows = access
    if start is not None:
        rows = rows.where(F.col("date_created") >= _whole_hour(start))
    if end is not None:
        rows = rows.where(F.col("date_created") < _whole_hour(end))
    tagged = A.hourly_transfer(rows)
    (
        tagged.hint("rebalance", "hour_start").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("hour_start").parquet(archive_path)
    )
    archived = access.sparkSession.read.schema(tagged.schema).parquet(archive_path)
    if start is not None:
        archived = archived.where(F.col("hour_start") >= _whole_hour(start))
    if end is not None:
        archived = archived.where(F.col("hour_start") < _whole_hour(end))
    return archived.select("id")


ACCESS_USER_SESSIONS_SQL = """
WITH p AS (SELECT adm_mst_user_id AS u, date_created AS t FROM access_log WHERE adm_mst_user_id IS NOT NULL),
g AS (SELECT u, t, lag(t) OVER (PARTITION BY u ORDER BY t) AS pt FROM p),
s AS (SELECT u, t, sum(CASE WHEN pt IS NULL OR t - pt > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
        OVER (PARTITION BY u ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT u AS adm_mst_user_id, min(t) AS session_start, max(t) AS session_end, count(*) AS requests
FROM s GROUP BY u, sid
"""

LOGIN_FAILURES_SQL = """
SELECT adm_mst_user_id, date_trunc('hour', date_created) AS hour, count(*) AS failures
FROM access_log WHERE lower(trim(remarks)) = 'login failed'
GROUP BY adm_mst_user_id, date_trunc('hour', date_created)
"""

USER_ACTIVITY_SQL = """
SELECT adm_mst_user_id, CAST(date_created AS DATE) AS day, count(*) AS requests,
       count(DISTINCT trim(ip_address)) AS distinct_ips, min(date_created) AS first_seen,
       max(date_created) AS last_seen
FROM access_log WHERE adm_mst_user_id IS NOT NULL GROUP BY adm_mst_user_id, CAST(date_created AS DATE)
"""

TOP_URLS_SQL = """
WITH c AS (
  SELECT CAST(date_created AS DATE) AS day, split_part(url, '?', 1) AS path, count(*) AS requests
  FROM access_log GROUP BY 1, 2
), r AS (
  SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY requests DESC, path ASC) AS INTEGER) AS rank,
         path, requests FROM c
)
SELECT day, rank, path, requests FROM r WHERE rank <= 10
"""

VOLUME_ANOMALY_SQL = """
WITH c AS (SELECT date_trunc('hour', date_created) AS hour, count(*) AS n FROM access_log GROUP BY 1),
h AS (SELECT unnest(generate_series((SELECT min(hour) FROM c), (SELECT max(hour) FROM c), INTERVAL 1 HOUR)) AS hour),
f AS (SELECT h.hour, coalesce(c.n, 0) AS requests, hour(h.hour) AS hod FROM h LEFT JOIN c ON h.hour = c.hour),
s AS (SELECT hour, requests, avg(requests) OVER (PARTITION BY hod) AS mean,
             stddev_pop(requests) OVER (PARTITION BY hod) AS std FROM f),
z AS (SELECT hour, requests, mean, std, CASE WHEN std <> 0 THEN (requests - mean) / std END AS z FROM s)
SELECT hour, requests, mean, std, z FROM z WHERE abs(z) > 3
"""

HEAVY_HITTERS_SQL = """
WITH a AS (SELECT trim(ip_address) AS ip FROM access_log WHERE ip_address IS NOT NULL),
c AS (SELECT ip, count(*) AS n FROM a GROUP BY ip)
SELECT ip AS ip_address, n AS approx_rows FROM c WHERE n >= 0.01 * (SELECT count(*) FROM a)
"""

DISTINCT_IPS_SQL = """
SELECT CAST(date_created AS DATE) AS day, count(*) AS rows, count(DISTINCT trim(ip_address)) AS distinct_ips
FROM access_log GROUP BY 1
"""

ACCESS_LOG_TRANSFER_SQL = """
SELECT date_trunc('hour', date_created) AS hour_start, id FROM access_log
"""


# Export file names: the table's export prefix, then the local start and end of the hour as
# 'yyyy-MM-dd HH:mm:ss', joined by '_', with a '.csv' suffix.
EXPORT_PREFIX = "ADM_TRX_LOG"
EXPORT_COLUMNS = "file_start timestamp_ntz, file_end timestamp_ntz, id bigint, file_name string"


def export_file_name():
    return F.concat(
        F.lit(EXPORT_PREFIX), F.date_format("file_start", "yyyy-MM-dd HH:mm:ss"), F.lit("_"),
        F.date_format("file_end", "yyyy-MM-dd HH:mm:ss"), F.lit(".csv"),
    )


def hourly_export_rows(access: DataFrame) -> DataFrame:
    """Each row in the closed hourly files ``[h, h + 1 hour]`` containing it; rows on the hour are in both."""
    from opsflow.operators.intervals import export_files

    return export_files(access, "date_created", 60).withColumn("file_name", export_file_name())


def access_log_hourly_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every hourly closed-bound export file at once: one row per (file, access-log row)."""
    return shape(hourly_export_rows(_access(spark, base_dir)), EXPORT_COLUMNS)


def write_hourly_export(access: DataFrame, export_path: str, start=None, end=None) -> None:
    """Write one headed CSV folder per hourly file inside ``[start, end]``; a rewrite of an hour replaces that hour only.

    Bounds must be whole hours. ``access`` must hold all rows of the hours asked for, and of every hour without bounds:
    a row on the hour also belongs to the file next to it, which is written only if it lies inside the bounds.
    """
    rows = hourly_export_rows(access)
    if start is not None:
        rows = rows.where((F.col("date_created") >= _whole_hour(start)) & (F.col("file_start") >= _whole_hour(start)))
    if end is not None:
        rows = rows.where((F.col("date_created") <= _whole_hour(end)) & (F.col("file_end") <= _whole_hour(end)))
    rows = rows.drop("file_start", "file_end")
    (
        rows.hint("rebalance", "file_name").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("header", "true")
        .partitionBy("file_name").csv(export_path)
    )


EXPORT_RUN = ("2024-03-20 10:00:00", "2024-03-20 11:00:00")
EXPORTED = [
    "id", "adm_mst_user_id", "ip_address", "useragent", "browser_type", "browser_version", "os_type", "os_version", "app_type",
    "remarks", "date_created", "created_by", "cpr_trx_subscriber_id", "url", "sapi_name", "emp_id", "accessed_from",
]


def export_interval(access: DataFrame, folder: str, start: str, end: str, shift_hours: int = 7) -> tuple[str, str]:
    """One scheduled run of the export: write the rows of an interval as one headed CSV file.

    Returns the file's name and a folder from which Spark can read its rows.

    ``start`` and ``end`` are UTC, as a scheduler gives them; rows carry local time, ``shift_hours`` ahead. Rows on either bound
    belong to the file, which is named after the local bounds. An interval without rows gives just the header. Running an
    interval again replaces its file and no other.
    """
    low, high = (dt.datetime.fromisoformat(t) + dt.timedelta(hours=shift_hours) for t in (start, end))
    rows = access.where(F.col("date_created").between(F.lit(str(low)).cast("timestamp_ntz"), F.lit(str(high)).cast("timestamp_ntz")))
    name = f"{EXPORT_PREFIX}{low}_{high}.csv"
    return name, write_one_file(rows.select(*[F.col(c).alias(c.upper()) for c in EXPORTED]), f"{folder}/{name}")


def access_export_run(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Export one hour and return what its file holds, with the file's name."""
    access = _access(spark, base_dir).select(*EXPORTED)
    name, written = export_interval(access, folder or scratch_dir(spark, "access-export"), *EXPORT_RUN)
    rows = read_delimited(spark, written, T.StructType([T.StructField(f.name.upper(), f.dataType) for f in access.schema]))
    return rows.select(F.lit(name).alias("file_name"), *[F.col(c.upper()).alias(c) for c in EXPORTED])


EXPORT_RUN_SQL = f"""
SELECT 'ADM_TRX_LOG2024-03-20 17:00:00_2024-03-20 18:00:00.csv' AS file_name, {", ".join(EXPORTED)} FROM access_log
WHERE date_created BETWEEN TIMESTAMP '2024-03-20 17:00:00' AND TIMESTAMP '2024-03-20 18:00:00'
"""

HOURLY_EXPORT_SQL = """
WITH b AS (SELECT id, date_created, date_trunc('hour', date_created) AS h FROM access_log),
f AS (
  SELECT h AS file_start, id FROM b
  UNION ALL
  SELECT h - INTERVAL 1 HOUR, id FROM b WHERE date_created = h
)
SELECT file_start, file_start + INTERVAL 1 HOUR AS file_end, id,
       'ADM_TRX_LOG' || strftime(file_start, '%Y-%m-%d %H:%M:%S') || '_'
       || strftime(file_start + INTERVAL 1 HOUR, '%Y-%m-%d %H:%M:%S') || '.csv' AS file_name
FROM f
"""
