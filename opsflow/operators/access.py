"""Access-log analytics: sessions, failed logins, daily activity, top paths, volume anomalies, heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opsflow.functions.time import MICROS_PER_SECOND, epoch_micros, floor_hour, ntz_from_epoch_micros
from opsflow.operators.ordering import gap_sessions

USER = "adm_mst_user_id"


def client_address():
    """Client address with surrounding blanks removed (``' 10.1.2.3'`` and ``'10.1.2.3'`` are one address)."""
    return F.trim(F.col("ip_address"))


def user_sessions(access: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Per-user sessions separated by more than ``gap_seconds`` of inactivity; a gap of exactly that stays in."""
    rows = access.where(F.col(USER).isNotNull()).select(USER, "date_created")
    return gap_sessions(rows, [USER], "date_created", gap_seconds)


def is_failed_login():
    return F.lower(F.trim(F.col("remarks"))) == F.lit("login failed")


def login_failures_by_hour(access: DataFrame) -> DataFrame:
    """Failed portal logins per user and hour; rows without a user form their own group."""
    return (
        access.where(is_failed_login())
        .groupBy(USER, floor_hour("date_created").alias("hour"))
        .agg(F.count(F.lit(1)).alias("failures"))
    )


def user_daily_activity(access: DataFrame) -> DataFrame:
    return (
        access.where(F.col(USER).isNotNull())
        .groupBy(USER, F.to_date("date_created").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.countDistinct(client_address()).alias("distinct_ips"),
            F.min("date_created").alias("first_seen"),
            F.max("date_created").alias("last_seen"),
        )
    )


def distinct_addresses_per_day(access: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact rows and an HLL++ estimate of distinct addresses per day (fixed-size sketches, merged map-side)."""
    return access.groupBy(F.to_date("date_created").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct(client_address(), rsd).alias("distinct_ips")
    )


def top_paths(access: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most requested paths (url before the first ``?``) per day, ties by path.

    The per-(day, path) counts are complete after one aggregation, so Spark applies the rank limit on each
    partition before the day shuffle (``WindowGroupLimit``) and only ``k`` rows per day and partition move.
    """
    counts = access.groupBy(
        F.to_date("date_created").alias("day"), F.substring_index("url", "?", 1).alias("path")
    ).agg(F.count(F.lit(1)).alias("requests"))
    w = Window.partitionBy("day").orderBy(F.col("requests").desc(), F.col("path").asc())
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= F.lit(k))


def volume_anomalies(access: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Hours whose request count departs from its hour-of-day baseline by more than ``threshold`` deviations.

    Hourly counts cover every hour from the first to the last hour with rows (empty hours count 0); the
    baseline per hour of day is the mean and population standard deviation of those counts. The hourly table
    has one row per hour of the span, whatever the row count.
    """
    hour_us = 3600 * MICROS_PER_SECOND
    hour_no = F.floor(epoch_micros(F.col("date_created")) / F.lit(hour_us))
    counts = access.groupBy(hour_no.alias("hour_no")).agg(F.count(F.lit(1)).alias("requests"))
    span = counts.agg(F.min("hour_no").alias("lo"), F.max("hour_no").alias("hi"))
    hours = span.select(F.explode(F.sequence("lo", "hi")).alias("hour_no"))
    full = hours.join(counts, "hour_no", "left").select(
        "hour_no", F.coalesce("requests", F.lit(0)).cast("long").alias("requests"),
        F.pmod(F.col("hour_no"), F.lit(24)).alias("hod"),
    )
    w = Window.partitionBy("hod")
    scored = (
        full.withColumn("mean", F.avg("requests").over(w))
        .withColumn("std", F.stddev_pop("requests").over(w))
        .withColumn("z", F.when(F.col("std") != 0, (F.col("requests") - F.col("mean")) / F.col("std")))
    )
    return scored.where(F.abs("z") > F.lit(threshold)).select(
        ntz_from_epoch_micros(F.col("hour_no") * F.lit(hour_us)).alias("hour"), "requests", "mean", "std", "z"
    )


def heavy_hitters(access: DataFrame, share: float = 0.01) -> DataFrame:
    """Addresses holding at least ``share`` of all requests that carry an address.

    Counts come from a map-side-combined aggregation, so a hot address costs one partial count per partition;
    the total is a scalar subquery. The counts are exact, which is within any approximation bound.
    """
    rows = access.select(client_address().alias("ip_address")).where(F.col("ip_address").isNotNull())
    counts = rows.groupBy("ip_address").agg(F.count(F.lit(1)).alias("approx_rows"))
    total = rows.groupBy().agg(F.count(F.lit(1))).scalar()
    return counts.where(F.col("approx_rows") >= total * F.lit(share))


def hourly_transfer(access: DataFrame) -> DataFrame:
    """Rows tagged with their half-open hour ``[h, h + 1 hour)``; every row lands in exactly one hour."""
    return access.withColumn("hour_start", floor_hour("date_created"))
