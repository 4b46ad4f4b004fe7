"""Database login probes: classification, availability alerts, outages and daily availability."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsflow.operators.ordering import nearest_marked

CONNECTED = "Connected"
BAD_CREDENTIALS = "Something is wrong with your user name or password"
UNKNOWN_DATABASE = "Database does not exist"


def distinct_probes(probes: DataFrame) -> DataFrame:
    """A probe logged twice counts once: rows equal in ``(db, probe_ts)`` are copies."""
    return probes.dropDuplicates(["db", "probe_ts"])


def classify(probes: DataFrame) -> DataFrame:
    """Status text per probe and the history flag ``valid_`` (always ``'Y'``)."""
    errno = F.col("errno")
    status = (
        F.when(errno.isNull(), F.lit(CONNECTED))
        .when(errno == 1045, F.lit(BAD_CREDENTIALS))
        .when(errno == 1049, F.lit(UNKNOWN_DATABASE))
        .otherwise(F.coalesce(F.col("error"), F.concat(F.lit("error "), errno.cast("string"))))
    )
    return probes.withColumn("status", status).withColumn("valid_", F.lit("Y"))


def outage_alerts(classified: DataFrame, hourly_prefix: str = "cluster") -> DataFrame:
    """Every probe that is not connected; targets named ``hourly_prefix...`` alert only at minute 0, unmentioned."""
    hourly = F.col("db").startswith(hourly_prefix)
    down = F.col("status") != F.lit(CONNECTED)
    return classified.where(down & (~hourly | (F.minute("probe_ts") == 0))).withColumn("mention", ~hourly)


def outages(probes: DataFrame) -> DataFrame:
    """Maximal runs of consecutive failed probes per database.

    A run is identified by the last connected probe before it, found per (db, day) and carried across days
    (:func:`nearest_marked`), so no task orders all probes of one database. The connected probe after the run
    is its recovery; the most frequent error number wins, ties to the lowest.
    """
    marked = nearest_marked(
        probes.select("db", "probe_ts", "errno"), ["db"], "probe_ts", F.col("errno").isNull(), distinct=True
    )
    failed = marked.where(F.col("errno").isNotNull()).withColumn(
        "_run", F.coalesce(F.col("prev_marked"), F.lit("0001-01-01 00:00:00").cast("timestamp_ntz"))
    )
    return failed.groupBy("db", "_run").agg(
        F.min("probe_ts").alias("start_ts"),
        F.max("probe_ts").alias("end_ts"),
        F.count(F.lit(1)).alias("failed_probes"),
        F.min("next_marked").alias("recovered_ts"),
        F.mode("errno", True).alias("main_errno"),
    ).drop("_run")


def daily_availability(probes: DataFrame) -> DataFrame:
    return probes.groupBy("db", F.to_date("probe_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("probes"), F.count_if(F.col("errno").isNull()).alias("connected")
    ).withColumn("availability", F.col("connected") / F.col("probes"))
