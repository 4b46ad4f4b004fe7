"""Database session rules over process-list snapshots.

A snapshot is one server's process list at one instant, so every rule groups by ``(server, snapshot_ts)``.
:func:`distinct_snapshots` lays the rows out by that pair once; the deduplication and every per-snapshot
aggregate after it then run without another shuffle, and one snapshot is bounded by the server's connection
limit, so no task ever holds more than a few snapshots' worth of rows per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsflow.functions.text import readable_duration
from opsflow.functions.time import floor_hour

SNAPSHOT = ["server", "snapshot_ts"]
IDLE_COMMANDS = ("Sleep", "Daemon")
IDLE_STATE = "User sleep"
REPLICATION_OR_KILLED = ("Binlog Dump", "Killed")
GROUP_FIELDS = ["user_name", "host", "db", "command", "state"]


def distinct_snapshots(sessions: DataFrame) -> DataFrame:
    """Drop landed-twice rows: rows equal in ``(server, snapshot_ts, id)`` are copies of one connection row."""
    return sessions.repartition(*SNAPSHOT).dropDuplicates([*SNAPSHOT, "id"])


def without_empty_text(sessions: DataFrame) -> DataFrame:
    """Empty text becomes null, as in snapshots that were read from text files."""
    return sessions.withColumns({c: F.nullif(F.col(c), F.lit("")) for c, kind in sessions.dtypes if kind == "string"})


def is_active(command: Column | None = None, state: Column | None = None) -> Column:
    """Null-safe activity test: not an idle command and not the idle state; null command or state stays active."""
    command = F.col("command") if command is None else command
    state = F.col("state") if state is None else state
    idle = F.coalesce(command.isin(*IDLE_COMMANDS), F.lit(False)) | F.coalesce(state == F.lit(IDLE_STATE), F.lit(False))
    return ~idle


def active_sessions(sessions: DataFrame) -> DataFrame:
    return sessions.where(is_active())


def busy_users(sessions: DataFrame, min_sessions: int = 50, active_only: bool = True) -> DataFrame:
    """Users holding at least ``min_sessions`` sessions with a command in one snapshot; null users never count."""
    rows = active_sessions(sessions) if active_only else sessions
    return (
        rows.where(F.col("user_name").isNotNull())
        .groupBy(*SNAPSHOT, "user_name")
        .agg(F.count("command").alias("sessions"))
        .where(F.col("sessions") >= F.lit(min_sessions))
    )


def long_running(sessions: DataFrame, seconds: int = 1800, state_width: int = 12) -> DataFrame:
    """Active sessions in their state for more than ``seconds`` (null time counts as 0), summed per session.

    Replication and killed sessions are left out; null text fields become ``'-'``; the state is cut to
    ``state_width`` characters only after grouping, so two long states that share a prefix stay apart.
    """
    rows = active_sessions(sessions).where(
        (F.coalesce(F.col("time_s"), F.lit(0)) > F.lit(seconds))
        & ~F.coalesce(F.col("command").isin(*REPLICATION_OR_KILLED), F.lit(False))
    )
    filled = rows.select(
        *SNAPSHOT, "id", *[F.coalesce(F.col(c), F.lit("-")).alias(c) for c in GROUP_FIELDS], "query_id", "time_s"
    )
    grouped = filled.groupBy(*SNAPSHOT, "id", *GROUP_FIELDS, "query_id").agg(F.sum("time_s").alias("total_time"))
    return grouped.withColumn("state", F.substring("state", 1, state_width))


def session_digest(long_sessions: DataFrame) -> DataFrame:
    """One alert text per snapshot: a block per long-running session, in key order, with a readable duration."""
    block = F.concat(
        F.col("id").cast("string"), F.lit("\nServer: "), F.col("server"), F.lit("\nUser: "), F.col("user_name"),
        F.lit("\nHost: "), F.col("host"), F.lit("\nDB: "), F.col("db"), F.lit("\nCommand: "), F.col("command"),
        F.lit("\nState: "), F.col("state"), F.lit("\nQuery ID: "), F.col("query_id").cast("string"),
        F.lit("\nTime: "), readable_duration("total_time"), F.lit("\n\n"),
    )
    keyed = F.struct("id", "user_name", "host", "db", "command", "state", "query_id", block.alias("block"))
    return long_sessions.groupBy(*SNAPSHOT).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.array_join(F.transform(F.array_sort(F.collect_list(keyed)), lambda s: s["block"]), "").alias("digest"),
    )


def time_by_user_command(sessions: DataFrame, seconds: int = 6000) -> DataFrame:
    """Older report: time of sessions over ``seconds`` summed per user and command, labelled ``user - command``."""
    rows = sessions.where(
        (F.col("time_s") > F.lit(seconds))
        & ~F.col("command").isin(*IDLE_COMMANDS)
        & F.col("user_name").isNotNull()
        & F.col("command").isNotNull()
    )
    return (
        rows.groupBy(*SNAPSHOT, "user_name", "command")
        .agg(F.sum("time_s").alias("total_time"))
        .withColumn("label", F.concat_ws(" - ", "user_name", "command"))
    )


def lock_waits(sessions: DataFrame) -> DataFrame:
    """Per snapshot: sessions waiting on a lock, the longest wait and the distinct users waiting."""
    waiting = sessions.where(F.col("state").startswith("Waiting for") & F.col("state").endswith("lock"))
    return waiting.groupBy(*SNAPSHOT).agg(
        F.count(F.lit(1)).alias("waiting"),
        F.max("time_s").alias("longest_wait"),
        F.countDistinct("user_name").alias("users"),
    )


def load_trend(sessions: DataFrame) -> DataFrame:
    """Per server and hour: snapshots taken, mean and peak sessions per snapshot, mean active sessions."""
    per_snapshot = sessions.groupBy(*SNAPSHOT).agg(
        F.count(F.lit(1)).alias("total"), F.count_if(is_active()).alias("active")
    )
    return per_snapshot.groupBy("server", floor_hour("snapshot_ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.avg("total").alias("avg_sessions"),
        F.max("total").alias("max_sessions"),
        F.avg("active").alias("avg_active"),
    )


def monitor_alerts(sessions: DataFrame, min_sessions: int = 50, seconds: int = 1800) -> DataFrame:
    """The five-minute check: busy users and long-running sessions as one alert table."""
    busy = busy_users(sessions, min_sessions).select(
        *SNAPSHOT, F.lit("busy_user").alias("kind"), F.col("user_name").alias("subject"),
        F.col("sessions").alias("value"),
    )
    slow = long_running(sessions, seconds).select(
        *SNAPSHOT, F.lit("long_running").alias("kind"), F.col("id").cast("string").alias("subject"),
        F.col("total_time").alias("value"),
    )
    return busy.unionByName(slow)


def time_quantiles(sessions: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.95, 0.99), accuracy: int = 10000):
    """Per server: exact count and sketch-based percentiles of time in state over active sessions.

    ``percentile_approx`` keeps a bounded summary per group (rank error at most ``n / accuracy``), merged
    map-side, so a server holding most rows costs no more than any other.
    """
    rows = active_sessions(sessions).where(F.col("time_s").isNotNull())
    q = F.percentile_approx("time_s", list(quantiles), accuracy)
    return rows.groupBy("server").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
