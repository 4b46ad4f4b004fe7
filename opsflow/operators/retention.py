"""Row retention over workflow metadata: expiry by age, keep-last protection, tag cascade, dry-run counts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from opsflow.functions.time import ntz, utc_date, utc_instant


def cutoff(now: str, max_age_days: int | None = 2, offset_hours: int | None = None) -> Column:
    """The instant before which rows expire: ``now`` (UTC) minus the age; a missing or sub-1 age means 2 days."""
    if offset_hours is not None:
        return utc_instant(now) - F.make_dt_interval(F.lit(0), F.lit(offset_hours))
    days = max_age_days if max_age_days is not None and max_age_days >= 1 else 2
    return utc_instant(now) - F.make_dt_interval(F.lit(days))


def is_expired(age: Column, limit: Column, strict: bool = False) -> Column:
    """Null-safe expiry test: a null age never expires."""
    test = age < limit if strict else age <= limit
    return F.coalesce(test, F.lit(False))


@dataclass(frozen=True)
class KeepLast:
    """Protect each group's latest row among the eligible ones (scheduled runs).

    ``scope="global"`` keeps any row whose time equals any group's latest time, as an uncorrelated subquery
    would; ``scope="group"`` compares only with the row's own group.
    """

    group_by: str = "dag_id"
    eligible: Column | str | None = None
    scope: str = "global"

    def is_eligible(self) -> Column:
        """Scheduled runs, if nothing else is given; a text is an SQL condition."""
        if self.eligible is None:
            return scheduled()
        return F.expr(self.eligible) if isinstance(self.eligible, str) else self.eligible


def scheduled(external_trigger: str = "external_trigger") -> Column:
    """Runs started by the scheduler: ``external_trigger`` is false (null is not false)."""
    return F.coalesce(F.col(external_trigger) == F.lit(False), F.lit(False))


@dataclass(frozen=True)
class Policy:
    """What expires in one table: rows whose age column has reached the limit (``strict``: has passed it), except those
    that ``keep`` protects."""

    table: str
    key: str
    age_column: str
    strict: bool = False
    keep: KeepLast | None = None

    def expired(self, df: DataFrame, limit: Column) -> DataFrame:
        if self.keep is not None:
            return expire_keep_last(df, self.age_column, limit, self.keep, self.strict)
        return df.where(is_expired(F.col(self.age_column), limit, self.strict))


@dataclass(frozen=True)
class Limit:
    """How old rows of one table may get, by ``age_column``, and which rows stay however old they are.

    Rows of the limit's age expire too, unless it is ``strict``; a null age never expires. ``keep`` protects the latest time of
    each group: any row of the table with such a time stays. ``group`` names the rows in reports. ``tags`` names a table of
    details, with the same key as this table, whose rows go before those they belong to.
    """

    table: str
    age_column: str
    hours: int = 48
    strict: bool = False
    keep: KeepLast | None = None
    group: str | None = None
    tags: str | None = None

    def cutoff(self, df: DataFrame, now: str) -> Column:
        """``now`` less the limit; UTC, or local time if the table's times have no zone."""
        zoned = df.schema[self.age_column].dataType == TimestampType()
        return (utc_instant(now) if zoned else ntz(now)) - F.make_dt_interval(F.lit(0), F.lit(self.hours))

    def flagged(self, df: DataFrame, now: str) -> DataFrame:
        """``df`` with ``expired``. Protected times are one per group at most, so they make the small side of the join."""
        old = is_expired(F.col(self.age_column), self.cutoff(df, now), self.strict)
        if self.keep is None:
            return df.withColumn("expired", old)
        latest = df.where(self.keep.is_eligible()).groupBy(self.keep.group_by).agg(F.max(self.age_column).alias("_latest"))
        latest = latest.select("_latest").distinct()
        joined = df.join(latest, df[self.age_column] == latest["_latest"], "left")
        return joined.withColumn("expired", old & F.col("_latest").isNull()).drop("_latest")


def expire_keep_last(df: DataFrame, age_col: str, limit: Column, keep: KeepLast, strict: bool = False) -> DataFrame:
    """Rows that are old and not protected by the keep-last rule.

    The protected times come from a map-side-combined ``max`` per group (one row per group), so a workflow
    holding most runs costs one partial maximum per partition.
    """
    latest = df.where(keep.is_eligible()).groupBy(keep.group_by).agg(F.max(age_col).alias("_protected"))
    old = df.where(is_expired(F.col(age_col), limit, strict))
    if keep.scope == "global":
        protected = latest.select(F.col("_protected").alias(age_col)).where(F.col(age_col).isNotNull()).distinct()
        return old.join(protected, age_col, "left_anti")
    joined = old.join(latest, keep.group_by, "left")
    return joined.where(~F.col(age_col).eqNullSafe(F.col("_protected"))).drop("_protected")


def expired_tags(workflows: DataFrame, expired_workflows: DataFrame) -> DataFrame:
    """Tags of expired workflows, which go before the workflows themselves; stored text kept as is."""
    return (
        workflows.join(expired_workflows.select("dag_id"), "dag_id", "left_semi")
        .select("dag_id", F.explode("tags").alias("tag"))
        .distinct()
    )


def run_stats_by_day(runs: DataFrame) -> DataFrame:
    """Runs, failures and successes per workflow and UTC day."""
    return runs.groupBy("dag_id", utc_date(F.col("execution_date")).alias("day")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("state") == "failed").alias("failed"),
        F.count_if(F.col("state") == "success").alias("succeeded"),
    ).withColumn(
        "failure_rate",
        F.when((F.col("failed") + F.col("succeeded")) > 0, F.col("failed") / (F.col("failed") + F.col("succeeded"))),
    )


def run_duration_quantiles(runs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact count and sketch percentiles (median, 95th) of run duration in seconds, per workflow."""
    seconds = (F.unix_micros("end_date") - F.unix_micros("start_date")).cast("double") / F.lit(1e6)
    rows = runs.where(F.col("start_date").isNotNull() & F.col("end_date").isNotNull()).withColumn("_d", seconds)
    q = F.percentile_approx("_d", [0.5, 0.95], accuracy)
    return rows.groupBy("dag_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "dag_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95")
    )
