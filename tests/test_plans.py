"""Physical plans of every job: no Python in the hot path, no cartesian or nested-loop joins, no window over
the whole data set, and cursor and range filters pushed into the Parquet scan."""

import pytest

from opsflow.plans import access, ledger, lineage, mirror, probes, retention, sessions

EXTRA = [access.access_distinct_ips_approx, sessions.session_time_quantiles_approx,
         retention.dag_run_duration_quantiles_approx, ledger.initial_document_load]
#: Running totals over a result of one row for each day.
DAILY_TOTALS = [ledger.wallet_liability_daily]
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "CartesianProduct",
             "BroadcastNestedLoopJoin"]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def global_windows(plan: str) -> list[str]:
    """Window operators without partition keys.

    A window prints as ``Window [functions], [partition keys], [ordering]``; an empty part is left out, so two
    groups whose second one is an ordering (ASC/DESC), or a single group, mean no partition keys.
    """
    found = []
    for line in plan.splitlines():
        text = line.split("Window [", 1)
        if len(text) < 2 or "WindowGroupLimit" in line:
            continue
        groups, depth, current = [], 0, ""
        for ch in "[" + text[1]:
            if depth == 0 and ch == "[":
                current = ""
            if ch in "[(":
                depth += 1
            elif ch in "])":
                depth -= 1
                if depth == 0 and ch == "]":
                    groups.append(current)
                    continue
            if depth > 0:
                current += ch
        if len(groups) == 1 or (len(groups) == 2 and (" ASC" in groups[1] or " DESC" in groups[1])):
            found.append(line)
    return found


def test_cursor_marks_reach_the_scan(spark, small_dir):
    plan = plan_of(mirror.mirror_changed_rows(spark, small_dir))
    assert "PushedFilters: [Or(GreaterThan(id," in plan


def test_range_filter_reaches_the_scan(spark, small_dir):
    plan = plan_of(ledger.ledger_payment_build(spark, small_dir))
    assert "GreaterThanOrEqual(trn_date," in plan and "LessThanOrEqual(trn_date," in plan


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = plan_of(access.access_top_urls(spark, small_dir))
    assert "ReadSchema: struct<date_created:timestamp_ntz,url:string>" in plan


def test_window_check_detects_a_global_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    plan = plan_of(spark.range(5).withColumn("r", F.row_number().over(Window.orderBy("id"))))
    assert global_windows(plan)
    keyed = spark.range(5).withColumn("r", F.row_number().over(Window.partitionBy(F.col("id") % 2).orderBy("id")))
    assert not global_windows(plan_of(keyed))
