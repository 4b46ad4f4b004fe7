"""Approximate answers stay inside their error bounds against exact answers computed here."""

import math

from pyspark.sql import functions as F

from opsflow.plans import access, retention, sessions
from opsflow.operators import sessions as S
from opsflow.sources.tables import read_table


def within_rank(values, estimate, q, n):
    values = sorted(values)
    slack = max(1, math.ceil(0.01 * n))
    target = q * n
    ranks = [i for i, v in enumerate(values) if v == estimate]
    return any(abs(r - target) <= slack + 1 for r in ranks)


def test_distinct_addresses_within_five_percent(spark, small_dir):
    got = access.access_distinct_ips_approx(spark, small_dir)
    exact = read_table(spark, small_dir, "access_log").groupBy(F.to_date("date_created").alias("day")).agg(
        F.countDistinct(F.trim("ip_address")).alias("exact"))
    for r in got.join(exact, "day").collect():
        assert abs(r.distinct_ips - r.exact) <= 0.05 * r.exact


def test_session_time_quantiles_rank_bound(spark, small_dir):
    got = {r.server: r for r in sessions.session_time_quantiles_approx(spark, small_dir).collect()}
    rows = S.active_sessions(S.distinct_snapshots(read_table(spark, small_dir, "sessions"))).where(
        F.col("time_s").isNotNull()).select("server", "time_s").collect()
    by_server = {}
    for r in rows:
        by_server.setdefault(r.server, []).append(r.time_s)
    assert set(got) == set(by_server)
    for server, vals in by_server.items():
        n = len(vals)
        assert got[server].n == n
        for q, est in ((0.5, got[server].p50), (0.95, got[server].p95), (0.99, got[server].p99)):
            assert within_rank(vals, est, q, n)


def test_run_duration_quantiles_rank_bound(spark, small_dir):
    got = retention.dag_run_duration_quantiles_approx(spark, small_dir).collect()
    runs = read_table(spark, small_dir, "dag_runs").where("start_date IS NOT NULL AND end_date IS NOT NULL")
    durs = runs.select("dag_id", ((F.unix_micros("end_date") - F.unix_micros("start_date")) / 1e6).alias("d")).collect()
    by = {}
    for r in durs:
        by.setdefault(r.dag_id, []).append(r.d)
    for r in got:
        assert r.n == len(by[r.dag_id])
        assert within_rank(by[r.dag_id], r.p50, 0.5, r.n) and within_rank(by[r.dag_id], r.p95, 0.95, r.n)
