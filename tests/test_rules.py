"""Both sides of every threshold and the null cases, on small rows built here (all values made up for the test)."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from opsflow.functions.text import readable_duration
from opsflow.operators import access as A
from opsflow.operators import intervals as I
from opsflow.operators import ledger as L
from opsflow.operators import probes as P
from opsflow.operators import retention as R
from opsflow.operators import sessions as S
from opsflow.sources.tables import HOST_OUTPUT, SESSIONS

T0 = dt.datetime(2024, 3, 1, 10, 0, 0)


def session_rows(spark, rows):
    full = []
    for r in rows:
        base = dict(server="s1", snapshot_ts=T0, id=0, user_name="u", host="h", db="d", command="Query", time_s=1,
                    state="x", query_id=1, progress=0.0, info=None)
        base.update(r)
        full.append(tuple(base[f.name] for f in SESSIONS.fields))
    return spark.createDataFrame(full, SESSIONS)


def test_busy_users_threshold_and_nulls(spark):
    rows = [dict(id=i, user_name="fifty") for i in range(50)]
    rows += [dict(id=100 + i, user_name="fortynine") for i in range(49)]
    rows += [dict(id=200 + i, user_name=None) for i in range(60)]
    rows += [dict(id=300 + i, user_name="idle", command="Sleep") for i in range(60)]
    rows += [dict(id=400 + i, user_name="nullcmd", command=None) for i in range(60)]
    got = {(r.user_name, r.sessions) for r in S.busy_users(session_rows(spark, rows)).collect()}
    assert got == {("fifty", 50)}


def test_active_keeps_null_command_and_state(spark):
    rows = [dict(id=1, command=None, state=None), dict(id=2, state="User sleep"), dict(id=3, command="Daemon"),
            dict(id=4, state="")]
    ids = {r.id for r in S.active_sessions(session_rows(spark, rows)).collect()}
    assert ids == {1, 4}


def test_long_running_bounds_fill_and_state_cut(spark):
    rows = [dict(id=1, time_s=1800), dict(id=2, time_s=1801, db=None, state="Waiting for table lock"),
            dict(id=3, time_s=None), dict(id=4, time_s=5000, command="Killed"),
            dict(id=5, time_s=5000, command="Binlog Dump"), dict(id=6, time_s=5000, command=None)]
    got = {r.id: r for r in S.long_running(session_rows(spark, rows)).collect()}
    assert set(got) == {2, 6}
    assert got[2].db == "-" and got[2].state == "Waiting for " and got[2].total_time == 1801
    assert got[6].command == "-"


def test_readable_duration(spark):
    vals = [1801, 86405, 2 * 86400 + 3 * 3600, 59, 3600]
    out = spark.createDataFrame([(v,) for v in vals], "s long").select(readable_duration("s").alias("d"))
    assert [r.d for r in out.collect()] == ["0:30:01", "1 day, 0:00:05", "2 days, 3:00:00", "0:00:59", "1:00:00"]


def test_session_digest_orders_blocks(spark):
    rows = [dict(id=9, time_s=1801), dict(id=3, time_s=86405)]
    digest = S.session_digest(S.long_running(session_rows(spark, rows))).collect()[0]
    assert digest.sessions == 2
    assert digest.digest.startswith("3\nServer: s1\n")
    assert "Time: 1 day, 0:00:05\n\n9\nServer" in digest.digest and digest.digest.endswith("Time: 0:30:01\n\n")


def output_rows(spark, rows):
    full = []
    for r in rows:
        base = dict(conn_id="ssh-db00-1", address="10.0.0.1", snapshot_ts=T0, command="df", line_no=2,
                    line="", encoding=None)
        base.update(r)
        full.append(tuple(base[f.name] for f in HOST_OUTPUT.fields))
    return spark.createDataFrame(full, HOST_OUTPUT)


def test_probe_status_and_hourly_cluster(spark):
    rows = [("db1", T0, "ip", None, None), ("db1", T0 + dt.timedelta(minutes=5), "ip", 1045, "x"),
            ("db1", T0 + dt.timedelta(minutes=10), "ip", 1049, "x"), ("db1", T0 + dt.timedelta(minutes=15), None, 2003, None),
            ("cluster1", T0, "ip", 2013, "lost"), ("cluster1", T0 + dt.timedelta(minutes=5), "ip", 2013, "lost")]
    df = spark.createDataFrame(rows, "db string, probe_ts timestamp_ntz, ip string, errno int, error string")
    alerts = {(r.db, r.status, r.mention) for r in P.outage_alerts(P.classify(df)).collect()}
    assert alerts == {("db1", P.BAD_CREDENTIALS, True), ("db1", P.UNKNOWN_DATABASE, True),
                      ("db1", "error 2003", True), ("cluster1", "lost", False)}


def test_outage_runs_across_days(spark):
    day = dt.timedelta(days=1)
    rows = [(T0, None), (T0 + dt.timedelta(hours=13), 2003), (T0 + day, 2003), (T0 + day, 2003),
            (T0 + day + dt.timedelta(minutes=5), 1045), (T0 + 2 * day, None), (T0 + 3 * day, 2013)]
    df = spark.createDataFrame([("d", t, e) for t, e in rows], "db string, probe_ts timestamp_ntz, errno int")
    got = P.outages(P.distinct_probes(df)).orderBy("start_ts").collect()
    assert [(r.failed_probes, r.recovered_ts, r.main_errno) for r in got] == [
        (3, T0 + 2 * day, 2003), (1, None, 2013)]


def test_keep_last_scopes(spark):
    d = lambda n: dt.datetime(2024, 3, n, tzinfo=dt.timezone.utc)
    rows = [(1, "A", d(1), False), (2, "A", d(2), False), (3, "B", d(2), False), (4, "B", d(3), False),
            (5, "C", d(1), None)]
    df = spark.createDataFrame(rows, "id long, dag_id string, execution_date timestamp, external_trigger boolean")
    limit = R.cutoff("2024-03-31 00:00:00", 2)
    glob = {r.id for r in R.expire_keep_last(df, "execution_date", limit, R.KeepLast(scope="global")).collect()}
    grp = {r.id for r in R.expire_keep_last(df, "execution_date", limit, R.KeepLast(scope="group")).collect()}
    assert glob == {1, 5} and grp == {1, 3, 5}


def test_expiry_edge_and_null(spark):
    limit = R.cutoff("2024-03-31 00:00:00", 2)
    rows = [(dt.datetime(2024, 3, 29, tzinfo=dt.timezone.utc),), (None,),
            (dt.datetime(2024, 3, 29, 0, 0, 1, tzinfo=dt.timezone.utc),)]
    df = spark.createDataFrame(rows, "t timestamp")
    assert df.where(R.is_expired(F.col("t"), limit)).count() == 1
    assert R.cutoff("2024-03-31 00:00:00", 0) is not None


def test_access_sessions_gap_edges(spark):
    gap = dt.timedelta(minutes=30)
    times = [T0, T0 + gap, T0 + 2 * gap + dt.timedelta(microseconds=1), T0 + 2 * gap + dt.timedelta(microseconds=1)]
    df = spark.createDataFrame([(1, t) for t in times] + [(None, T0)], "adm_mst_user_id long, date_created timestamp_ntz")
    got = A.user_sessions(df).orderBy("session_start").collect()
    assert [(r.session_start, r.session_end, r.requests) for r in got] == [
        (T0, T0 + gap, 2), (times[2], times[2], 2)]


def test_failed_login_match(spark):
    rows = [(1, T0, " Login Failed "), (1, T0 + dt.timedelta(minutes=59), "login failed"), (None, T0, "LOGIN FAILED"),
            (1, T0, "login failed twice"), (1, T0, None)]
    df = spark.createDataFrame(rows, "adm_mst_user_id long, date_created timestamp_ntz, remarks string")
    got = {(r.adm_mst_user_id, r.failures) for r in A.login_failures_by_hour(df).collect()}
    assert got == {(1, 2), (None, 1)}


def test_money_sums_are_exact(spark):
    from opsflow.operators.ledger import daily_totals

    rows = [(T0, " saldo ", "d", Decimal("0.10")), (T0, "SALDO", "D ", Decimal("0.20")), (T0, "saldo", "D", None)]
    df = spark.createDataFrame(rows, "trn_date timestamp_ntz, saldo_type string, kd_db_kr string, amount decimal(18,2)")
    r = daily_totals(df).collect()[0]
    assert (r.saldo_type, r.kd_db_kr, r.rows, r.amount_sum, r.null_amounts) == ("SALDO", "D", 3, Decimal("0.30"), 1)


def test_balance_breaks_follow_time_not_arrival(spark):
    """Postings of one subscriber over three days; ids follow arrival. The last one's balance is off by one."""
    rows = [(4, 1, "2024-03-01 10:00:00", " k", "-5.00", "15.00"), (1, 1, "2024-03-01 09:00:00", "K", "10.00", "10.00"),
            (2, 1, "2024-03-02 08:00:00", "D", "3.00", "12.00"), (3, 1, "2024-03-02 08:00:00", "D", None, "90.00"),
            (9, 1, "2024-03-05 08:00:00", "D", "1.00", "90.00"), (5, 2, "2024-03-05 08:00:00", "D", "1.00", "90.00")]
    table = spark.createDataFrame(rows, "id long, subscriber_id long, posted_at string, kd_db_kr string, amount string, end_balance string")
    typed = table.withColumns({"posted_at": F.col("posted_at").cast("timestamp_ntz"), "amount": F.col("amount").cast("decimal(18,2)"),
                               "end_balance": F.col("end_balance").cast("decimal(18,2)")})
    found = L.balance_breaks(typed).collect()
    assert [(r.id, r.previous_id, float(r.expected_balance), float(r.gap)) for r in found] == [(9, 3, 89.0, 1.0)]


def test_balances_hold_until_the_next_posting(spark):
    at = lambda day, hour=1: dt.datetime(2024, 3, day, hour)
    rows = [(1, 7, at(1), Decimal("5.00")), (2, 7, at(1, 2), Decimal("-3.00")), (3, 8, at(2), Decimal("10.00")), (4, 7, at(4), Decimal("1.00")),
            (5, 9, at(3), None), (7, 8, at(5), Decimal("-2.00")), (6, 8, at(5), Decimal("9.00"))]
    got = L.daily_liability(spark.createDataFrame(rows, "id long, subscriber_id long, posted_at timestamp_ntz, end_balance decimal(18,2)"))
    assert sorted((r.day.day, r.subscribers, float(r.total_balance), r.overdrawn) for r in got.collect()) == [
        (1, 1, -3.0, 1), (2, 2, 7.0, 1), (4, 2, 11.0, 0), (5, 2, -1.0, 1)]


def test_stretches_to_run_again(spark):
    run = lambda hour, state, dag="d", kind="scheduled": (dag, T0 + dt.timedelta(hours=hour), f"{kind}__{hour}", state)
    rows = [run(0, "success"), run(1, "failed"), run(1, None), run(2, "success"), run(3, "failed"), run(3, "success"), run(6, "failed"),
            run(7, "success"), run(19, "success"), run(20, "running"), run(21, "success", kind="manual"), run(0, "failed", "once")]
    got = I.unfinished_slots(spark.createDataFrame(rows, "dag_id string, execution_date timestamp, run_id string, state string"))
    hours = lambda t: (t - T0).total_seconds() / 3600
    assert sorted((r.dag_id, hours(r.first_slot), hours(r.last_slot), r.slots, r.missed) for r in got.collect()) == [
        ("d", 1, 1, 1, 0), ("d", 4, 6, 3, 2), ("d", 8, 18, 11, 11), ("d", 20, 20, 1, 0), ("once", 0, 0, 1, 0)]
