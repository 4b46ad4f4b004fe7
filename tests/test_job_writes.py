"""The writing steps of the jobs: archives, exports, shadow tables, refreshes, documents, commits, appends."""

import csv
import datetime as dt
import io
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from opsflow.operators import retention as R
from opsflow.plans import access, ledger, lineage, probes, retention, sessions
from opsflow.sources import store
from opsflow.sources.files import read_lines
from opsflow.sources.tables import SESSIONS, read_table


def test_transfer_replaces_an_hour_and_leaves_the_source(spark, small_dir, tmp_path):
    src = read_table(spark, small_dir, "access_log")
    before = src.count()
    archive = str(tmp_path / "archive")
    purge = access.transfer_hours(src, archive)
    assert spark.read.parquet(archive).count() == before == purge.count()
    access.transfer_hours(src, archive, "2024-03-05 10:00:00", "2024-03-05 11:00:00")
    assert spark.read.parquet(archive).count() == before
    assert read_table(spark, small_dir, "access_log").count() == before


def test_hourly_export_files(spark, small_dir, tmp_path):
    out = str(tmp_path / "export")
    access.write_hourly_export(read_table(spark, small_dir, "access_log"), out)
    back = spark.read.option("header", "true").csv(out)
    assert back.count() == access.access_log_hourly_export(spark, small_dir).count()
    assert any(d.startswith("file_name=ADM_TRX_LOG2024-03-") for d in os.listdir(out))


@pytest.fixture
def requests(spark):
    """Requests of three hours, two of them on the hour."""
    times = ["09:30:00", "10:00:00", "10:05:00", "10:30:00", "11:00:00", "11:30:00"]
    return spark.createDataFrame([(i, f"2024-03-05 {t}") for i, t in enumerate(times)], "id long, t string").select(
        "id", F.col("t").cast("timestamp_ntz").alias("date_created"))


def test_transfer_keeps_neighbouring_hours(spark, requests, tmp_path):
    archive = str(tmp_path / "archive")
    access.transfer_hours(requests, archive)
    for start, end in (("10:15:00", "11:15:00"), ("10:00:00", "11:00:01"), ("10:15:00", "11:00:00")):
        with pytest.raises(ValueError, match="whole hour"):
            access.transfer_hours(requests, archive, f"2024-03-05 {start}", f"2024-03-05 {end}")
    access.transfer_hours(requests, archive, dt.datetime(2024, 3, 5, 10), "2024-03-05 11:00:00")
    assert sorted(r.id for r in spark.read.parquet(archive).collect()) == [0, 1, 2, 3, 4, 5]


def test_one_run_writes_one_file(spark, requests, tmp_path):
    """Times of the rows are seven hours ahead of the run's; a rerun replaces the file, an empty interval gives a header."""
    rows = requests.select("id", "date_created", *[F.lit(None if i % 13 else 'a "b",\n c ').cast("string").alias(c) for i, c in enumerate(
        c for c in access.EXPORTED if c not in ("id", "date_created"))])
    for _ in range(2):
        name, _ = access.export_interval(rows, str(tmp_path), "2024-03-05 03:00:00", "2024-03-05 04:00:00")
    empty, _ = access.export_interval(rows, str(tmp_path), "2024-03-06 03:00:00", "2024-03-06 04:00:00")
    names = ["ADM_TRX_LOG2024-03-05 10:00:00_2024-03-05 11:00:00.csv", "ADM_TRX_LOG2024-03-06 10:00:00_2024-03-06 11:00:00.csv"]
    assert sorted(f for f in os.listdir(tmp_path) if not f.startswith(".")) == names
    header, *lines = (tmp_path / name).read_text().split("\n", 1)
    assert header == ",".join(access.EXPORTED).upper() and (tmp_path / empty).read_text().strip() == header
    found = list(csv.DictReader(io.StringIO(header + "\n" + lines[0])))
    assert sorted(r["ID"] for r in found) == ["1", "2", "3", "4"]
    assert {(r["ADM_MST_USER_ID"], r["URL"]) for r in found} == {('a "b",\n c ', "")}


def test_export_of_one_hour_keeps_neighbouring_files(spark, requests, tmp_path):
    out = str(tmp_path / "export")
    files_now = lambda: sorted((r.file_name, r.id) for r in spark.read.option("header", "true").csv(out).collect())
    access.write_hourly_export(requests, out)
    before = files_now()
    bounds = "2024-03-05 10:00:00", "2024-03-05 11:00:00"
    access.write_hourly_export(requests.where(F.col("date_created").between(*[F.lit(b).cast("timestamp_ntz") for b in bounds])),
                               out, *bounds)
    assert files_now() == before and len(before) == 8
    alone = str(tmp_path / "alone")
    access.write_hourly_export(requests, alone, *bounds)
    assert sum(d.startswith("file_name=") for d in os.listdir(alone)) == 1


def test_replay_run_rerun_does_not_duplicate(spark, small_dir, tmp_path):
    ledger_df = read_table(spark, small_dir, "ledger")
    shadow = str(tmp_path / "shadow")
    start = ledger.ledger_shadow_replay(spark, small_dir).groupBy("run_start").count().orderBy(F.desc("count")).first()
    run = start.run_start.strftime("%Y-%m-%d %H:%M:%S")
    ledger.replay_run(ledger_df, shadow, run)
    ledger.replay_run(ledger_df, shadow, run)
    written = spark.read.parquet(shadow)
    assert written.count() == start["count"]
    assert set(written.columns) >= set(ledger_df.columns)


def test_voucher_refresh_rewrites_only_its_window(spark, small_dir, tmp_path):
    ledger_df = read_table(spark, small_dir, "ledger")
    table = str(tmp_path / "revenue")
    ledger.refresh_voucher_revenue(ledger_df, table, "2024-03-31")
    ledger.refresh_voucher_revenue(ledger_df, table, "2024-03-10")
    days = {r.day for r in ledger.voucher_revenue_table(spark, table).select("day").distinct().collect()}
    every = {r.day for r in ledger.voucher_revenue_refresh(spark, small_dir).select("day").distinct().collect()}
    window = {d for d in every if dt.date(2024, 3, 5) <= d <= dt.date(2024, 3, 10)
              or dt.date(2024, 3, 26) <= d <= dt.date(2024, 3, 31)}
    assert days == window


def test_voucher_refresh_empties_days_without_vouchers(spark, tmp_path):
    table = str(tmp_path / "revenue")
    rows = "trn_date timestamp_ntz, vou_trx_wibo_voucher_id long, amount decimal(18,2)"
    day = [dt.datetime(2024, 3, d, 12) for d in (1, 9, 10)]
    before = spark.createDataFrame([(d, 7, Decimal(5)) for d in day], rows)
    ledger.refresh_voucher_revenue(before, table, "2024-03-10", -10)
    after = spark.createDataFrame([(day[0], 7, Decimal(8)), (day[1], None, Decimal(5)), (day[2], 7, Decimal(6))], rows)
    ledger.refresh_voucher_revenue(after, table, "2024-03-10")
    assert sorted(map(tuple, ledger.voucher_revenue_table(spark, table).collect())) == [
        (dt.date(2024, 3, 1), 7, 1, Decimal(5)), (dt.date(2024, 3, 10), 7, 1, Decimal(6))]


def test_rebuild_is_one_published_version(spark, small_dir, tmp_path):
    root = str(tmp_path / "built")
    v1 = ledger.rebuild_ledger_payment_table(spark, small_dir, root)
    v2 = ledger.rebuild_ledger_payment_table(spark, small_dir, root)
    assert v1 != v2 and store.current_version(spark, root) == v2
    assert store.read(spark, root).count() == ledger.ledger_payment_build(spark, small_dir).count()


def test_quality_split_partitions_the_ledger(spark, small_dir, tmp_path):
    q, c = str(tmp_path / "q"), str(tmp_path / "c")
    ledger.split_quality(spark, small_dir, q, c)
    total = read_table(spark, small_dir, "ledger").count()
    assert spark.read.parquet(q).count() + spark.read.parquet(c).count() == total
    assert spark.read.parquet(q).where(F.size("rules") == 0).count() == 0


def test_document_ranges_rewrite_alone(spark, small_dir, tmp_path):
    path = str(tmp_path / "docs")
    ledger.load_documents(spark, small_dir, path)
    ranges = sorted(d for d in os.listdir(path) if d.startswith("range_start="))
    before = {d: sorted(os.listdir(os.path.join(path, d))) for d in ranges}
    first = int(ranges[0].split("=")[1])
    ledger.load_documents(spark, small_dir, path, ranges=[first])
    after = {d: sorted(os.listdir(os.path.join(path, d))) for d in ranges}
    assert all(before[d] == after[d] for d in ranges[1:]) and before[ranges[0]] != after[ranges[0]]
    assert spark.read.json(path).count() == read_table(spark, small_dir, "ledger").count()


def test_apply_retention_commits_survivors_and_tags_first(spark, small_dir, tmp_path):
    root = str(tmp_path / "meta")
    runs, workflows = read_table(spark, small_dir, "dag_runs"), read_table(spark, small_dir, "workflows")
    store.commit(spark, root, {"dag_runs": runs, "workflows": workflows})
    planned = retention.metadata_retention(spark, small_dir)
    dry = retention.apply_retention(spark, root, dry_run=True)
    assert store.read(spark, root, "dag_runs").count() == runs.count()
    assert sorted(map(tuple, dry.collect())) == sorted(map(tuple, planned.collect()))
    retention.apply_retention(spark, root)
    gone = planned.where("table_name = 'dag_runs'").count()
    assert store.read(spark, root, "dag_runs").count() == runs.count() - gone
    expired_wf = {r.row_key for r in planned.where("table_name = 'workflows'").collect()}
    tags = store.read(spark, root, "workflow_tags")
    assert tags.where(F.col("dag_id").isin(list(expired_wf) or ["-"])).count() == 0
    empty = str(tmp_path / "none")
    assert retention.apply_retention(spark, empty).count() == 0


def test_purge_deletes_what_is_past_the_hours(spark, tmp_path):
    root = str(tmp_path / "meta")
    old, edge, new = "2024-03-29 06:59:59", "2024-03-29 07:00:00", "2024-03-30 00:00:00"
    runs = spark.createDataFrame([(1, "a", old), (2, "a", edge), (3, "b", new), (4, "b", None)],
                                 "id long, dag_id string, start string")
    flows = spark.createDataFrame([("a", ["x", "y"], old), ("b", ["x"], edge)], "dag_id string, tags array<string>, seen string")
    store.commit(spark, root, {
        "dag_runs": runs.select("id", "dag_id", F.to_timestamp("start").alias("start_date")),
        "workflows": flows.select("dag_id", "tags", F.to_timestamp("seen").alias("last_parsed_time"))})
    gone = retention.purge_metastore(spark, root, "2024-03-31 00:00:00")
    assert sorted(map(tuple, gone.collect())) == [("dag_runs", "1"), ("workflows", "a")]
    assert sorted(r.id for r in store.read(spark, root, "dag_runs").collect()) == [2, 3, 4]
    assert [tuple(r) for r in store.read(spark, root, "workflow_tags").collect()] == [("b", "x")]


def test_monitor_writes_alerts_and_digests(spark, small_dir, tmp_path):
    a, d = str(tmp_path / "alerts"), str(tmp_path / "digest")
    sessions.write_session_monitor(read_table(spark, small_dir, "sessions"), a, d)
    assert spark.read.parquet(a).count() == sessions.session_monitor(spark, small_dir).count()
    assert spark.read.parquet(d).count() == sessions.session_digest(spark, small_dir).count()


def test_empty_text_shows_as_missing_in_digests(spark, tmp_path):
    row = dict.fromkeys(SESSIONS.fieldNames()) | {"server": "s", "snapshot_ts": dt.datetime(2024, 3, 1), "id": 7, "user_name": "u",
                                                  "command": "Query", "time_s": 4000, "state": ""}
    a, d = str(tmp_path / "a"), str(tmp_path / "d")
    for state in ("", None):
        sessions.write_session_monitor(spark.createDataFrame([tuple((row | {"state": state}).values())], SESSIONS), a, d)
    assert spark.read.parquet(d).select("digest").distinct().count() == 1


def test_status_history_appends_by_name(spark, small_dir, tmp_path):
    path = str(tmp_path / "history")
    classified = probes.probe_classification(spark, small_dir)
    probes.append_status_history(classified, path)
    probes.append_status_history(classified, path)
    back = spark.read.parquet(path)
    assert back.columns == ["db", "status", "valid_"] and back.count() == 2 * classified.count()


def test_feed_lines_and_edges_written(spark, small_dir, tmp_path):
    lines = lineage.recipe_feed_extract(spark, small_dir)
    ins, info = str(tmp_path / "ins"), str(tmp_path / "info")
    lineage.append_feed_lines(lines, ins, info)
    assert read_lines(spark, ins).count() == lines.count() == read_lines(spark, info).count()
    edges = str(tmp_path / "edges")
    lineage.write_edges(lineage.lineage_edges(spark, small_dir), edges)
    assert spark.read.parquet(edges).count() == lineage.lineage_edges(spark, small_dir).count()


def test_only_days_that_keep_a_part_are_rewritten(spark, tmp_path):
    """Runs of ten days; the limit falls into the eighth, and the only scheduled run of workflow b is on the second."""
    root = str(tmp_path / "store")
    rows = [(d, dt.datetime(2024, 3, d, h, tzinfo=dt.timezone.utc), "b" if (d, h) == (2, 6) else "a", False)
            for d in range(1, 11) for h in (0, 6, 18)]
    runs = spark.createDataFrame([*rows, (99, None, "a", False)], "id long, execution_date timestamp, dag_id string, external_trigger boolean")
    limit = R.Limit("dag_runs", "execution_date", hours=60, keep=R.KeepLast("dag_id"), group="dag_id")
    retention.store_by_day(spark, root, "dag_runs", runs, "execution_date")
    before = store.parts(spark, root)
    dry = retention.enforce_limits(spark, root, [limit], "2024-03-11 00:00:00", dry_run=True)
    assert store.parts(spark, root) == before
    report = retention.enforce_limits(spark, root, [limit, R.Limit("missing", "x")], "2024-03-11 00:00:00")
    assert sorted(map(tuple, report.collect())) == sorted(map(tuple, dry.collect())) == [("dag_runs", "a", 22, 8), ("dag_runs", "b", 0, 1)]
    after = {p.rpartition("=")[2]: before.get(p) != folder for p, folder in store.parts(spark, root).items() if p in before}
    assert after == {"2024-03-02": True, "2024-03-08": True, "2024-03-09": False, "2024-03-10": False, "none": False}
    left = store.read_parts(spark, root, "dag_runs/")
    assert sorted((r.id, r.execution_date and r.execution_date.hour) for r in left.collect() if r.id < 9) == [(2, 6), (8, 18)]
