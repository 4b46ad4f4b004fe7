"""Mirror cycles: cursor modes on the oscillation and cap cases, commits, reruns, restore; upsert properties.

All rows are made up for the test.
"""

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from opsflow.operators import mirror as M
from opsflow.plans.mirror import CURSOR_BACKUP, mirror_status, mirror_target, run_mirror_cycle
from opsflow.sources import ranges, store
from opsflow.sources.tables import SYNC_CURSORS

BASE = dt.datetime(2024, 3, 1)


def minutes(n):
    return BASE + dt.timedelta(minutes=n)


def source(spark, rows):
    return spark.createDataFrame([(k, minutes(t)) for k, t in rows], "id long, date_modified timestamp_ntz")


def cursors(spark, max_id, last):
    row = (1, "db", "src", True, max_id, "date_modified", minutes(last) if last is not None else None,
           "id,date_modified", None)
    return spark.createDataFrame([row], SYNC_CURSORS)


def cycle(spark, root, src, initial, mode, cap=None):
    report = run_mirror_cycle(spark, {"src": src}, root, initial, "2024-03-31 00:00:00", mode, cap).collect()[0]
    return report.batch_rows, (report.max_id, report.values)


def test_compat_cursor_oscillates_and_monotonic_settles(spark, tmp_path):
    src = source(spark, [(1, 40), (2, 20), (3, 30)])
    root = str(tmp_path / "compat")
    runs = [cycle(spark, root, src, cursors(spark, 3, 30), "compat") for _ in range(3)]
    assert runs == [(1, (1, minutes(40))), (2, (3, minutes(30))), (1, (1, minutes(40)))]
    root = str(tmp_path / "mono")
    runs = [cycle(spark, root, src, cursors(spark, 3, 30), "monotonic") for _ in range(3)]
    assert runs == [(1, (3, minutes(40))), (0, (3, minutes(40))), (0, (3, minutes(40)))]


def test_compat_cap_reads_the_rest_next_time(spark, tmp_path):
    src = source(spark, [(1, 50), (2, 40), (3, 45)])
    root = str(tmp_path / "cap")
    first = cycle(spark, root, src, cursors(spark, 3, 30), "compat", cap=2)
    second = cycle(spark, root, src, cursors(spark, 3, 30), "compat", cap=2)
    assert first == (2, (2, minutes(50)))
    assert second == (1, (3, minutes(45)))
    target = mirror_target(spark, root, 1)
    assert sorted(r.id for r in target.collect()) == [1, 2, 3]
    with pytest.raises(ValueError):
        cycle(spark, str(tmp_path / "bad"), src, cursors(spark, 3, 30), "monotonic", cap=2)


def test_empty_batch_keeps_marks_and_stamps_time(spark, tmp_path):
    src = source(spark, [(1, 10)])
    batch_rows, marks = cycle(spark, str(tmp_path / "e"), src, cursors(spark, 5, 60), "monotonic")
    assert batch_rows == 0 and marks == (5, minutes(60))
    report = store.read(spark, str(tmp_path / "e"), "report").collect()[0]
    assert report.last_sync_at == dt.datetime(2024, 3, 31)


def test_source_delete_stays_in_target_and_cursor_restores_from_csv(spark, tmp_path):
    root = str(tmp_path / "d")
    cycle(spark, root, source(spark, [(1, 10), (2, 20)]), cursors(spark, None, None), "monotonic")
    cycle(spark, root, source(spark, [(2, 20), (3, 30)]), None, "monotonic")
    assert sorted(r.id for r in mirror_target(spark, root, 1).collect()) == [1, 2, 3]
    backup = spark.read.option("header", "true").csv(f"{root}/{CURSOR_BACKUP}")
    assert backup.count() == 1


def disk_bytes(folder):
    return sum(f.stat().st_size for f in folder.rglob("*.parquet"))


def test_new_ids_rewrite_the_last_range_and_disk_use_stays_level(spark, tmp_path):
    root = str(tmp_path / "t")
    keep_new = lambda old, new: M.upsert(old, new, "id")
    rows = lambda low, high, v="x": spark.range(low, high, 1, 2).withColumn("v", F.lit(v))
    ranges.merge(spark, root, rows(0, 1000), "id", keep_new, range_rows=100)
    first = ranges.bounds(spark, root)
    assert len(first) == 10
    before = store.parts(spark, root)
    assert ranges.merge(spark, root, rows(1000, 1040), "id", keep_new, range_rows=100) == [first[-1]]
    assert {p for p, folder in store.parts(spark, root).items() if before.get(p) != folder} == {f"rows/range={first[-1]}"}
    sizes = []
    for cycle in range(10):
        ranges.merge(spark, root, rows(500, 560, f"v{cycle}"), "id", keep_new, range_rows=100)
        sizes.append(disk_bytes(tmp_path / "t"))
    assert max(sizes[1:]) < 1.05 * sizes[1]
    got = {r.id: r.v for r in ranges.read(spark, root).collect()}
    assert got == {i: "v9" if 500 <= i < 560 else "x" for i in range(1040)}


def test_one_failing_table_leaves_the_others_in_sync(spark, tmp_path):
    """Cursors whose table names differ only in case have targets of their own."""
    root = str(tmp_path / "f")
    marks = spark.createDataFrame([(i, "db", name, True, None, "date_modified", None, "id,date_modified", None)
                                   for i, name in enumerate(["src", "SRC", "other"])], SYNC_CURSORS)
    rows = source(spark, [(1, 10), (2, 20)])
    broken = rows.withColumn("date_modified", F.raise_error(F.lit("source lost")).cast("timestamp_ntz"))
    with pytest.raises(ExceptionGroup) as failure:
        run_mirror_cycle(spark, {"src": rows, "other": broken}, root, marks)
    assert "db.other (cursor 2)" in str(failure.value.exceptions[0].__notes__)
    report = {r.id: (r.max_id, r.batch_rows) for r in store.read(spark, root, "report").collect()}
    assert report == {0: (2, 2), 1: (2, 2), 2: (None, None)}
    more = source(spark, [(1, 10), (2, 20), (3, 30)])
    report = run_mirror_cycle(spark, {"src": more, "other": rows}, root).collect()
    assert {r.id: (r.max_id, r.batch_rows) for r in report} == {0: (3, 1), 1: (3, 1), 2: (2, 2)}
    status = {r.id: (r.target_rows, r.behind_rows) for r in mirror_status(spark, {"src": more, "other": more}, root).collect()}
    assert status == {0: (3, 0), 1: (3, 0), 2: (2, 1)}


@pytest.mark.parametrize("cap", [1, 7, 1500, 4999, 5000, 9000])
def test_capped_batches_end_at_the_right_key(spark, cap):
    keys = sorted({(i * i * 7919) % 10 ** 12 - 10 ** 6 for i in range(5000)} | {-(1 << 63), (1 << 63) - 1})
    frame = spark.createDataFrame([(k,) for k in keys], "key long")
    assert M.capped_batch_bound(frame, cap, sorted_at_most=20) == keys[min(cap, len(keys)) - 1]


def test_backup_cursors_without_targets_load_everything(spark, tmp_path):
    rows = source(spark, [(1, 10), (2, 20)])
    cycle(spark, str(tmp_path / "old"), rows, cursors(spark, None, None), "monotonic")
    saved = spark.read.text(str(tmp_path / "old" / CURSOR_BACKUP)).coalesce(1)
    saved.write.text(str(tmp_path / "new" / CURSOR_BACKUP))
    cycle(spark, str(tmp_path / "new"), rows, None, "monotonic")
    assert sorted(r.id for r in mirror_target(spark, str(tmp_path / "new"), 1).collect()) == [1, 2]


def test_uncommitted_run_changes_nothing(spark, tmp_path):
    root = str(tmp_path / "c")
    cycle(spark, root, source(spark, [(1, 10)]), cursors(spark, None, None), "monotonic")
    before = store.current_version(spark, root)
    broken = source(spark, [(2, 20)]).withColumn("date_modified", F.raise_error(F.lit("source lost")))
    with pytest.raises(Exception):
        cycle(spark, root, broken, None, "monotonic")
    assert store.current_version(spark, root) == before


def test_lookback_rereads_changes_at_the_mark(spark, tmp_path):
    src = source(spark, [(1, 30), (2, 29)])
    plain = run_mirror_cycle(spark, {"src": src}, str(tmp_path / "a"), cursors(spark, 5, 30)).collect()[0]
    back = run_mirror_cycle(spark, {"src": src}, str(tmp_path / "b"), cursors(spark, 5, 30),
                            lookback_seconds=90).collect()[0]
    assert (plain.batch_rows, back.batch_rows) == (0, 2)
    assert back.values == minutes(30) and back.max_id == 5


def test_changed_rule_cases():
    def cur(max_id, values, change="t"):
        return M.Cursor(1, "db", "x", "x", "id", change, ("id",), max_id, values)

    assert cur(1, BASE).rule == "id_or_time"
    assert cur(1, None).rule == "id_or_default_time"
    assert cur(1, None, None).rule == "id_only"
    assert cur(None, BASE).rule == "time_only"
    assert cur(None, None).rule == "full"


keys = st.lists(st.integers(min_value=0, max_value=30), max_size=15, unique=True)


@settings(max_examples=15, deadline=None)
@given(target_keys=keys, batch_keys=keys)
def test_upsert_is_idempotent_and_batch_wins(spark, target_keys, batch_keys):
    target = spark.createDataFrame([(k, "old") for k in target_keys], "id long, v string")
    batch = spark.createDataFrame([(k, "new") for k in batch_keys], "id long, v string")
    once = M.upsert(target, batch, "id")
    twice = M.upsert(once, batch, "id")
    a = sorted(tuple(r) for r in once.collect())
    assert a == sorted(tuple(r) for r in twice.collect())
    expected = {k: "old" for k in target_keys}
    expected.update({k: "new" for k in batch_keys})
    assert a == sorted(expected.items())


def test_reconcile_null_safe(spark):
    src = spark.createDataFrame([(1, None, "a"), (2, "x", "b"), (3, "y", None), (4, "z", "c")], "id long, p string, q string")
    tgt = spark.createDataFrame([(1, None, "a"), (2, "x", "B"), (3, "y", "q"), (5, "w", "w")], "id long, p string, q string")
    got = {(r.id, r.status) for r in M.reconcile(src, tgt, "id").collect()}
    assert got == {(2, "different"), (3, "different"), (4, "missing"), (5, "extra")}


def test_rows_of_a_single_range_are_written_where_they_are(spark, tmp_path):
    """Three tasks write three files: no row moves to another task first."""
    root = str(tmp_path / "t")
    rows = spark.range(0, 30, numPartitions=3)
    assert ranges.merge(spark, root, rows, "id", lambda old, new: M.upsert(old, new, "id")) == [ranges.LOWEST]
    written = ranges.read(spark, root)
    assert written.columns == ["id"] and sorted(r.id for r in written.collect()) == list(range(30))
    assert len(written.inputFiles()) == 3


def test_row_digests_are_short_and_tell_nulls_and_shifted_text_apart(spark):
    rows = spark.createDataFrame([("a", None), (None, "a"), ("ab", "c"), ("a", "bc"), ("", None), (None, None)], "x string, y string")
    digests = [bytes(r[0]) for r in rows.select(M.row_digest(["x", "y"])).collect()]
    assert len(set(digests)) == 6 and {len(d) for d in digests} == {16}
