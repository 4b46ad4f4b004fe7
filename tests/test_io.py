"""Round trips and replacements: delimited text, JSON documents, store commits, key widening (rows made up)."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opsflow.operators import intervals as I
from opsflow.sources import store
from opsflow.sources.files import read_delimited, write_delimited
from opsflow.sources.tables import LEDGER, SESSIONS

ODD_TEXT = [None, "", " padded ", 'say "hi"', "a,b", "a^b", "line\nbreak", "naïve ☃", "\\N", "null"]


def test_caret_round_trip_keeps_everything(spark, tmp_path):
    ts = dt.datetime(2024, 3, 1, 10, 0, 0, 123456)
    rows = [("s", ts, i, t, t, t, t, i * 7, t, i, 0.1 * i, t) for i, t in enumerate(ODD_TEXT)]
    rows += rows[:2]  # repeated rows stay repeated
    df = spark.createDataFrame(rows, SESSIONS)
    path = str(tmp_path / "rt")
    write_delimited(df, path, sep="^")
    back = read_delimited(spark, path, SESSIONS, sep="^")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)


def test_header_mismatch_fails(spark, tmp_path):
    path = str(tmp_path / "bad")
    spark.createDataFrame([(1, "x")], "id long, other string").write.option("header", "true").csv(path)
    with pytest.raises(ValueError):
        read_delimited(spark, path, SESSIONS)


def test_documents_read_back_equal_rows(spark, small_dir):
    from opsflow.plans.ledger import initial_document_load
    from opsflow.sources.tables import read_table

    docs = initial_document_load(spark, small_dir)
    ledger = read_table(spark, small_dir, "ledger")
    assert docs.where(F.col("range_start") != F.floor(F.col("doc_id") / 1000) * 1000).count() == 0
    no_id = T.StructType([f for f in LEDGER.fields if f.name != "id"])
    parsed = docs.select("doc_id", F.from_json("doc", no_id, {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}).alias("d"))
    back = parsed.select(F.col("doc_id").alias("id"), "d.*")
    assert back.exceptAll(ledger).count() == 0 and ledger.exceptAll(back).count() == 0


def test_store_publishes_atomically(spark, tmp_path):
    root = str(tmp_path / "t")
    assert store.current_version(spark, root) is None
    store.replace_table(spark, root, spark.range(3))
    v1 = store.current_version(spark, root)
    with pytest.raises(Exception):
        store.replace_table(spark, root, spark.range(3).select(F.raise_error(F.lit("boom")).alias("id")))
    assert store.current_version(spark, root) == v1
    assert store.read(spark, root).count() == 3
    pointer = json.loads(open(f"{root}/_CURRENT-000000000001").read())
    assert pointer["version"] == v1


def test_widen_key_fails_on_null(spark, tmp_path):
    from opsflow.plans.ledger import widen_table

    df = spark.createDataFrame([(1, "a"), (None, "b")], "id int, v string")
    with pytest.raises(ValueError):
        widen_table(spark, df, str(tmp_path / "w"))
    assert store.current_version(spark, str(tmp_path / "w")) is None
    ok = spark.createDataFrame([(1, "a")], "id int, v string")
    widen_table(spark, ok, str(tmp_path / "w"))
    assert store.read(spark, str(tmp_path / "w")).schema["id"].dataType == T.LongType()


def test_export_boundary_row_in_both_files(spark):
    on_hour = dt.datetime(2024, 3, 1, 10, 0, 0)
    rows = [(1, on_hour), (2, on_hour + dt.timedelta(microseconds=1))]
    df = spark.createDataFrame(rows, "id long, date_created timestamp_ntz")
    files = I.export_files(df, "date_created", 60).collect()
    starts = sorted((r.id, r.file_start.hour) for r in files)
    assert starts == [(1, 9), (1, 10), (2, 10)]


def test_export_grid_offset(spark):
    rows = [(1, dt.datetime(2024, 3, 1, 10, 30)), (2, dt.datetime(2024, 3, 1, 10, 29))]
    df = spark.createDataFrame(rows, "id long, date_created timestamp_ntz")
    files = I.export_files(df, "date_created", 60, grid_offset_minutes=30).collect()
    got = sorted((r.id, r.file_start.strftime("%H:%M")) for r in files)
    assert got == [(1, "09:30"), (1, "10:30"), (2, "09:30")]


def test_replay_interval_is_half_open(spark):
    start = dt.datetime(2024, 3, 8, 10, 0)
    rows = [(1, start - dt.timedelta(days=7)), (2, start - dt.timedelta(days=7) + dt.timedelta(minutes=10))]
    df = spark.createDataFrame(rows, "id long, date_modified timestamp_ntz")
    got = I.replay_interval(df, "date_modified", "2024-03-08 10:00:00", "2024-03-08 10:10:00")
    assert [r.id for r in got.collect()] == [1]


def test_typed_reader_fails_on_schema_drift(spark, tmp_path):
    from opsflow.sources.tables import PROBES, read_table

    base = str(tmp_path)
    spark.createDataFrame([("d", "x")], "db string, probe_ts string").write.parquet(f"{base}/probes.parquet")
    with pytest.raises(ValueError, match="probe_ts"):
        read_table(spark, base, "probes")
    spark.createDataFrame([("d",)], "db string").write.parquet(f"{base}/p2.parquet")
    with pytest.raises(ValueError, match="missing"):
        read_table(spark, base, "p2", schema=PROBES)
