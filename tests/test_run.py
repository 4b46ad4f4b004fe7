"""The command-line runner lists jobs and writes a job's result."""

from opsflow import run
from opsflow.plans.catalog import jobs


def test_catalog_holds_the_jobs():
    names = jobs()
    assert "mirror_sync" in names and "busy_users" in names and "lineage_downstream_closure" in names
    assert "write_session_monitor" not in names and "upsert_with_origin" not in names


def test_runner_writes_result(spark, small_dir, tmp_path):
    out = str(tmp_path / "busy")
    assert run.main(["ledger_daily_totals", small_dir, out]) == 0
    assert spark.read.parquet(out).count() > 0
