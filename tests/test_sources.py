"""Database range predicates and file listings (files made up for the test)."""

import datetime as dt
import os

from opsflow.sources.database import key_range_predicates
from opsflow.sources.listing import list_files


def test_key_ranges_tile():
    preds = key_range_predicates("id", 0, 1_000_000, 1_000)
    assert len(preds) == 1000 and preds[0] == "id >= 0 AND id < 1000" and preds[-1].endswith("id < 1000000")
    assert key_range_predicates("id", 5, 5, 10) == []
    assert key_range_predicates("id", 0, 25, 10)[-1] == "id >= 20 AND id < 25"


def test_list_files(spark, tmp_path):
    root = tmp_path / "logs"
    (root / "dag_id=a" / "run").mkdir(parents=True)
    (root / "dag_id=a" / "run" / "attempt=1.log").write_text("x" * 10)
    (root / "top.log").write_text("y")
    rows = {r.path: r.size for r in list_files(spark, str(root), "wk").collect()}
    assert rows == {os.path.join(str(root), "dag_id=a", "run", "attempt=1.log"): 10, os.path.join(str(root), "top.log"): 1}
