"""Every batch job by name, for the command-line runner."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from opsflow.plans import access, files, hosts, ledger, lineage, mirror, probes, retention, sessions

Job = Callable[[SparkSession, str], DataFrame]


def jobs() -> dict[str, Job]:
    modules = (access, files, hosts, ledger, lineage, mirror, probes, retention, sessions)
    out: dict[str, Job] = {}
    for module in modules:
        for name, fn in vars(module).items():
            if not inspect.isfunction(fn) or fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            if list(inspect.signature(fn).parameters)[:2] == ["spark", "base_dir"]:
                out[name] = fn
    return dict(sorted(out.items()))
