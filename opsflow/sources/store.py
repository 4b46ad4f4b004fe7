"""A small versioned table store on files: each commit writes new folders and then publishes them.

Publishing renames one complete pointer file to the next free number, and readers take the highest number. So on any file
system they see the old version or the new one, never a mix or none, and a job that dies before publishing changes nothing.
One writer per table, as for a scheduled job.
A table is a set of named parts (for example mirrored tables and their cursor rows); a commit writes only the
parts it changes and publishes a pointer naming the current folder of every part, so parts committed together
appear together. Every part has two places that take turns: a new version overwrites the one before the last, so a table that is
rewritten for ever takes up twice its size at most, and a reader has the time between two commits to finish.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

POINTER = "_CURRENT"
PLACES = ("a", "b")


def _next_place(folder: str | None) -> str:
    """Where the next version of a part goes, given the folder of the published one."""
    return PLACES[folder is not None and folder.startswith(f"{PLACES[0]}/")]


def _fs(spark: SparkSession, root: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(root)
    return path.getFileSystem(conf), jvm


def _pointer(spark: SparkSession, root: str) -> dict | None:
    fs, jvm = _fs(spark, root)
    published = fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{root}/{POINTER}-*"))
    if not published:
        return None
    stream = fs.open(max((p.getPath() for p in published), key=lambda path: path.getName()))
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        return json.loads(reader.readLine())
    finally:
        stream.close()


def current_version(spark: SparkSession, root: str) -> str | None:
    """The published version of the table at ``root``, or None when nothing is published."""
    pointer = _pointer(spark, root)
    return None if pointer is None else pointer["version"]


def parts(spark: SparkSession, root: str) -> dict[str, str]:
    """Published part names and their folders relative to ``root``."""
    pointer = _pointer(spark, root)
    return {} if pointer is None else dict(pointer["parts"])


def has_part(spark: SparkSession, root: str, part: str) -> bool:
    return part in parts(spark, root)


def exists(spark: SparkSession, root: str) -> bool:
    return current_version(spark, root) is not None


def read(spark: SparkSession, root: str, part: str = "data") -> DataFrame:
    folders = parts(spark, root)
    if part not in folders:
        raise FileNotFoundError(f"no published part {part!r} at {root}")
    return spark.read.parquet(f"{root}/{folders[part]}")


def meta(spark: SparkSession, root: str) -> dict:
    """Small facts published with the last commit (for example the last committed micro-batch id)."""
    pointer = _pointer(spark, root)
    return {} if pointer is None else dict(pointer.get("meta", {}))


@contextmanager
def staging(spark: SparkSession, root: str) -> Iterator[str]:
    """A new folder below ``root`` for data that only this run needs; it is removed when the block ends."""
    fs, jvm = _fs(spark, root)
    path = f"{root}/_staging/{uuid.uuid4().hex}"
    try:
        yield path
    finally:
        fs.delete(jvm.org.apache.hadoop.fs.Path(path), True)


def commit(
    spark: SparkSession,
    root: str,
    changed: dict[str, DataFrame],
    partitioned: list[tuple[str, DataFrame, str, list]] | None = None,
    meta_values: dict | None = None,
    dropped: Iterable[str] = (),
) -> str:
    """Write the changed parts beside the published ones, then publish all parts in one atomic step.

    Each ``(prefix, df, column, values)`` in ``partitioned`` writes ``df``, split by ``column``, and publishes each listed value
    as its own part ``<prefix>column=value``; values not listed keep their earlier folders, so a commit rewrites only what it
    touches. ``df`` has rows for every listed value and for no other. Parts named in ``dropped`` are published no more.
    """
    version = f"v-{uuid.uuid4().hex}"
    before = _pointer(spark, root) or {"number": 0, "parts": {}, "meta": {}}
    folders, number = {k: v for k, v in before["parts"].items() if k not in set(dropped)}, before["number"] + 1
    fs, jvm = _fs(spark, root)
    Path = jvm.org.apache.hadoop.fs.Path
    for name, df in changed.items():
        folder = f"{_next_place(before['parts'].get(name))}/{name}"
        df.write.mode("overwrite").parquet(f"{root}/{folder}")
        folders[name] = folder
    for prefix, df, column, values in partitioned or []:
        places = {v: _next_place(before["parts"].get(f"{prefix}{column}={v}")) for v in values}
        for place in sorted(set(places.values())):
            some = [v for v in places if places[v] == place]
            rows = df if len(some) == len(places) else df.where(F.col(column).isin(some))
            folder = f"{place}/{prefix}split"
            if len(some) == 1:  # nothing to split, so the rows are written where they are
                rows.drop(column).write.mode("overwrite").parquet(f"{root}/{folder}/{column}={some[0]}")
            else:
                rows.hint("rebalance", column).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
                    column).parquet(f"{root}/{folder}")
            folders |= {f"{prefix}{column}={v}": f"{folder}/{column}={v}" for v in some}
    tmp = Path(f"{root}/_pointer-{uuid.uuid4().hex}")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(json.dumps({
            "version": version, "number": number, "parts": folders, "meta": meta_values or before["meta"]}) + "\n", "utf-8"))
    finally:
        out.close()
    if not fs.rename(tmp, Path(f"{root}/{POINTER}-{number:012d}")):
        raise RuntimeError(f"another writer published at {root}; this commit changed nothing")
    return version


def read_parts(spark: SparkSession, root: str, prefix: str, schema=None, names: set[str] | None = None
               ) -> DataFrame | None:
    """Published parts whose name starts with ``prefix`` (and is in ``names`` when given), read as one
    DataFrame; None when there are none."""
    paths = [f"{root}/{folder}" for name, folder in sorted(parts(spark, root).items())
             if name.startswith(prefix) and (names is None or name in names)]
    if not paths:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(*paths)


def replace_table(spark: SparkSession, root: str, df: DataFrame) -> str:
    """Create or replace the table at ``root`` with ``df`` in one step."""
    return commit(spark, root, {"data": df})
