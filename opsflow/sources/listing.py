"""File listings as a table: path, size and change time of everything below a folder.

:func:`list_tree` also lists folders and empty files, as the clean-up of log folders needs. :func:`list_files` is Spark's own listing:
it reaches every file system that Spark does, but leaves out folders, empty files, and names starting with ``_`` or ``.``.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsflow.session import cut_lineage


def list_tree(spark: SparkSession, root: str, host: str = "local", tasks: int = 200) -> DataFrame:
    """Inventory rows ``(host, path, is_dir, size, mtime)`` for all files and folders below ``root``, without ``root`` itself.

    Folders are listed level by level, those of one level spread over up to ``tasks`` tasks. ``root`` is a path that every executor
    can read, or a URI of a store that Arrow knows (such as ``s3://`` or ``hdfs://``). Folders have no size; times are UTC. An entry that
    goes while the listing runs may or may not be listed.
    """
    found = []
    folders = spark.createDataFrame([(root.rstrip("/"),)], "path string")
    while not folders.isEmpty():
        level = cut_lineage(folders.repartition(tasks, "path").mapInArrow(
            lambda batches: _entries(batches, root), "path string, is_dir boolean, size long, mtime timestamp_ntz"))
        found.append(level)
        folders = level.where("is_dir").select("path")
    entries = found[0]
    for level in found[1:]:
        entries = entries.unionByName(level)
    return entries.select(F.lit(host).alias("host"), *entries.columns)


def _entries(batches: Iterator[pa.RecordBatch], root: str) -> Iterator[pa.RecordBatch]:
    """What the given folders hold."""
    from pyarrow import fs

    store, _ = fs.FileSystem.from_uri(root)
    for batch in batches:
        for folder in batch["path"].to_pylist():
            listed = store.get_file_info(fs.FileSelector(folder.partition("://")[2] or folder, allow_not_found=True))
            if listed:
                is_dir = [entry.type == fs.FileType.Directory for entry in listed]
                yield pa.RecordBatch.from_arrays([
                    pa.array([entry.path for entry in listed]), pa.array(is_dir),
                    pa.array([None if folder else entry.size for entry, folder in zip(listed, is_dir, strict=True)], pa.int64()),
                    pa.array([entry.mtime.replace(tzinfo=None) for entry in listed], pa.timestamp("us"))], ["path", "is_dir", "size", "mtime"])


def list_files(spark: SparkSession, root: str, host: str = "local", glob: str | None = None) -> DataFrame:
    """Inventory rows ``(host, path, is_dir, size, mtime)`` for the files below ``root``."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    listed = reader.load(root).select("path", "length", "modificationTime")
    return listed.select(
        F.lit(host).alias("host"),
        F.regexp_replace("path", "^file:", "").alias("path"),
        F.lit(False).alias("is_dir"),
        F.col("length").alias("size"),
        F.col("modificationTime").cast("timestamp_ntz").alias("mtime"),
    )
