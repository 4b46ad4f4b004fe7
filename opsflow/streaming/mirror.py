"""Continuous mirror: keep a target equal to the newest version of every key of a change stream.

Each micro-batch is reduced to the newest version per key, merged into only the key ranges it touches and
published with the advanced cursor in one store commit that also records the micro-batch id. A replayed
micro-batch (after a failure between commit and checkpoint) finds its id already committed and changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from opsflow.sources import ranges, store

OLDEST = "0001-01-01 00:00:00"


def newest_versions(rows: DataFrame, key: str, change_col: str) -> DataFrame:
    """One row per key: the version with the greatest change time (a null time counts as the oldest)."""
    order = F.coalesce(F.col(change_col), F.lit(OLDEST).cast("timestamp_ntz"))
    cols = [c for c in rows.columns]
    return rows.groupBy(key).agg(F.max_by(F.struct(*cols), order).alias("_v")).select("_v.*")


def mirror_stream(changes: DataFrame, store_root: str, checkpoint: str, key: str = "id",
                  change_col: str = "date_modified", range_rows: int = ranges.RANGE_ROWS, once: bool = True) -> StreamingQuery:
    """Start the continuous mirror of ``changes`` into the versioned store at ``store_root``."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if store.meta(spark, store_root).get("batch_id", -1) >= batch_id:
            return
        newest = newest_versions(batch, key, change_col).persist()
        marks = newest.agg(F.max(key).alias("max_key"), F.max(change_col).alias("max_change"))
        if store.has_part(spark, store_root, "cursor"):
            prev = store.read(spark, store_root, "cursor")
            marks = marks.unionByName(prev).agg(F.max("max_key").alias("max_key"), F.max("max_change").alias("max_change"))
        ranges.merge(spark, store_root, newest, key, lambda old, new: newest_versions(old.unionByName(new), key, change_col),
                     {"cursor": marks}, {"batch_id": batch_id}, range_rows)
        newest.unpersist()

    writer = changes.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
    if once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_mirror(spark: SparkSession, store_root: str) -> DataFrame | None:
    return ranges.read(spark, store_root)
