"""Line deduplication: of three consecutive lines that occur in several places, only the first place keeps them.

Each run of three lines is hashed, overlapping runs included. Places are ordered by document id and line; a run that also
stands at an earlier place is a repeat, and a line goes when any repeated run covers it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opsflow.llm import words as W
from opsflow.llm.packing import pack, unpack

WINDOW = 3


def remove_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Return ``docs`` without repeated lines, plus ``n_lines`` and ``n_removed`` (long).

    Lines are compared as they are; empty ones are passed over, neither counted nor removed. Null texts stay null, texts of
    fewer than three lines stay whole, rows without id come last, and rows equal in id and text are one place, so each keeps
    the same lines. The order of lines and all other columns are unchanged.
    """
    rows = pack(docs, text, n_lines="0L", n_removed="0L",
                place=f"coalesce(cast(`{doc_id}` as bigint), {(1 << 63) - 1}L)")
    rows = rows.withColumn("row_key", F.xxhash64("place", "_text"))
    order = Window.partitionBy("key").orderBy("place", "row_key", "start")
    runs = rows.select("place", "row_key", "_text").mapInArrow(
        _runs, "key long, place long, row_key long, start int, stop int, later boolean")
    repeats = runs.withColumn("rank", F.dense_rank().over(order)).filter("later OR rank > 1").groupBy("row_key").agg(
        F.collect_set(F.struct("start", "stop")).alias("spans"))
    schema = T.StructType([f for f in rows.schema if f.name not in ("place", "row_key")])
    kept = rows.drop("place").join(repeats, "row_key", "left").mapInArrow(_keep, schema)
    return unpack(kept, docs, text, ["n_lines", "n_removed"])


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each run's first place in a slice, to be compared with other slices, and all later ones, which are repeats already.

    The later ones get keys of their own, so that no key has more rows than there are slices.
    """
    for batch in batches:
        places, keys = batch["place"].to_numpy(), batch["row_key"].to_numpy()
        for table in W.word_tables(batch["_text"], W.LINES):
            at, hashes = W.row_grams(table, WINDOW)
            row = table.row[at]
            place, key, start = places[table.rows][row], keys[table.rows][row], table.position[at]
            order = np.lexsort((start, key, place, hashes))
            hashes, place, key, start = hashes[order], place[order], key[order], start[order]
            new = np.ones(len(order), bool)
            new[1:] = hashes[1:] != hashes[:-1]
            first = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
            later = (place != place[first]) | (key != key[first]) | (start != start[first])
            use = new | later
            own = W.mix(key.view(W.U64) + W.mix(start.astype(W.U64) + W.U64(1)))
            yield pa.RecordBatch.from_arrays(
                [W.longs(np.where(later, own, hashes)[use]), pa.array(place[use]), pa.array(key[use]),
                 pa.array(start[use].astype(np.int32)), pa.array((start[use] + WINDOW).astype(np.int32)), pa.array(later[use])],
                ["key", "place", "row_key", "start", "stop", "later"])


def _keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for table in W.word_tables(batch["_text"], W.LINES):
            here = batch.slice(table.rows.start, table.rows.stop - table.rows.start)
            row, start, stop = W.flat_spans(here["spans"])
            first = table.first[row]
            gone = W.covered(len(table.row), first + start, first + stop)
            line = np.flatnonzero(gone)
            # a line takes all up to the next line with it
            following = np.r_[table.starts[1:], len(table.text)] if len(table.starts) else table.starts
            stop = np.minimum(following[line], table.offsets[1:][table.row[line]])
            take = ~W.covered(len(table.text), table.starts[line], stop)
            sums = np.r_[0, np.cumsum(take)]
            text = W.strings(table.text[take], sums[table.offsets])
            text = pc.if_else(here["_text"].is_null(), pa.scalar(None, pa.string()), text)
            added = {"_text": text, "n_lines": pa.array(table.counts.astype(np.int64)),
                     "n_removed": pa.array(np.bincount(table.row[line], minlength=len(here)).astype(np.int64))}
            names = [n for n in here.schema.names if n not in ("row_key", "spans")]
            yield pa.RecordBatch.from_arrays([added.get(n, here[n]) for n in names], names)
