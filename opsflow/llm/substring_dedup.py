"""Substring deduplication: drop words covered by a long passage that also occurs somewhere else.

A passage of ``window`` words counts as repeated when the same word sequence also starts at any other place of
the corpus. Comparing every window would move one hash per word through the cluster, so candidates come from a
difference cover: residues modulo a period such that any two word positions, shifted by one same small amount,
both land on the cover. Two equal windows therefore share an equal shorter anchor that starts on the cover in both
texts, and only anchors (5 of 21 positions) are counted over the corpus. Windows that contain a repeated anchor are
then extended to their full length and counted themselves, which makes the result exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opsflow.llm import words as W
from opsflow.llm.packing import pack, unpack

#: Every difference modulo PERIOD occurs between two residues of COVER.
PERIOD, COVER = 21, (0, 1, 4, 14, 16)

_VOTES = "key long, row_key long, start int, stop int, n int"


def remove_repeated_passages(docs: DataFrame, window: int = 35, text: str = "text") -> DataFrame:
    """Return ``docs`` with ``text`` reduced to its kept words, joined by one space, plus ``n_words``, ``n_removed``.

    Words are runs of anything but ASCII white space. All occurrences of a repeated passage go, the first one too,
    and windows are judged on the input. A null text has no words and becomes empty, a text of fewer than ``window``
    words keeps them all, rows that occur twice repeat each other, and an empty table stays empty. Other columns pass
    unchanged, whatever their names, except that columns called like the two added ones are replaced.
    """
    if window < PERIOD + 4:
        raise ValueError(f"window must be at least {PERIOD + 4} words")
    anchor = window - PERIOD + 1
    keyed = pack(docs, text).withColumn("row_key", F.xxhash64("_text"))  # equal texts share every decision
    anchors = _repeated(keyed.select("row_key", "_text").mapInArrow(lambda b: _anchor_votes(b, anchor), _VOTES))
    # both joins ask for the same columns, so that the texts move through the cluster once
    passages = _repeated(keyed.join(anchors, "row_key").mapInArrow(lambda b: _window_votes(b, window, anchor), _VOTES))
    schema = keyed.select("_row", "_text", F.lit(0).cast("long").alias("n_words"),
                          F.lit(0).cast("long").alias("n_removed")).schema
    kept = keyed.join(passages, "row_key", "left").mapInArrow(lambda b: _keep(b, window), schema)
    return unpack(kept, docs, text, ["n_words", "n_removed"])


def _repeated(votes: DataFrame) -> DataFrame:
    """Spans whose key gets more than one vote, as one sorted list for each row key."""
    total = F.sum("n").over(Window.partitionBy("key"))
    return (votes.withColumn("total", total).filter("total > 1 AND row_key IS NOT NULL")
            .groupBy("row_key").agg(F.collect_set(F.struct("start", "stop")).alias("spans")))


def _votes(table: W.WordTable, row_keys: np.ndarray, at: np.ndarray, hashes: np.ndarray) -> pa.RecordBatch:
    """One vote for each span, with what already repeats inside this slice settled here.

    A span seen once is sent with its place. Spans seen several times are sent as merged runs under keys of their own
    with two votes, and once more without a place to tell other slices; a passage that a third of the corpus shares
    costs one row a slice, not one a document.
    """
    _, place, count = np.unique(hashes, return_inverse=True, return_counts=True)
    often = count[place] > 1
    once = ~often
    marked = np.zeros(len(table.row), bool)
    marked[at[often]] = True
    start, stop = W.runs(marked, table.row)
    told = np.unique(hashes[often])
    position = table.position
    own = W.mix(row_keys[table.row[start]].astype(W.U64) * W.U64(31) + W.mix(start.astype(W.U64) + W.U64(7)))
    rows = np.concatenate([row_keys[table.row[at[once]]], row_keys[table.row[start]], np.zeros(len(told), np.int64)])
    missing = np.arange(len(rows)) >= len(rows) - len(told)
    zeros = np.zeros(len(told), np.int32)
    first = position[at[once]]
    begin = position[start] if len(start) else start
    return pa.RecordBatch.from_arrays([
        W.longs(np.concatenate([hashes[once], own, told])), pa.array(rows, pa.int64(), mask=missing),
        pa.array(np.concatenate([first, begin, zeros]).astype(np.int32)),
        pa.array(np.concatenate([first + 1, begin + stop - start, zeros]).astype(np.int32)),
        pa.array(np.repeat(np.array([1, 2], np.int32), [once.sum(), len(start) + len(told)]))],
        ["key", "row_key", "start", "stop", "n"])


def _anchor_votes(batches: Iterator[pa.RecordBatch], anchor: int) -> Iterator[pa.RecordBatch]:
    on_cover = np.isin(np.arange(PERIOD), COVER)
    for batch in batches:
        keys = batch["row_key"].to_numpy()
        for table in W.word_tables(batch["_text"], W.PLAIN):
            at, hashes = W.row_grams(table, anchor)
            use = on_cover[table.position[at] % PERIOD]
            yield _votes(table, keys[table.rows], at[use], hashes[use])


def _window_votes(batches: Iterator[pa.RecordBatch], window: int, anchor: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = batch["row_key"].to_numpy()
        for table in W.word_tables(batch["_text"], W.PLAIN):
            row, start, stop = W.flat_spans(batch["spans"][table.rows.start:table.rows.stop])
            first, last = table.first[row], table.first[row + 1]
            # a window starting in [anchor - (window - anchor), anchor] contains the anchor
            near = W.covered(len(table.row), np.maximum(first, first + start + anchor - window),
                             np.minimum(last, first + stop))
            at, hashes = W.row_grams(table, window)
            use = near[at]
            yield _votes(table, keys[table.rows], at[use], hashes[use])


def _keep(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for table in W.word_tables(batch["_text"], W.PLAIN):
            row, start, stop = W.flat_spans(batch["spans"][table.rows.start:table.rows.stop])
            first = table.first[row]
            gone = W.covered(len(table.row), first + start, first + stop + window - 1)
            kept = np.flatnonzero(~gone)
            text, offsets = join_words(table, kept)
            removed = np.bincount(table.row[gone], minlength=len(table.counts))
            yield pa.RecordBatch.from_arrays(
                [batch["_row"].slice(table.rows.start, table.rows.stop - table.rows.start), W.strings(text, offsets),
                 pa.array(table.counts.astype(np.int64)), pa.array(removed.astype(np.int64))],
                ["_row", "_text", "n_words", "n_removed"])


def join_words(table: W.WordTable, kept: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of each row's kept words, joined by one space."""
    starts, ends, row = table.starts[kept], table.ends[kept].copy(), table.row[kept]
    followed = np.zeros(len(kept), bool)
    followed[:-1] = row[1:] == row[:-1]
    blank = ends[followed]  # a later word of the row exists, so this byte is a separator
    text = table.text.copy()
    text[blank] = 32
    ends[followed] += 1
    take = W.covered(len(text), starts, ends)
    sums = np.zeros(len(text) + 1, np.int64)
    np.cumsum(take, out=sums[1:])
    return text[take], sums[table.offsets]
