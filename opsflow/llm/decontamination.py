"""Benchmark decontamination: find benchmark passages in training documents through suffix arrays over the documents.

Each task turns its documents, a few megabytes at a time, into shards: the starts of all words, ordered as suffixes.
Since only matches of at least ``min_words`` words count, suffixes are ordered by their first ``min_words`` words
taken as one symbol. Every suffix of every benchmark item is then found in each shard by binary search, which gives the
places where it matches; matches that follow each other on one diagonal join into the longest verbatim match.
Documents are read once and never shuffled. The benchmark goes to the tasks in blocks of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opsflow.llm import words as W
from opsflow.llm.packing import pack, unpack
from opsflow.session import cut_lineage

#: Benchmark suffixes (16 bytes each) that one pass over the documents carries to every task.
BLOCK_SUFFIXES = 2_000_000

_ITEMS = "length int, key long, item long, place int"


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, min_words: int = 10, text: str = "text",
                            item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Return ``docs`` plus ``n_words``, ``hits`` (covered word ranges) and ``items`` (matching item ids, ascending).

    Words are runs of letters, digits and non-ASCII characters, compared in lower case. An item of fewer than
    ``min_words`` words matches as a whole; one without words never does. ``longest`` is the length in words of the
    longest verbatim match. Null texts have no words; an item without id marks words but is not listed; repeated rows
    are judged alike; with an empty benchmark nothing is hit.
    """
    suffixes = benchmark.select(F.col(item_id).cast("long").alias("item"), F.col(item_text).alias("text")).mapInArrow(
        lambda b: _suffixes(b, min_words), _ITEMS)
    suffixes = cut_lineage(suffixes)
    blocks = max(1, math.ceil(suffixes.count() / BLOCK_SUFFIXES))
    found = pack(docs, text, n_words="0L", longest="0", hits="cast(array() as array<struct<start:int,stop:int>>)",
                 items="cast(array() as array<bigint>)")
    schema = T.StructType([T.StructField(f.name, f.dataType, True) for f in found.schema])
    for block in range(blocks):
        # whole items stay together, so that a match is never cut between blocks
        part = suffixes.filter(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).drop_duplicates().toArrow()
        shared = docs.sparkSession.sparkContext.broadcast(_index(part))
        found = found.mapInArrow(lambda b, shared=shared: _search(b, shared.value), schema)
    return unpack(found, docs, text, ["n_words", "longest", "hits", "items"])


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, min_words: int = 10, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that share no ``min_words`` consecutive words with a benchmark item, with their columns unchanged.

    Shorter items are ignored: a word or two of them stand in most clean documents.
    """
    marked = docs.select(F.struct("*").alias("row"), F.col(text).alias("text"))
    return find_benchmark_passages(marked, benchmark, min_words).filter(F.col("longest") < min_words).select("row.*")


def _suffixes(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    """The searchable suffixes of the items: the hash of their first words, their item and their place in it."""
    for batch in batches:
        ids = batch["item"]
        for table in W.word_tables(batch["text"], W.ALNUM):
            own = ids.slice(table.rows.start, table.rows.stop - table.rows.start)
            for size in np.unique(np.minimum(table.counts, min_words)):
                if size:
                    at, keys = W.row_grams(table, int(size))
                    use = np.minimum(table.counts, min_words)[table.row[at]] == size
                    at, keys = at[use], keys[use]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(at), size, np.int32)), W.longs(keys), own.take(pa.array(table.row[at])),
                         pa.array(table.position[at].astype(np.int32))], ["length", "key", "item", "place"])


def _index(suffixes: pa.Table) -> list[tuple]:
    """For each match length: distinct keys, and for each key the (item, place) pairs that have it."""
    length = suffixes["length"].to_numpy()
    missing = suffixes["item"].is_null().to_numpy()
    item = suffixes["item"].fill_null(0).to_numpy()
    out = []
    for size in np.unique(length):
        use = np.flatnonzero(length == size)
        key = suffixes["key"].to_numpy()[use].view(W.U64)
        order = np.argsort(key, kind="stable")
        use = use[order]
        keys, first = np.unique(key[order], return_index=True)
        out.append((int(size), keys, np.r_[first, len(use)], item[use], missing[use],
                    suffixes["place"].to_numpy()[use]))
    return out


def _search(batches: Iterator[pa.RecordBatch], index: list[tuple]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for table in W.word_tables(batch["_text"], W.ALNUM):
            here = batch.slice(table.rows.start, table.rows.stop - table.rows.start)
            hit = np.zeros(len(table.row), bool)
            longest = here["longest"].to_numpy().copy()
            rows, items = [], []
            for size, keys, first, item, missing, place in index:
                at, hashes = W.row_grams(table, size)
                order = np.argsort(hashes)  # the shard's suffix array
                shard = hashes[order]
                low, high = np.searchsorted(shard, keys, "left"), np.searchsorted(shard, keys, "right")
                known = np.repeat(np.arange(len(keys)), high - low)
                spots = at[order[W.ranges(low, high)]]
                hit |= W.covered(len(hit), spots, spots + size)
                entry = W.ranges(first[known], first[known + 1])
                spot = np.repeat(spots, np.diff(first)[known])
                match = np.lexsort((spot, spot - place[entry], item[entry]))
                entry, spot = entry[match], spot[match]
                cut = np.ones(len(spot), bool)
                cut[1:] = ((np.diff(spot) != 1) | (np.diff(place[entry]) != 1) | (np.diff(item[entry]) != 0)
                           | (np.diff(table.row[spot]) != 0))
                begin = np.flatnonzero(cut)
                extent = np.diff(np.r_[begin, len(spot)]) + size - 1
                np.maximum.at(longest, table.row[spot[begin]], extent.astype(longest.dtype))
                named = ~missing[entry]
                rows.append(table.row[spot[named]])
                items.append(item[entry[named]])
            yield _result(here, table, hit, longest, rows, items)


def _result(here: pa.RecordBatch, table: W.WordTable, hit: np.ndarray, longest: np.ndarray, rows: list,
            items: list) -> pa.RecordBatch:
    """The batch with this block's findings joined to those of earlier blocks."""
    n = len(table.counts)
    old = here["hits"]
    old_row = np.repeat(np.arange(n), old.value_lengths().to_numpy(zero_copy_only=False))
    flat = old.flatten()
    hit |= W.covered(len(hit), table.first[old_row] + flat.field("start").to_numpy(zero_copy_only=False),
                     table.first[old_row] + flat.field("stop").to_numpy(zero_copy_only=False))
    start, stop = W.runs(hit, table.row)
    row = table.row[start] if len(start) else start
    base = table.first[row]
    spans = pa.StructArray.from_arrays([pa.array((start - base).astype(np.int32)), pa.array((stop - base).astype(np.int32))],
                                       ["start", "stop"])
    earlier = here["items"]
    rows.append(np.repeat(np.arange(n), earlier.value_lengths().to_numpy(zero_copy_only=False)))
    items.append(earlier.flatten().to_numpy(zero_copy_only=False))
    pairs = np.unique(np.stack([np.concatenate(rows), np.concatenate(items)]).astype(np.int64), axis=1)
    columns = {"n_words": pa.array(table.counts.astype(np.int64)), "longest": pa.array(longest),
               "hits": pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(n + 1)).astype(np.int32)), spans),
               "items": pa.ListArray.from_arrays(
                   pa.array(np.searchsorted(pairs[0], np.arange(n + 1)).astype(np.int32)), pa.array(pairs[1]))}
    return pa.RecordBatch.from_arrays([columns.get(c, here[c]) for c in here.schema.names], here.schema.names)
