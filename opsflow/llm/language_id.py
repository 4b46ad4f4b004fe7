"""Name the language of texts by the rank order of their most frequent character n-grams.

A language's profile lists its most frequent runs of one to three letters, the commonest first. A text gets a profile of its
own, and its distance to a language is how far its n-grams are out of place in that language's list, added up. The nearest
language wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opsflow.llm.packing import pack, unpack

#: N-grams of a profile.
RANKS = 400
#: Characters worked on at once, and distinct n-grams that a task adds up before it passes them on.
SLICE, HELD = 1 << 20, 1 << 21
#: An n-gram packs its characters into this many bits each: 1 for anything that is no letter, else the code point plus 1.
_BITS, _BLANK = np.uint64(21), np.uint64(1)
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def _grams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of a text, packed and in ascending order, and their counts. Case doesn't matter."""
    held = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    before = np.array([_BLANK, _BLANK], np.uint64)  # n-grams over a cut are counted where they end
    for start in range(0, len(text) + 1, SLICE):
        codes = np.frombuffer(text[start:start + SLICE].lower().encode("utf-32-le", "replace"), np.uint32)
        codes = np.where(_letters()[codes], codes + np.uint32(1), _BLANK).astype(np.uint64)
        if start + SLICE > len(text):
            codes = np.append(codes, _BLANK)
        codes = codes[(codes != _BLANK) | (np.r_[before[-1:], codes[:-1]] != _BLANK)]  # blanks in a row count once
        codes = np.r_[before, codes]
        before = codes[-2:]
        letter = codes != _BLANK
        one, middle = codes[2:], codes[1:-1] << _BITS
        two = middle | one
        three = codes[:-2] << _BITS << _BITS | two
        keys, counts = np.unique(np.concatenate([one[letter[2:]], two[letter[2:] | letter[1:-1]], three[letter[1:-1]]]),
                                 return_counts=True)
        held[0].append(keys)
        held[1].append(counts)
    return _added(*held)


def _added(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    if len(keys) <= 2:  # nothing and one part
        return keys[-1], counts[-1]
    distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
    return distinct, np.bincount(place, np.concatenate(counts), len(distinct)).astype(np.int64)


def fit(docs: DataFrame, language: str = "lang", text: str = "text", ranks: int = RANKS) -> DataFrame:
    """Profiles of all languages that ``docs`` name: ``language``, ``gram`` (packed) and ``rank`` from 0.

    Every text counts whole. Rows without language or text teach nothing. Equal counts are ranked by n-gram.
    """
    rows = docs.select(F.col(language).cast("string").alias("language"), F.col(text).cast("string").alias("text")).dropna()
    counts = rows.mapInArrow(_count, "language string, gram long, n long").groupBy("language", "gram").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("language").orderBy(F.desc("n"), "gram"))
    return counts.withColumn("rank", rank - 1).filter(F.col("rank") < ranks).select("language", "gram", "rank")


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: dict[str, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        texts: dict[str, list[str]] = {}
        for language, text in zip(batch["language"].to_pylist(), batch["text"], strict=True):
            texts.setdefault(language, []).append(text.as_py())
        for language, some in texts.items():
            new = _grams("\n".join(some))
            keys, counts = held.get(language, new)
            held[language] = _added([keys[:0], keys, new[0]], [counts[:0], counts, new[1]]) if language in held else new
        if sum(len(keys) for keys, _ in held.values()) > HELD:
            yield from _flushed(held)
            held = {}
    yield from _flushed(held)


def _flushed(held: dict[str, tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    for language, (keys, counts) in held.items():
        yield pa.RecordBatch.from_arrays([pa.array([language] * len(keys), pa.string()), pa.array(keys.view(np.int64)),
                                          pa.array(counts)], ["language", "gram", "n"])


def identify(docs: DataFrame, profiles: DataFrame, text: str = "text", name: str = "language") -> DataFrame:
    """Return ``docs`` plus ``name``, the nearest language, and ``likeness`` (0 to 1), 1 if every n-gram is in its place.

    A null text, one without a letter, and any text where no language was learned is ``und`` with likeness 0. Of equally near
    languages the first by name is taken. Profiles go to every task: 400 numbers a language, so all the world's languages would
    take some 40 MB.
    """
    known = profiles.toPandas()
    languages = sorted(known["language"].unique())
    grams, place = np.unique(known["gram"].to_numpy(np.int64), return_inverse=True)
    size = int(known["rank"].max()) + 1 if len(known) else 1
    ranks = np.full((len(languages), len(grams) + 1), -1, np.int32)  # the last column stands for n-grams of no profile
    ranks[np.searchsorted(languages, known["language"]) if languages else [], place] = known["rank"]
    rows = pack(docs, text, **{name: "''", "likeness": "0d"})
    schema = T.StructType([T.StructField(f.name, f.dataType, True) for f in rows.schema])
    found = rows.mapInArrow(lambda b: _identify(b, name, languages, grams, ranks, size), schema)
    return unpack(found, docs, text, [name, "likeness"])


def _identify(batches: Iterator[pa.RecordBatch], name: str, languages: list[str], grams: np.ndarray, ranks: np.ndarray,
              size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        best, likeness = [], []
        for value in batch["_text"]:
            keys, counts = _grams(value.as_py() or "")
            if not len(keys) or not languages:
                best.append(UNKNOWN)
                likeness.append(0.0)
                continue
            own = keys[np.argsort(-counts, kind="stable")[:size]].view(np.int64)
            at = np.searchsorted(grams, own)
            at[grams[np.minimum(at, len(grams) - 1)] != own] = len(grams)
            there = ranks[:, at]
            out_of_place = np.where(there < 0, size, np.abs(there - np.arange(len(own)))).sum(axis=1)
            best.append(languages[int(out_of_place.argmin())])
            likeness.append(1 - float(out_of_place.min()) / (size * len(own)))
        batch = batch.set_column(batch.schema.get_field_index(name), name, pa.array(best, pa.string()))
        yield batch.set_column(batch.schema.get_field_index("likeness"), "likeness", pa.array(likeness, pa.float64()))
