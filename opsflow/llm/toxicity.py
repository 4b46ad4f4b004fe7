"""Toxic passages: maximum-scoring segments over word log-odds, judged by extreme-value statistics.

Learning counts in how many toxic and clean texts each word occurs. Log-odds with an informative Dirichlet prior (half a
text, and the word's share in all texts) give every word a score, and only words that occur in toxic texts far more often
than chance explains keep it; any other word costs a small constant. One linear scan per text finds all maximal scoring
passages, also weaker ones after a stronger one. High sums also arise by chance, more of them in longer texts, so clean texts
set apart calibrate the tail: sums above a threshold fall off exponentially, which gives the number expected by chance. Bayes'
rule turns that and the share of toxic texts into a probability.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opsflow.llm import words as W
from opsflow.llm.packing import pack, unpack

#: Labelled texts that one model learns from at most, which also bounds the words it knows.
SAMPLE_ROWS = 40_000
#: Weight of the words' shares in the prior, in texts; least log-odds and evidence (log-likelihood ratio against an equal
#: share in both kinds) of a scoring word; cost of any other word; least sum of a passage.
PRIOR, LEAST_SCORE, LEAST_EVIDENCE, COST, TAIL = 10.0, 3.5, 3.0, 0.02, 3.5


@dataclass
class ToxicityModel:
    """Word hashes in ascending order with their scores, the share of toxic texts, and the tail of chance passages: how many
    a word of clean text brings at TAIL, and their decay; and the ascending peaks of toxic texts at even steps of rank."""

    terms: np.ndarray
    scores: np.ndarray
    share: float
    rate: float
    decay: float
    peaks: tuple[float, ...] = ()

    def probability(self, words: int, peak: float) -> float:
        """That a text of so many words with this highest peak is toxic."""
        chance = -math.expm1(-words * self.rate * math.exp(-self.decay * (peak - TAIL)))
        toxic = self.share * (bisect_right(self.peaks, peak) + 0.5) / (len(self.peaks) + 0.5)
        return toxic / (toxic + (1 - self.share) * chance)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int = SAMPLE_ROWS) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` of at most ``rows`` labelled documents, picked by a hash of their id.

    The picked labels are few enough to go to every task, so documents are filtered where they are read.
    """
    picked = labels.filter(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).select(
        "doc_id", F.col(label).alias("label")).dropDuplicates(["doc_id"]).orderBy(
            F.xxhash64("doc_id"), "doc_id").limit(rows)
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")


def fit(sample: DataFrame) -> ToxicityModel:
    """Learn from ``text`` and ``label`` (1 toxic, 0 clean). Without examples of both kinds no word scores."""
    part = F.pmod(F.xxhash64("text", F.lit(1)), F.lit(4))
    learn, judge = sample.filter(part > 0), sample.filter(part == 0)
    seen = learn.groupBy("label").count().collect()
    toxic, clean = (sum(r["count"] for r in seen if r.label == k) for k in (1, 0))
    if not toxic or not clean:
        return ToxicityModel(np.zeros(0, W.U64), np.zeros(0), 0.5, 1.0, 1.0)
    counts = learn.select("text", "label").mapInArrow(_text_counts, "term long, toxic long, clean long").groupBy(
        "term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    share = (F.col("toxic") + F.col("clean")) / (toxic + clean)
    a, b = F.col("toxic") + 0.5 + share * PRIOR, F.col("clean") + 0.5 + share * PRIOR
    expected = share * toxic
    evidence = F.col("toxic") * F.log(F.col("toxic") / expected) - (F.col("toxic") - expected)
    terms = counts.filter("toxic > 0").select(
        "term", F.log(a / (toxic + PRIOR)).alias("bad"), F.log(b / (clean + PRIOR)).alias("good"), evidence.alias("evidence"))
    terms = terms.withColumn("score", F.col("bad") - F.col("good")).filter(
        (F.col("score") >= LEAST_SCORE) & (F.col("evidence") >= LEAST_EVIDENCE)).toArrow()
    keys = terms["term"].to_numpy().view(W.U64)
    order = np.argsort(keys)
    model = ToxicityModel(keys[order], terms["score"].to_numpy()[order], toxic / (toxic + clean), 1.0, 1.0)
    is_clean, scores = F.col("label") == 0, F.transform("passages", lambda p: p["score"])
    tail = find_passages(judge.select("text", "label"), model).select(
        F.sum(F.when(is_clean, F.col("n_words"))).alias("words"), F.sum(F.when(is_clean, F.size("passages"))).alias("n"),
        F.sum(F.when(is_clean, F.aggregate(scores, F.lit(0.0), lambda s, p: s + p - TAIL))).alias("excess"),
        F.percentile_approx(F.when(~is_clean, F.array_max(scores)), [i / 100 for i in range(1, 101)]).alias("peaks")).first()
    n = tail.n or 0
    return replace(model, rate=(n + 1) / ((tail.words or 0) + 1), decay=(n + 1) / ((tail.excess or 0) + 1),
                   peaks=tuple(tail.peaks or ()))


def find_passages(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Return ``docs`` plus ``n_words``, ``passages`` (word range and score of each toxic one) and ``toxicity``.

    ``toxicity`` is the probability, 0 to 1, that the text's worst passage is no product of chance. Words are
    runs of letters in lower case. Null and empty texts have no words, no passages and toxicity 0.
    """
    rows = pack(docs, text, n_words="0L", toxicity="0D",
                passages="cast(array() as array<struct<start:int,stop:int,score:double>>)")
    schema = T.StructType([T.StructField(f.name, f.dataType, True) for f in rows.schema])
    return unpack(rows.mapInArrow(lambda b: _scan(b, model), schema), docs, text, ["n_words", "passages", "toxicity"])


def _text_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and clean texts of a slice each word occurs."""
    for batch in batches:
        toxic = batch["label"].to_numpy() == 1
        for table in W.word_tables(batch["text"], W.LETTERS):
            # one entry for each word and row: the pair is told by a hash of both
            _, at = np.unique(W.mix(table.hashes + table.row.astype(W.U64)), return_index=True)
            terms, place = np.unique(table.hashes[at], return_inverse=True)
            bad = np.bincount(place, weights=toxic[table.rows][table.row[at]], minlength=len(terms)).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [W.longs(terms), pa.array(bad), pa.array(np.bincount(place, minlength=len(terms)) - bad)],
                ["term", "toxic", "clean"])


def _scan(batches: Iterator[pa.RecordBatch], model: ToxicityModel) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32()), ("score", pa.float64())]))
    for batch in batches:
        words, found, toxicity = [], [], []
        for table in W.word_tables(batch["_text"], W.LETTERS):
            if len(model.terms):
                near = np.minimum(np.searchsorted(model.terms, table.hashes), len(model.terms) - 1)
                hit = np.flatnonzero(model.terms[near] == table.hashes)
                scores = model.scores[near[hit]]
            else:
                hit, scores = np.zeros(0, np.int64), np.zeros(0)
            bounds = np.searchsorted(hit, table.first)
            places = table.position[hit]
            for n, lo, hi in zip(table.counts.tolist(), bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                spans = segments(places[lo:hi].tolist(), scores[lo:hi].tolist()) if hi > lo else []
                worst = max((s["score"] for s in spans), default=None)
                words.append(n)
                found.append(spans)
                toxicity.append(0.0 if worst is None else model.probability(n, worst))
        added = {"n_words": pa.array(words, pa.int64()), "passages": pa.array(found, kind),
                 "toxicity": pa.array(toxicity, pa.float64())}
        yield pa.RecordBatch.from_arrays([added.get(c, batch[c]) for c in batch.schema.names], batch.schema.names)


def segments(places: list[int], scores: list[float]) -> list[dict]:
    """All maximal scoring passages (Ruzzo and Tompa) with a sum above TAIL, from the scored words in order.

    Every word between scored ones costs COST. No passage can be lengthened or cut to a higher sum, and none overlap.
    """
    out, found = [], []  # found: start, stop, running sum before and after, nearest earlier one with a lower sum before
    total, last = 0.0, -1
    for place, score in zip(places, scores, strict=True):
        total -= COST * (place - last - 1)
        if total <= 0:  # what came before can only lower the sum of a later passage
            out += found
            found, total = [], 0.0
        start, before, total, last = place, total, total + score, place
        near = len(found) - 1
        while near >= 0:
            first, _, low, high, link = found[near]
            if low < before:
                if high >= total:
                    break
                start, before = first, low
                del found[near:]
            near = link
        found.append((start, place + 1, before, total, near))
    return [{"start": start, "stop": stop, "score": after - before} for start, stop, before, after, _ in out + found
            if after - before > TAIL]
