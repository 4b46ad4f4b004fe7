"""Text quality: a sparse ensemble of rules over text statistics.

Shallow trees are grown on statistics of labelled texts. Every path in them is a rule, a conjunction of bounds on
statistics. A logistic regression with an L1 penalty weighs the rules and drops most. What remains is compiled into one
Spark column expression, so scoring runs without the learning library, and a score can be explained by its rules.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opsflow.llm import words as W
from opsflow.llm.packing import pack, unpack
from opsflow.session import cut_lineage

STATISTICS = ("words", "word_length", "distinct_words", "repeated_words", "repeated_passages", "upper", "digits",
              "symbols", "marks", "blanks", "lines", "short_words", "long_words", "marked_words")
TREES, DEPTH, PENALTY = 20, 3, 0.001

Rule = tuple[tuple[int, bool, float], ...]


@dataclass
class QualityModel:
    """Log-odds of label 1: an intercept and the weight of each rule that holds."""

    intercept: float
    rules: dict[Rule, float]

    def score(self, statistics: str = "statistics") -> Column:
        total = F.lit(self.intercept)
        for rule, weight in self.rules.items():
            total = total + F.when(holds(rule, statistics), F.lit(weight)).otherwise(F.lit(0.0))
        return 1 / (1 + F.exp(-total))


def holds(rule: Rule, statistics: str = "statistics") -> Column:
    """The rule as a condition on the statistics column."""
    out = F.lit(True)
    for index, at_most, bound in rule:
        value = F.col(statistics)[STATISTICS[index]]
        out = out & ((value <= bound) if at_most else (value > bound))
    return out


def add_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Return ``docs`` plus ``statistics``, a struct of doubles. All are 0 for null and empty texts."""
    fields = ", ".join(f"'{s}', 0D" for s in STATISTICS)
    rows = pack(docs, text, statistics=f"named_struct({fields})")
    schema = T.StructType([T.StructField(f.name, f.dataType, True) for f in rows.schema])
    return unpack(rows.mapInArrow(_statistics, schema), docs, text, ["statistics"])


def fit(sample: DataFrame) -> QualityModel:
    """Learn from ``text`` and ``label`` (0 or 1). With labels of one kind only, every score is near that label."""
    data = cut_lineage(add_statistics(sample.select("text", F.col("label").cast("double").alias("label"))).select(
        "label", "statistics"))
    seen = {r.label: r["count"] for r in data.groupBy("label").count().collect()}
    share = (seen.get(1.0, 0) + 0.5) / (sum(seen.values()) + 1)
    if len(seen) < 2:
        return QualityModel(float(np.log(share / (1 - share))), {})
    flat = data.select("label", *[F.col("statistics")[s].alias(s) for s in STATISTICS])
    vectors = VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(flat)
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, maxBins=64, minInstancesPerNode=5, seed=1).fit(vectors)
    rules = tree_rules(forest.toDebugString)
    if not rules:
        return QualityModel(float(np.log(share / (1 - share))), {})
    marked = data.select("label", *[holds(r).cast("double").alias(f"r{i}") for i, r in enumerate(rules)])
    marked = VectorAssembler(inputCols=[f"r{i}" for i in range(len(rules))], outputCol="features").transform(marked)
    fitted = LogisticRegression(regParam=PENALTY, elasticNetParam=1.0, maxIter=60, standardization=False).fit(marked)
    weights = fitted.coefficients.toArray()
    return QualityModel(float(fitted.intercept), {r: float(w) for r, w in zip(rules, weights, strict=True) if w})


def tree_rules(trees: str) -> list[Rule]:
    """Every distinct path from a root, from the printed form of the trees."""
    rules: dict[Rule, None] = {}
    path: list[tuple[int, tuple[int, bool, float]]] = []
    for line in trees.splitlines():
        if re.match(r"\s*Tree ", line):
            path = []
        if m := re.match(r"(\s*)(?:If|Else) \(feature (\d+) (<=|>) ([-\d.E]+)\)", line):
            depth = len(m[1])
            path = [p for p in path if p[0] < depth] + [(depth, (int(m[2]), m[3] == "<=", float(m[4])))]
            rules[tuple(sorted(p[1] for p in path))] = None
    return list(rules)


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = {"upper": np.arange(65, 91), "digits": np.arange(48, 58), "blanks": np.array(list(W.BLANKS)),
             "lines": np.array([10]), "marks": np.array(list(b".,;:'\"!?-()")),
             "symbols": np.array(list(b"#$%&*+/<=>@[\\]^_`{|}~"))}
    class_of = np.zeros(256, np.uint8)
    for i, name in enumerate(("upper", "digits", "blanks", "marks", "symbols"), 1):
        class_of[kinds[name]] = i
    for batch in batches:
        parts = []
        for table in W.word_tables(batch["_text"], W.PLAIN):
            n, words = len(table.counts), np.maximum(table.counts, 1)
            size = np.maximum(np.diff(table.offsets), 1)
            text_row = np.repeat(np.arange(n), np.diff(table.offsets))
            share = np.bincount(text_row * 6 + class_of[table.text], minlength=6 * n).reshape(n, 6) / size[:, None]
            lines = np.bincount(text_row[table.text == 10], minlength=n)
            length = table.ends - table.starts
            last = class_of[table.text[table.ends - 1]] if len(length) else np.zeros(0, np.uint8)
            per_word = lambda mask, row=table.row, n=n, words=words: np.bincount(row[mask], minlength=n) / words
            same = np.zeros(len(length), bool)
            same[1:] = (table.hashes[1:] == table.hashes[:-1]) & (table.row[1:] == table.row[:-1])
            at, runs = W.row_grams(table, 5)
            parts.append(np.stack([
                table.counts, np.bincount(table.row, length, n) / words, _distinct(table.hashes, table.row, n) / words,
                per_word(same), 1 - (_distinct(runs, table.row[at], n) + 1) / (np.bincount(table.row[at], minlength=n) + 1),
                share[:, 1], share[:, 2], share[:, 5], share[:, 4], share[:, 3], lines / words, per_word(length <= 2),
                per_word(length > 12), per_word(last == 5)]).astype(np.float64))
        values = np.concatenate(parts, axis=1) if parts else np.zeros((len(STATISTICS), 0))
        column = pa.StructArray.from_arrays([pa.array(v) for v in values], list(STATISTICS))
        yield batch.set_column(batch.schema.get_field_index("statistics"), "statistics", column)


def _distinct(hashes: np.ndarray, row: np.ndarray, n: int) -> np.ndarray:
    """Distinct hashes in each row."""
    _, at = np.unique(W.mix(hashes + row.astype(W.U64)), return_index=True)
    return np.bincount(row[at], minlength=n)
