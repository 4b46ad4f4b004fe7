"""Language identification: profiles against a plain count, and accuracy on texts that were held out."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from opsflow.llm import language_id, queries

SCHEMA = "id long, lang string, text string, likeness string"


def grams(text):
    letters = "".join(c if c.isalpha() else " " for c in text.lower())
    line = " " + " ".join(letters.split()) + " "
    return Counter(g for n in (1, 2, 3) for i in range(len(line) - n + 1) if (g := line[i:i + n]).strip()
                   and not (n == 3 and g[1] == " "))


def packed(gram):
    return sum((1 if c == " " else ord(c) + 1) << 21 * i for i, c in enumerate(reversed(gram)))


def test_profiles_hold_the_most_frequent_grams(spark):
    long = "ab c" * 600_000  # longer than what is worked on at once
    texts = ["The cat, the hat.", "THE  end\n\nis 7 nigh", "", None, "…"]
    rows = [(i, "en", t, "x") for i, t in enumerate(texts)] + [(9, None, "le chat", "x"), (10, "fr", "élan  ", "x"),
                                                                      (11, "xx", long, "x")]
    got = language_id.fit(spark.createDataFrame(rows, SCHEMA), ranks=20).collect()
    for lang, text in (("en", "\n".join(t for t in texts if t)), ("fr", "élan"), ("xx", long)):
        want = sorted(grams(text).items(), key=lambda g: (-g[1], packed(g[0])))[:20]
        assert [r.gram for r in sorted(got, key=lambda r: r.rank) if r.language == lang] == [packed(g) for g, _ in want]


def test_odd_texts(spark):
    docs = spark.createDataFrame([(1, "en", "the cat and the dog", "x"), (2, "de", "der Hund und die Katze", "x")], SCHEMA)
    odd = [(1, "?", "the dog and the cat", "x"), (2, "?", "die Katze und der Hund", "x"), (3, "?", None, "x"), (4, "?", " 12 !", "x"),
           (5, "?", "the dog " * 400_000, "x"), (5, "?", "", None)]
    table = spark.createDataFrame(odd, SCHEMA)
    found = language_id.identify(table, language_id.fit(docs), name="lang")
    assert found.columns == ["id", "text", "lang", "likeness"]
    assert [(r.id, r.lang) for r in found.orderBy("id", "text").select("id", "lang").collect()] == [
        (1, "en"), (2, "de"), (3, "und"), (4, "und"), (5, "und"), (5, "en")]
    none = language_id.fit(docs.limit(0))
    assert {(r.language, r.likeness) for r in language_id.identify(table, none).collect()} == {("und", 0.0)}
    assert language_id.identify(table.limit(0), language_id.fit(docs)).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_held_out_documents_are_told_apart(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    found = queries.document_languages(spark, folder).join(spark.read.parquet(f"{folder}/documents.parquet"), "doc_id")
    right = found.filter("held_out AND lang IS NOT NULL AND lang_pred != 'und'").agg(
        F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right >= 0.97
