"""The corpus queries and the pipeline as a whole against brute force, on a small corpus made up here."""

import hashlib
import os
import random
import re
from collections import Counter

import pytest

import corpus_pipeline
from opsflow.llm import queries

TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "benchmark": "item_id long, text string",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
}


def words(n, seed, of=3000):
    pick = random.Random(seed)
    return [f"W{pick.randrange(of)}" for _ in range(n)]


def write(spark, folder, rows):
    for name, schema in TABLES.items():
        spark.createDataFrame(rows.get(name, []), schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def corpus():
    base, passage, item = words(120, 1), words(40, 2), words(25, 3)
    near = base.copy()
    near[60] = "new"
    texts = [" ".join(base), " ".join(base), " ".join(near), " ".join(words(50, 4) + passage), " ".join(passage + words(30, 5)), None, "",
             " \n ", "one two", "ONE two", " ".join(words(40, 6) + [w.lower() for w in item[3:18]] + words(9, 7)), "Été, ñandú!  日本語",
             "so " * 80]
    texts += [" ".join(words(90, 100 + i)) for i in range(40)]
    docs = [(i, t, "en", None, len(t or "")) for i, t in enumerate(texts)]
    items = [(9, " ".join(item)), (10, " - ".join(item[2:14])), (1, "w1 two"), (2, None)]
    pages = [(1, "u", "<p>é</p>"), (2, None, "same"), (5, "u", "same"), (3, "u", None), (4, "u", "")]
    return {"documents": docs, "benchmark": items, "pages": pages, "labels": [(i, 1, 0) for i in range(20)]}


@pytest.fixture(scope="module")
def folder(spark, corpus, tmp_path_factory):
    return write(spark, tmp_path_factory.mktemp("corpus"), corpus)


@pytest.fixture(scope="module")
def nothing(spark, tmp_path_factory):
    return write(spark, tmp_path_factory.mktemp("nothing"), {})


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_repeated_passages(spark, corpus, folder):
    rows = {i: split(t) for i, t, *_ in corpus["documents"]}
    seen = Counter(tuple(w[i:i + 35]) for w in rows.values() for i in range(len(w) - 34))
    want = set()
    for doc, w in rows.items():
        gone = {j for i in range(len(w) - 34) if seen[tuple(w[i:i + 35])] > 1 for j in range(i, i + 35)}
        want.add((doc, len(w), len(gone), sha(" ".join(x for i, x in enumerate(w) if i not in gone))))
    assert {tuple(r)[:4] for r in queries.repeated_passages(spark, folder).collect()} == want


def test_token_counts(spark, corpus, folder):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    counts = {i: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t, *_ in corpus["documents"]}
    assert {tuple(r) for r in queries.document_token_counts(spark, folder).collect()} == {
        (i, size, n, n > 512) for i, (size, n) in counts.items()}


def test_benchmark_contamination(spark, corpus, folder):
    cut = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    windows = {}
    for item, text in corpus["benchmark"]:
        w = cut(text)
        for i in range(max(len(w) - 9, 1) if w else 0):
            windows.setdefault(tuple(w[i:i + 10]), set()).add(item)
    want = set()
    for doc, text, *_ in corpus["documents"]:
        w, hit, items = cut(text), set(), set()
        for window, names in windows.items():
            for i in range(len(w) - len(window) + 1):
                if tuple(w[i:i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    items |= names
        want.add((doc, len(w), len(hit), len(items), sha(",".join(sorted(map(str, items)))), bool(hit)))
    assert any(row[-1] for row in want)
    assert {tuple(r)[:6] for r in queries.benchmark_contamination(spark, folder).collect()} == want


def test_near_duplicates(spark, corpus, folder):
    sets = {}
    for doc, text, *_ in corpus["documents"]:
        w = split(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc] = {tuple(w[i:i + 4]) for i in range(len(w) - 3)} or ({tuple(w)} if w else set())
    group = {d: d for d in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {d: low if g == high else g for d, g in group.items()}
    assert group[2] == 0 and group[9] == 8
    assert {tuple(r)[:3] for r in queries.near_duplicate_documents(spark, folder).collect()} == {
        (d, len(s), group[d]) for d, s in sets.items()}


def test_archived_pages(spark, folder):
    got = {r.page_id: (r.payload_bytes, r.record_type, r.refers_to) for r in queries.archived_pages(spark, folder).collect()}
    assert got == {1: (9, "response", None), 2: (4, "revisit", 5), 5: (4, "response", None), 3: (0, "revisit", 4), 4: (0, "response", None)}


def test_pipeline_keeps_clean_documents(spark, folder):
    """One of the near copies goes, and so does the document with a benchmark passage; texts decode to themselves."""
    kept = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert set(range(13, 53)) <= kept.keys() and 10 not in kept and len({0, 1, 2} & kept.keys()) == 1
    assert all(r.decoded == (r.text or "") for r in kept.values())


def test_queries_on_empty_tables(spark, nothing):
    for query in (queries.repeated_passages, queries.document_token_counts, queries.benchmark_contamination, queries.archived_pages,
                  queries.document_toxicity, queries.document_quality, queries.near_duplicate_documents, queries.repeated_lines,
                  queries.piece_encoding, queries.document_languages, corpus_pipeline.run):
        assert query(spark, nothing).count() == 0
