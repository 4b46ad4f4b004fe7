"""Corpus operators against brute force, libraries and round trips, on small rows made up here."""

import gzip
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from opsflow.llm import (
    decontamination,
    fingerprints,
    jaccard_join,
    line_dedup,
    quality,
    sentencepiece_scan,
    substring_dedup,
    token_counts,
    toxicity,
    warc,
)
from opsflow.llm.components import connected_components
from opsflow.session import scratch_dir

SCHEMA = "doc_id long, text string, n_words int, spans string"


def words(n, seed, of=400):
    pick = random.Random(seed)
    return [f"w{pick.randrange(of)}" for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Copies, edited copies, shared passages, repeated words, odd characters, nothing, and null."""
    base, passage = words(120, 1), words(50, 2)
    edited = base.copy()
    edited[60] = "new"
    return [" ".join(base), " ".join(base), " ".join(edited), " ".join(words(90, 3) + passage),
            "\n".join(passage) + "\n" + " ".join(words(70, 4)), "so " * 300, " ".join(words(34, 5)), "", None,
            " \t\n", "Été ñandú  日本語\x00x A", " ".join(words(20_000, 6, 10 ** 6)), "one two"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts under their number, one row without id, one repeated row, and columns whose names clash."""
    rows = [(i, t, 7, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[6], (None, "no id at all", None, None)], SCHEMA)


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_repeated_passages_match_brute_force(docs):
    rows = [r.text for r in docs.collect()]
    seen = Counter(tuple(w[i:i + 30]) for w in map(split, rows) for i in range(len(w) - 29))
    want = Counter()
    for w in map(split, rows):
        gone = {j for i in range(len(w) - 29) if seen[tuple(w[i:i + 30])] > 1 for j in range(i, i + 30)}
        want[" ".join(x for i, x in enumerate(w) if i not in gone), len(w), len(gone)] += 1
    kept = substring_dedup.remove_repeated_passages(docs, window=30)
    assert kept.columns == ["doc_id", "text", "spans", "n_words", "n_removed"]
    assert Counter((r.text, r.n_words, r.n_removed) for r in kept.collect()) == want


def test_only_later_lines_go(spark):
    block = "a\nb\n\nc\nd"
    rows = [(2, f"x\n{block}\ny"), (1, f"{block}\nz"), (3, "a\nb"), (4, None), (5, ""), (1, f"{block}\nz"), (None, block)]
    kept = line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(((r.doc_id, r.text, r.n_removed) for r in kept), key=str) == sorted([
        (2, "x\ny", 4), (1, f"{block}\nz", 0), (1, f"{block}\nz", 0), (3, "a\nb", 0), (4, None, 0), (5, "", 0), (None, "", 4)],
        key=str)


def test_near_duplicates_match_brute_force(docs, texts):
    sets = []
    for t in texts:
        w = split((t or "").lower())
        sets.append({tuple(w[i:i + 4]) for i in range(len(w) - 3)} or ({tuple(w)} if w else set()))
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 85 * len(a | sets[j]):
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    got = jaccard_join.near_duplicate_groups(docs, 4, 85).collect()
    assert len(got) == len(texts) + 2
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in got if r.doc_id is not None} == {
        (i, len(s), group[i]) for i, s in enumerate(sets)}
    assert [r.component_id for r in got if r.doc_id is None] == [None]


def test_large_group_of_near_copies_is_joined_completely(spark):
    pick, base = random.Random(3), words(150, 9)
    rows = []
    for i in range(150):
        copy = base.copy()
        for _ in range(i % 5):
            copy[pick.randrange(150)] = f"edit{pick.randrange(60)}"
        rows.append((i, " ".join(copy)))
    sets = [{tuple(t.split()[i:i + 4]) for i in range(147)} for _, t in rows]
    group = list(range(150))
    for i, a in enumerate(sets):
        for j in range(i):
            if group[i] != group[j] and 100 * len(a & sets[j]) >= 85 * len(a | sets[j]):
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    got = jaccard_join.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), 4, 85).collect()
    assert {r.doc_id: r.component_id for r in got} == dict(enumerate(group))


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(99, 98)], "a long, b long")
    assert {r.node: r.component for r in connected_components(links).collect()} == {
        **dict.fromkeys(range(41), 0), 98: 98, 99: 98}


@pytest.mark.parametrize("block", [2_000_000, 20])
def test_benchmark_passages(spark, monkeypatch, block):
    monkeypatch.setattr(decontamination, "BLOCK_SUFFIXES", block)
    item = words(30, 11)
    rows = [(1, " ".join(["x"] * 5 + item[3:20] + ["y"])), (2, " ".join(item[:9])), (3, "Q. Short, item!"), (4, None), (5, "")]
    items = [(7, " ".join(item).upper()), (8, "short item"), (9, None), (None, " ".join(words(12, 12)))]
    found = {r.doc_id: r for r in decontamination.find_benchmark_passages(
        spark.createDataFrame(rows, "doc_id long, text string"),
        spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert [(h.start, h.stop) for h in found[1].hits] == [(5, 22)]
    assert (found[1].items, found[1].longest, found[2].items, found[3].items) == ([7], 17, [], [8])
    assert found[4].n_words == found[5].n_words == 0


def test_token_counts_equal_the_library(docs, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    got = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, path).collect()}
    for i, t in enumerate(texts):
        assert got[i] == len(library.encode(t or "", add_special_tokens=False).ids)


def test_runs_without_blanks_are_counted_in_blocks(monkeypatch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    monkeypatch.setattr(token_counts, "RUN_BLOCK", 150)
    _, run_length = token_counts._lengths_of(path)
    pick = random.Random(4)
    alphabets = ["ab", "etaoinshrdlu", "0123456789", "a1.-'s", "日本語の文字列", "\n\t ", "=-_", "😀é'tre", "xyz\n  ", "aaaaaaab"]
    runs = ["".join(pick.choice(letters) for _ in range(pick.randrange(300, 3000))) for letters in alphabets for _ in range(12)]
    runs += [c * 2500 for c in "a0= \n'é日"] + ["they'restopped" * 200, "ab<|endoftext|>cd" * 150, "internationalization" * 120]
    for run in runs:
        assert run_length(run) == len(library.encode(run, add_special_tokens=False).ids), run[:40]


def test_pieces_equal_the_library_and_decode_back(spark, texts):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    pick = random.Random(5)
    long_words = ["a" * 3000, "".join(pick.choice("etaoinshr") for _ in range(4000)), "x " * 900 + "the" * 900, " " * 2000]
    rows = [(i, t) for i, t in enumerate(texts + long_words)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    done = sentencepiece_scan.decode(sentencepiece_scan.encode(table, path, chunk=700), path).collect()
    assert len(done) == len(rows)
    for r in done + sentencepiece_scan.encode(table, path, chunk=700, decoded="decoded").collect():
        assert r.token_ids == library.encode(r.text or "")
        assert r.decoded == (r.text or "")
    counted = token_counts.count_tokens(table, path).collect()
    assert {r.doc_id: r.n_tokens for r in counted} == {r.doc_id: len(r.token_ids) for r in done}


def test_fingerprints_follow_edits(docs, texts, spark):
    marks = {r.doc_id: r.fingerprint for r in fingerprints.add_fingerprints(docs).collect()}
    assert marks[0] == marks[1] and marks[7] == marks[8] == "0" * 32
    bits = lambda a, b: (int(marks[a], 16) ^ int(marks[b], 16)).bit_count()
    assert bits(0, 2) < 25 < 40 < bits(0, 11)


def test_a_repeated_word_does_not_drown_a_text(spark):
    text = words(300, 8)
    rows = [(1, " ".join(text)), (2, " ".join(text[:225] + ["Of"] * 75)), (3, " ".join(words(300, 9)))]
    marks = [int(r.fingerprint, 16) for r in fingerprints.add_fingerprints(
        spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()]
    assert (marks[0] ^ marks[1]).bit_count() < 35 < 45 < (marks[0] ^ marks[2]).bit_count()


def test_all_texts_of_one_id_lead_to_it(spark):
    different = [" ".join(words(40, 50 + i)) for i in range(5)]
    rows = [(i, t) for i, t in enumerate(different)] + [(9, t) for t in different]
    groups = jaccard_join.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.component_id for r in groups.collect()} == {0}


def test_close_fingerprints_are_all_found(spark):
    pick = random.Random(1)
    values = [pick.getrandbits(128) for _ in range(40)]
    values += [v ^ sum(1 << b for b in pick.sample(range(128), k % 6)) for k, v in enumerate(values)]
    table = spark.createDataFrame([(f"{v:032x}",) for v in values] + [(None,)], "fingerprint string")
    want = {tuple(sorted((f"{a:032x}", f"{b:032x}"))) for a in values for b in values if 0 < (a ^ b).bit_count() <= 3}
    assert {tuple(r) for r in fingerprints.near_fingerprints(table, 3).collect()} == want


def test_archives_round_trip(spark):
    rows = [(1, "http://a/\r\nX: y", "<p>é</p>\r\n\r\nWARC/1.1"), (2, None, "same"), (5, "u", "same"), (3, "u", None), (4, "u", "")]
    path = scratch_dir(spark, "archives")
    warc.write_pages(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    read = warc.read_archives(spark, path)
    got = {r.record_id: r for r in read.collect()}
    assert bytes(got["<urn:page:1>"].payload).decode() == rows[0][2]
    assert {i: (got[f"<urn:page:{i}>"].record_type, got[f"<urn:page:{i}>"].refers_to) for i in (2, 3, 4, 5)} == {
        2: ("revisit", "<urn:page:5>"), 3: ("revisit", "<urn:page:4>"), 4: ("response", None), 5: ("response", None)}
    assert read.filter("record_type = 'revisit'").count() == 2
    assert warc.read_archives(spark, path, payload=False).filter("payload IS NOT NULL").count() == 0


def test_compressed_archives_read_like_plain_ones(spark, tmp_path):
    pages = spark.createDataFrame([(i, f"u{i}", "same" if i % 3 else f"<p>é {i}</p>\r\n" * i) for i in range(60)],
                                  "page_id long, url string, html string")
    plain, packed, by_record = str(tmp_path / "plain"), str(tmp_path / "packed"), tmp_path / "by_record"
    warc.write_pages(pages, plain, file_bytes=20_000)
    warc.write_pages(pages, packed, compression="gzip")
    record = b"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <r%d>\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    by_record.mkdir()
    (by_record / "x.warc.gz").write_bytes(b"".join(gzip.compress(record % i) for i in range(5)))
    want = {tuple(r) for r in warc.read_archives(spark, plain).collect()}
    assert len(want) == 60 and {tuple(r) for r in warc.read_archives(spark, packed).collect()} == want
    assert warc.read_archives(spark, packed).filter("record_type = 'revisit'").count() == 39
    assert [(r.record_id, bytes(r.payload)) for r in warc.read_archives(spark, str(by_record)).collect()] == [
        (f"<r{i}>", b"abc") for i in range(5)]
    assert len([f for f in os.listdir(plain) if f.startswith("part-")]) > 1


def test_toxicity_on_held_out_texts(spark):
    pick = random.Random(2)
    rows = []
    for i in range(900):  # made-up words stand for abuse
        text = words(60, i, 5000)
        for _ in range(3 if i % 5 == 0 else 0):
            text[pick.randrange(60)] = f"Vile{'abcde'[pick.randrange(5)]}!"
        rows.append((i, " ".join(text), int(i % 5 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, label int")
    scored = toxicity.find_passages(table.unionByName(spark.createDataFrame(
        [(-1, None, 0), (-2, "", 0)], table.schema)), toxicity.fit(table.filter("doc_id < 600"))).filter("doc_id < 0 OR doc_id >= 600")
    assert scored.filter("label != cast(toxicity >= 0.7 AS int)").count() == 0
    nothing = toxicity.fit(table.filter("label = 0"))
    assert toxicity.find_passages(table, nothing).agg(F.max("toxicity")).first()[0] == 0


def test_weaker_toxic_passage_after_a_stronger_one():
    found = toxicity.segments([0, 1, 2, 302], [5.0] * 4)
    assert [(s["start"], s["stop"], round(s["score"], 6)) for s in found] == [(0, 3, 15), (302, 303, 5)]


def test_toxic_passages_match_brute_force(monkeypatch):
    monkeypatch.setattr(toxicity, "COST", 0.3)  # short texts then hold several passages

    def best_first(costs, lo, hi):
        sums = np.r_[0, np.cumsum(costs[lo:hi])]
        score, start, stop = max(((sums[j] - sums[i], lo + i, lo + j) for i in range(hi - lo) for j in range(i + 1, hi - lo + 1)),
                                 default=(0, lo, hi))
        return [] if score <= 0 else best_first(costs, lo, start) + [(start, stop, round(score, 6))] + best_first(costs, stop, hi)

    for seed in range(40):
        pick = random.Random(seed)
        places = sorted(pick.sample(range(150), 12))
        scores = [pick.uniform(0.1, 1) if pick.random() < 0.6 else pick.uniform(3.6, 5) for _ in places]
        costs = np.full(150, -toxicity.COST)
        costs[places] = scores
        want = [s for s in best_first(costs, 0, 150) if s[2] > toxicity.TAIL]
        assert [(s["start"], s["stop"], round(s["score"], 6)) for s in toxicity.segments(places, scores)] == want


def test_quality_on_held_out_texts(spark):
    rows = [(i, " ".join(words(80, i)) if i % 3 else "BUY ### " * (i % 40 + 5), int(i % 3 > 0)) for i in range(300)]
    table = quality.add_statistics(spark.createDataFrame([*rows, (-1, None, 1)], "doc_id long, text string, label int"))
    model = quality.fit(spark.createDataFrame(rows[:200], "doc_id long, text string, label int"))
    assert 0 < len(model.rules)
    assert table.withColumn("score", model.score()).filter(
        "doc_id >= 200 AND label != cast(score >= 0.5 AS int)").count() == 0
    one_kind = quality.fit(spark.createDataFrame([(1, "a", 1)], "doc_id long, text string, label int"))
    assert np.exp(one_kind.intercept) > 1


def test_short_benchmark_items_drop_no_documents(spark):
    long = " ".join(words(15, 70))
    table = spark.createDataFrame([(1, "the clean text"), (2, f"the {long}"), (3, None)], "doc_id long, text string")
    items = spark.createDataFrame([(1, "the"), (2, "clean text"), (3, long), (None, "text")], "item_id long, text string")
    assert {r.doc_id for r in decontamination.drop_contaminated(table, items).collect()} == {1, 3}


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    items = spark.createDataFrame([], "item_id long, text string")
    for result in (substring_dedup.remove_repeated_passages(none), line_dedup.remove_repeated_lines(none),
                   jaccard_join.drop_near_duplicates(none), decontamination.drop_contaminated(none, items),
                   sentencepiece_scan.encode(none, path), fingerprints.add_fingerprints(none), quality.add_statistics(none)):
        assert result.count() == 0
