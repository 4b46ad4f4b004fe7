"""Conversation repair against a search of all edits, on short conversations made up here."""

import hashlib
import random
from functools import lru_cache

import pytest
from pyspark.sql import functions as F

from opsflow.llm import conversation_repair

SCHEMA = "conv_id long, turn long, role string, text string, part string"
AFTER = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}


def faults(turns):
    seen, out = set(), []
    for _, role, text in turns:
        body = (text or "").rstrip(" \t\n\v\f\r")
        out.append("blank" if not body else "duplicate" if (role, text) in seen else "" if body[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return out


def expected(turns):
    """Cheapest edits by trying every one at every turn; turns are sorted by number, nulls first, role and text."""
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1] is not None, t[1] or "", t[2] is not None, t[2] or ""))
    wrong = faults(turns)

    @lru_cache(None)
    def best(i, last, inserts=0):
        ways = [(0, "", ())] if i == len(turns) and last in ("", "a") else []
        if inserts < 3:
            ways += [(2 + c, "I" + e, ((role, ""), *t)) for role in ("user", "assistant") if (last, role[0]) in AFTER
                     for c, e, t in [best(i, role[0], inserts + 1)]]
        if i < len(turns):
            _, role, text = turns[i]
            c, e, t = best(i + 1, last)
            ways.append((3 + c, "D" + e, t))
            if wrong[i] not in ("blank", "duplicate"):
                more = wrong[i] == "truncated"
                for edit, cost, new in [("K", 0, role), ("R", 2, "user"), ("R", 2, "assistant")]:
                    if (last, (new or "")[:1]) in AFTER:
                        c, e, t = best(i + 1, new[0])
                        ways.append((cost + more + c, edit + e, ((new, text), *t)))
        return min(ways, default=(10 ** 9, "", ()))

    cost, edits, repaired = best(0, "")
    numbers = {t[0] for t in turns if t[0] is not None}
    roles = [(t[1] or "")[:1] for t in turns]
    return {"gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            **{kind: wrong.count(kind) for kind in ("blank", "duplicate", "truncated")},
            "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:], strict=False)),
            "cost": cost, "edits": edits, "sha256": hashlib.sha256("\n".join(f"{r}:{t}" for r, t in repaired).encode()).hexdigest()}


@pytest.fixture(scope="module")
def conversations():
    pick = random.Random(4)
    texts = ["Fine.", "Why?", "So it", " ", "", None, "Ja!\n", "ok. then"]
    made = {i: [(pick.choice([None, *range(9)]), pick.choice(["user", "assistant"] * 4 + ["system", "tool", None, ""]),
                 pick.choice(texts) or pick.choice(texts) if pick.random() < 0.5 else f"Word {pick.random()}.")
                for _ in range(pick.randrange(1, 12))] for i in range(400)}
    made[None] = [(1, "user", "Hi."), (1, "user", "Hi."), (2, "assistant", "Ho.")]
    made[-1] = [(None, "user", "Same.")] * 40
    made[-2] = [(i, ("assistant", "user", "user")[i % 3], f"Turn {i % 50}{'.' * (i % 7 > 1)}") for i in range(90)]
    return made


@pytest.mark.parametrize("size", [4096, 3])
def test_repairs_are_cheapest_and_first(spark, conversations, size):
    """Also with conversations cut into parts of three turns."""
    rows = [(c, *t, "x") for c, turns in conversations.items() for t in turns]
    parts = conversation_repair.repair(spark.createDataFrame(rows, SCHEMA).repartition(3), part_turns=size)
    got = {r.conv_id: r.asDict() for r in conversation_repair.summarise(parts).collect()}
    assert got.keys() == conversations.keys()
    for c, turns in conversations.items():
        assert got[c] == {"conv_id": c} | expected(turns), turns


def test_repaired_turns_alternate(spark, conversations):
    rows = [(c, *t, "x") for c, turns in conversations.items() for t in turns]
    parts = conversation_repair.repair(spark.createDataFrame(rows, SCHEMA)).filter("whole")
    roles = parts.select(F.array_join(F.transform("turns", lambda t: F.substring(t["role"], 1, 1)), "").alias("roles"))
    assert parts.count() > 300 and roles.filter("NOT roles RLIKE '^(s?(ua)+)?$'").count() == 0


def test_no_turns(spark):
    assert conversation_repair.summarise(conversation_repair.repair(spark.createDataFrame([], SCHEMA))).count() == 0
