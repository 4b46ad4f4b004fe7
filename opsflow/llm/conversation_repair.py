"""Repair the turn structure of conversations at the least cost.

A conversation to train on is empty, or an optional system turn followed by pairs of a user and an assistant turn. Turns are
kept (cost 0), given the other role (2) or deleted (3), and empty turns are inserted (2); a turn that breaks off costs 1 more
if it stays. Blank and repeated turns are deleted.

What the rest of a conversation still costs depends on the roles before it only by one of four states, so it is a vector of
four costs. Less its smallest cost, only a few vectors ever occur. A table made once holds, for each of them and for every
block of four turn symbols, the vector before the block; a conversation is solved from its end by one lookup a block, and
each block is then expanded on its own to read off the edits.

Rows are sorted over the whole cluster and cut into parts, so a conversation of any length is spread over tasks. Only the
parts of a cut conversation exchange anything: a few numbers each, and digests of their turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opsflow.llm.storage import stored

#: Turns of a block, and turns and characters of text of a part.
BLOCK, PART_TURNS, PART_CHARS = 4, 4096, 4 << 20

#: States: nothing yet, after the system turn, after a user turn, after an assistant turn.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
#: The state after one more user or assistant turn, and that turn's role.
_NEXT = (_USER, _USER, _ASSISTANT, _USER)
_ROLE = {_USER: "user", _ASSISTANT: "assistant"}
#: Where a turn can be kept, by the first letter of its role: state before it to state after it.
_KEEP = {"s": {_START: _SYSTEM}, "u": {_START: _USER, _SYSTEM: _USER, _ASSISTANT: _USER}, "a": {_USER: _ASSISTANT}, "": {}}
_REROLE, _DELETE, _INSERT = 2, 3, 2
#: Costs at the end of a conversation: missing turns are inserted.
_END = (0, 4, 2, 0)

#: Symbols of a turn: its role's place in this list, doubled, plus 1 if it breaks off; one that must go; and no turn at all.
_LETTERS = ("s", "u", "a", "")
_GONE, _NONE = 2 * len(_LETTERS), 2 * len(_LETTERS) + 1
_PLACES = (_NONE + 1) ** np.arange(BLOCK - 1, -1, -1)

_BLANKS, _STOPS = " \t\n\v\f\r", (".", "!", "?")


def _costs(after: tuple[int, ...], symbol: int) -> tuple[int, ...]:
    """Least costs from each state before a turn, given those after it."""
    if symbol == _NONE:
        return after
    costs = [_DELETE + c for c in after]
    if symbol != _GONE:
        letter, broken = _LETTERS[symbol // 2], symbol % 2
        for state in range(4):
            costs[state] = min(costs[state], _REROLE + broken + after[_NEXT[state]])
            if state in _KEEP[letter]:
                costs[state] = min(costs[state], broken + after[_KEEP[letter][state]])
    for _ in range(3):  # at most three turns are worth inserting in one place
        costs = [min(c, _INSERT + costs[_NEXT[state]]) for state, c in enumerate(costs)]
    return tuple(costs)


@lru_cache(maxsize=1)
def _tables() -> tuple[list[tuple[int, ...]], np.ndarray]:
    """Every vector that occurs, that of the end first, and for each vector and block the vector before the block."""
    vectors, steps = [_END], []
    for vector in vectors:
        steps.append([])
        for symbol in range(_NONE + 1):
            costs = _costs(vector, symbol)
            before = tuple(c - min(costs) for c in costs)
            if before not in vectors:
                vectors.append(before)
            steps[-1].append(vectors.index(before))
    single = np.array(steps, np.uint8)
    table = np.arange(len(vectors), dtype=np.uint8)[:, None]
    for _ in range(BLOCK):  # one more turn before the blocks so far
        table = single[table].transpose(0, 2, 1).reshape(len(vectors), -1)
    return vectors, table


@lru_cache(maxsize=1 << 16)
def _expand(state: int, after: int, block: int) -> tuple[str, int]:
    """Edits of a block and the state they lead to. Of equally cheap edits the first by letter is taken."""
    symbols = [int(block // place % (_NONE + 1)) for place in _PLACES]
    costs = [_tables()[0][after]]
    for symbol in reversed(symbols):
        costs.append(_costs(costs[-1], symbol))
    edits = ""
    for symbol, before, then in zip(symbols, costs[:0:-1], costs[-2::-1], strict=True):
        if symbol == _NONE:
            continue
        while before[state] != _DELETE + then[state] and before[state] == _INSERT + before[_NEXT[state]]:
            edits += "I"
            state = _NEXT[state]
        kept = _KEEP[_LETTERS[symbol // 2]].get(state) if symbol != _GONE else None
        if before[state] == _DELETE + then[state]:
            edits += "D"
        elif kept is not None and before[state] == symbol % 2 + then[kept]:
            edits += "K"
            state = kept
        else:
            edits += "R"
            state = _NEXT[state]
    return edits, state


def _blocks(symbols: list[int]) -> list[int]:
    """Numbers of the blocks that the symbols fill, with the gap before the first."""
    padded = [_NONE] * (-len(symbols) % BLOCK) + symbols
    return (np.array(padded, np.int64).reshape(-1, BLOCK) @ _PLACES).tolist()


def _bounds(blocks: list[int], after: int) -> list[int]:
    """The vector after each block, by one lookup a block from the last to the first; the one before all blocks is last."""
    table, bounds = _tables()[1], [after]
    for block in reversed(blocks):
        bounds.append(int(table[bounds[-1], block]))
    return bounds[-2::-1] + bounds[-1:]


def _edits(blocks: list[int], bounds: list[int], state: int) -> tuple[str, int]:
    edits = []
    for block, after in zip(blocks, bounds, strict=False):
        letters, state = _expand(state, after, block)
        edits.append(letters)
    return "".join(edits), state


def repair(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
           text: str = "text", part_turns: int = PART_TURNS) -> DataFrame:
    """One row for each part of a conversation, with its repaired ``turns`` (role and text) and what was wrong.

    Columns: the conversation's id; ``part``, which orders the parts; ``whole``, true if the conversation has no other part
    (all but very long ones and two for each task); ``blank``, ``duplicate`` (role and text of an earlier turn) and
    ``truncated`` (no full stop, exclamation or question mark at the end), by each turn's first fault; ``illegal``, neighbours
    whose roles can't follow each other; ``first_turn``, ``last_turn`` and ``distinct_turns``; ``cost``; ``edits``, a letter
    each for keep, rerole, delete and insert. Counts of parts add up to those of the conversation.

    Turns are taken by number, nulls first, then by role and text, so repeated rows lie side by side. A null text is blank; a
    null or unknown role can't be kept; turns without conversation id make up one conversation. Other columns are left out.
    """
    rows = turns.select(F.struct(F.col(conversation).alias("id")).alias("key"), F.col(turn).cast("long").alias("turn"),
                        F.col(role).cast("string").alias("role"), F.col(text).cast("string").alias("text"))
    # equal rows may be many: their place in the input, which changes nothing else, lets them go to several tasks
    order = ["key", "turn", "role", F.substring("text", 1, 64), F.xxhash64("text"), F.monotonically_increasing_id()]
    key = T.StructField("key", rows.schema["key"].dataType)
    schema = T.StructType([key, *T.StructType.fromDDL(_PART).fields])
    parts = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        lambda b: _parts(b, part_turns), schema), "conversations")
    cut = _linked(parts.filter("NOT whole"), key)
    whole = parts.filter("whole").select("*", F.lit(None).cast("array<binary>").alias("new"), F.lit(0).alias("after"),
                                         F.lit(_START).alias("state"), F.lit(None).cast(_BEFORE).alias("before"))
    solved = whole.unionByName(cut).mapInArrow(_solve, T.StructType([key, *T.StructType.fromDDL(_SOLVED).fields]))
    return solved.select(F.col("key.id").alias(conversation), *[c for c in solved.columns if c != "key"])


_PART = "part long, whole boolean, turns array<struct<turn:long,role:string,text:string>>"
_BEFORE = "struct<role:string,turn:long>"
_SOLVED = ("part long, whole boolean, blank long, duplicate long, truncated long, illegal long, first_turn long, last_turn long, "
           "distinct_turns long, cost long, edits string, turns array<struct<role:string,text:string>>")


def _batch(rows: list[dict], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, schema)


def _parts(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Cut sorted rows where a conversation ends, or a part is full. The first and the last may go on in other tasks."""
    number, key, turns, chars, whole = TaskContext.get().partitionId() << 32, None, [], 0, False
    schema = None
    for batch in batches:
        schema = schema or pa.schema([batch.schema.field("key"), ("part", pa.int64()), ("whole", pa.bool_()), (
            "turns", pa.list_(pa.struct([("turn", pa.int64()), ("role", pa.string()), ("text", pa.string())])))])
        done = []
        for row in batch.to_pylist():
            here = row.pop("key")
            if turns and (here != key or len(turns) >= size or chars >= PART_CHARS):
                done.append({"key": key, "part": number, "whole": whole and here != key, "turns": turns})
                whole, number, turns, chars = here != key, number + 1, [], 0
            key = here
            turns.append(row)
            chars += len(row["text"] or "")
        if done:
            yield _batch(done, schema)
    if turns:
        yield _batch([{"key": key, "part": number, "whole": False, "turns": turns}], schema)


def _digest(turn: dict) -> bytes:
    return hashlib.sha256(repr((turn["role"], turn["text"])).encode("utf-8", "surrogatepass")).digest()


def _linked(cut: DataFrame, key: T.StructField) -> DataFrame:
    """Parts of cut conversations with what they need to know of the others.

    ``new``: digests of turns that no earlier part has; ``after``: the cost vector at their end; ``state`` at their start;
    ``before``: role and number of the turn before them.
    """
    digests = cut.mapInArrow(_digests, T.StructType([key, *T.StructType.fromDDL("part long, digest binary").fields]))
    new = digests.groupBy("key", "digest").agg(F.min("part").alias("part")).groupBy("part").agg(
        F.collect_list("digest").alias("new"))
    cut = cut.join(new, "part", "left").select(*cut.columns, F.coalesce("new", F.array().cast("array<binary>")).alias("new"))
    moves = cut.mapInArrow(_moves, T.StructType([key, *T.StructType.fromDDL(_MOVES).fields]))
    chains = moves.groupBy("key").agg(F.array_sort(F.collect_list(F.struct("part", "moves", "states", "last"))).alias("parts"))
    links = chains.select("parts").mapInArrow(_links, f"part long, after int, state int, before {_BEFORE}")
    return cut.join(links, "part").select(*cut.columns, "after", "state", "before")


_MOVES = f"part long, moves array<int>, states array<int>, last {_BEFORE}"


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        schema = pa.schema([batch.schema.field("key"), ("part", pa.int64()), ("digest", pa.binary())])
        for row in batch.to_pylist():
            yield _batch([{"key": row["key"], "part": row["part"], "digest": d} for d in set(map(_digest, row["turns"]))], schema)


def _faults(turns: list[dict], new: list[bytes] | None) -> list[str]:
    """The first fault of each turn, or nothing."""
    left, seen, faults = None if new is None else set(new), set(), []
    for turn in turns:
        text = (turn["text"] or "").rstrip(_BLANKS)
        if left is None:
            same = (turn["role"], turn["text"])
            repeated = same in seen
            seen.add(same)
        else:
            repeated = (same := _digest(turn)) not in left
            left.discard(same)
        faults.append("blank" if not text else "duplicate" if repeated else "" if text.endswith(_STOPS) else "truncated")
    return faults


def _letter(role: str | None) -> str:
    return role[0] if role and role[0] in "sua" else ""


def _symbols(turns: list[dict], faults: list[str]) -> list[int]:
    return [_GONE if fault in ("blank", "duplicate") else 2 * _LETTERS.index(_letter(t["role"])) + (fault == "truncated")
            for t, fault in zip(turns, faults, strict=True)]


def _moves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each vector after a part: the vector before it, and the state that its edits lead to from each state."""
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            blocks = _blocks(_symbols(row["turns"], _faults(row["turns"], row["new"])))
            ways = [_bounds(blocks, after) for after in range(len(_tables()[0]))]
            last = row["turns"][-1]
            rows.append({"key": row["key"], "part": row["part"], "moves": [w[-1] for w in ways],
                         "states": [_edits(blocks, w, state)[1] for w in ways for state in range(4)],
                         "last": {"role": last["role"], "turn": last["turn"]}})
        before = pa.struct([("role", pa.string()), ("turn", pa.int64())])
        yield _batch(rows, pa.schema([batch.schema.field("key"), ("part", pa.int64()), ("moves", pa.list_(pa.int32())),
                                      ("states", pa.list_(pa.int32())), ("last", before)]))


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chain the parts of a conversation: vectors from its end, then states from its start."""
    schema = pa.schema([("part", pa.int64()), ("after", pa.int32()), ("state", pa.int32()),
                        ("before", pa.struct([("role", pa.string()), ("turn", pa.int64())]))])
    for batch in batches:
        for parts in batch["parts"].to_pylist():
            vectors = [0]
            for part in reversed(parts[1:]):
                vectors.append(part["moves"][vectors[-1]])
            rows, state, before = [], _START, None
            for part, after in zip(parts, reversed(vectors), strict=True):
                rows.append({"part": part["part"], "after": after, "state": state, "before": before})
                state, before = part["states"][4 * after + state], part["last"]
            rows[-1]["after"] = -1  # the end, where missing turns are inserted
            yield _batch(rows, schema)


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = None
    for batch in batches:
        schema = schema or pa.schema([
            batch.schema.field("key"), ("part", pa.int64()), ("whole", pa.bool_()),
            *[(c, pa.int64()) for c in ("blank", "duplicate", "truncated", "illegal", "first_turn", "last_turn", "distinct_turns",
                                        "cost")],
            ("edits", pa.string()), ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))])
        done, chars = [], 0
        for row in batch.to_pylist():
            done.append(_solved(row))
            chars += sum(len(t["text"] or "") for t in row["turns"])
            if chars >= PART_CHARS:
                yield _batch(done, schema)
                done, chars = [], 0
        yield _batch(done, schema)


def _solved(row: dict) -> dict:
    turns, state = row["turns"], row["state"]
    faults = _faults(turns, row["new"])
    blocks = _blocks(_symbols(turns, faults))
    edits, end = _edits(blocks, _bounds(blocks, max(row["after"], 0)), state)
    if row["whole"] or row["after"] < 0:
        edits += "I" * (_END[end] // _INSERT)
    cost = _REROLE * edits.count("R") + _DELETE * edits.count("D") + _INSERT * edits.count("I")
    repaired, left = [], iter(zip(turns, faults, strict=True))
    for edit in edits:
        turn, fault = (None, "") if edit == "I" else next(left)
        if edit == "D":
            continue
        cost += fault == "truncated"
        state = _KEEP[_letter(turn["role"])][state] if edit == "K" else _NEXT[state]
        repaired.append({"role": turn["role"] if edit == "K" else _ROLE[state], "text": turn["text"] if turn else ""})
    before = [row["before"]] if row["before"] else []
    roles = [(t["role"] or "")[:1] for t in before + turns]
    numbers = [t["turn"] for t in turns if t["turn"] is not None]
    return {"key": row["key"], "part": row["part"], "whole": row["whole"], **{
        kind: faults.count(kind) for kind in ("blank", "duplicate", "truncated")},
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:], strict=False)),
        "first_turn": min(numbers, default=None), "last_turn": max(numbers, default=None),
        "distinct_turns": len(set(numbers) - {t["turn"] for t in before}), "cost": cost, "edits": edits, "turns": repaired}


def summarise(parts: DataFrame) -> DataFrame:
    """One row for each conversation from the parts that :func:`repair` returns.

    ``gaps`` counts turn numbers missing between the first and the last; ``sha256`` is that of the lines ``role:text``. Parts
    of a cut conversation are taken up one after the other, so its text is never held whole.
    """
    conversation = parts.columns[0]
    counts = ["blank", "duplicate", "truncated", "illegal"]
    lines = F.transform("turns", lambda t: F.concat(F.coalesce(t["role"], F.lit("")), F.lit(":"), F.coalesce(t["text"], F.lit(""))))
    whole = parts.filter("whole").select(
        conversation, F.coalesce(F.expr("last_turn - first_turn + 1 - distinct_turns"), F.lit(0)).alias("gaps"), *counts, "cost",
        "edits", F.sha2(F.array_join(lines, "\n"), 256).alias("sha256"))
    cut = parts.filter("NOT whole").withColumn("key", F.struct(F.col(conversation).alias("id"))).drop(conversation)
    key = T.StructField("key", cut.schema["key"].dataType)
    rest = T.StructType.fromDDL(", ".join(f"{c} long" for c in ["gaps", *counts, "cost"]) + ", edits string, sha256 string")
    joined = cut.repartition("key").sortWithinPartitions("key", "part").mapInArrow(_joined, T.StructType([key, *rest.fields]))
    return whole.unionByName(joined.select(F.col("key.id").alias(conversation), *rest.names))


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = schema = None
    for batch in batches:
        numbers = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
        schema = schema or pa.schema([batch.schema.field("key"), *[(c, pa.int64()) for c in numbers],
                                      ("edits", pa.string()), ("sha256", pa.string())])
        for at in range(len(batch)):
            row = batch.slice(at, 1).to_pylist()[0]
            if total is None or total["key"] != row["key"]:
                if total:
                    yield _batch([_closed(total)], schema)
                total = {"key": row["key"], "hash": hashlib.sha256(), "edits": [], "numbers": [], "gaps": 0, "lines": 0,
                         **dict.fromkeys(numbers[1:], 0)}
            for c in numbers[1:]:
                total[c] += row[c]
            total["edits"].append(row["edits"])
            if row["first_turn"] is not None:
                total["numbers"] = [min([row["first_turn"], *total["numbers"]]), max([row["last_turn"], *total["numbers"]])]
                total["gaps"] -= row["distinct_turns"]
            for turn in row["turns"]:
                line = f"{turn['role'] or ''}:{turn['text'] or ''}"
                total["hash"].update((("\n" if total["lines"] else "") + line).encode())
                total["lines"] += 1
    if total:
        yield _batch([_closed(total)], schema)


def _closed(total: dict) -> dict:
    if total["numbers"]:
        total["gaps"] += total["numbers"][1] - total["numbers"][0] + 1
    return total | {"edits": "".join(total["edits"]), "sha256": total["hash"].hexdigest()}
