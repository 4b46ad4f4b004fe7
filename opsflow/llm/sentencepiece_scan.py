"""SentencePiece encoding as a max-plus scan, for texts of any length, and decoding.

The pieces of a text are the best path through all pieces that match somewhere in it. A path's weight is a sum, and the best
path takes a maximum, so a stretch of text acts on the states at its two ends like a matrix over (max, +), and matrices of
neighbouring stretches combine in any grouping. A state is the piece that reaches the boundary.

For a unigram model the weight of a piece is its score. For a byte-pair model a step weighs 0 if merging the two
neighbouring pieces' text gives these two pieces again and minus infinity if not; exactly one path has a finite weight, the
one that merging the whole text would give, because a merge across a boundary would show in the two pieces beside it.

Long texts are cut into chunks that become rows of their own. Each yields its matrix, the matrices of a text are combined
into the states that the best path takes, and each chunk is traced back on its own. No piece holds a word mark after other
characters, so before a word there is only one state; a chunk has a larger matrix only where it cuts a giant word.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opsflow.llm import words as W
from opsflow.llm.packing import pack, unpack
from opsflow.llm.storage import stored

MARK = "▁"
#: Characters of a chunk; texts up to this length are one chunk.
CHUNK = 1 << 16
#: Bytes that a task spends on remembered words, and on remembered pairs of neighbouring pieces.
WORD_BYTES, PAIR_BYTES = 64 << 20, 48 << 20
#: What a remembered entry takes besides its text and ids: objects and a place in the dictionary.
ENTRY_BYTES = 200

#: A state: how many characters of a piece lie before the boundary, and the piece. "" before a text and before a word.
State = tuple[int, str]
OPEN: State = (0, "")


def _model_file(path: str):
    """The parsed model file."""
    from sentencepiece import sentencepiece_model_pb2

    model = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    return model


class PieceModel:
    """Pieces of a sentencepiece model file and the weight of each step from piece to piece."""

    def __init__(self, path: str):
        model = _model_file(path)
        rules = model.normalizer_spec
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.escape_whitespaces:
            raise ValueError("only models that leave texts as they are can be scanned")
        self.lead = MARK if rules.add_dummy_prefix else ""
        self.unigram = model.trainer_spec.model_type == 1
        self.ids = {p.piece: i for i, p in enumerate(model.pieces) if p.type in (1, 4)}
        self.scores = {p.piece: p.score for p in model.pieces if p.type in (1, 4)}
        if any(MARK in p.lstrip(MARK) for p in self.ids):
            raise ValueError("a piece holds a word mark after other characters")
        self.words_of = self.word_pattern().findall
        self.bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(model.pieces) if p.type == 6}
        self.unknown = next(i for i, p in enumerate(model.pieces) if p.type == 2)
        self.least = min(self.scores.values()) - 10
        self.longest = max(map(len, self.ids))
        self.shorter = {p: next((p[:n] for n in range(len(p) - 1, 1, -1) if p[:n] in self.ids), p[0]) for p in self.ids}
        self.begun: dict[str, str] = {}  # of each text that begins a piece, the longest piece that begins it
        for piece in self.ids:
            for n in range(2, len(piece) + 1):
                begin = piece[:n]
                self.begun[begin] = begin if begin in self.ids else self.begun.get(begin[:-1], begin[0])
        self.agree: dict[tuple[str, str], bool] = {}
        self.built: dict[str, tuple | None] = {}

    def word_pattern(self) -> re.Pattern:
        """Cuts texts only where no piece can lie: before word marks and, if the pieces allow, around runs of letters."""
        letters = "".join(sorted({c for p in self.ids if len(p) > 1 for c in p if c.isalpha()}))
        runs = re.compile(f"{MARK}*[{letters}]+|{MARK}*[^{letters}{MARK}]+|{MARK}+") if letters else None
        if runs and all(runs.fullmatch(p) for p in self.ids):
            return runs
        return re.compile(f"{MARK}+[^{MARK}]*|[^{MARK}]+")

    def step(self, before: str, piece: str) -> float | None:
        """Weight of ``piece`` after ``before``; None for minus infinity."""
        if self.unigram:
            return self.scores.get(piece, self.least)
        if not before:
            return 0.0
        pair = (before, piece)
        if pair not in self.agree:
            if len(self.agree) * ENTRY_BYTES > PAIR_BYTES:
                self.agree.clear()
            self.agree[pair] = self.stay_apart(before, piece)
        return 0.0 if self.agree[pair] else None

    def merges(self, piece: str) -> tuple[list[float], list[str], list[str]] | None:
        """How merging builds the piece: the score of each merge, then its first and last parts before and after each.

        The best-scored neighbours merge first, the leftmost of equals. None if other pieces come out.
        """
        if piece not in self.built:
            parts, scores, firsts, lasts = list(piece), [], [piece[0]], [piece[-1]]
            while len(parts) > 1:
                score, at = max((self.scores.get(a + b, -np.inf), -i)
                                for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
                if score == -np.inf:
                    break
                parts[-at:2 - at] = [parts[-at] + parts[1 - at]]
                scores.append(score)
                firsts.append(parts[0])
                lasts.append(parts[-1])
            self.built[piece] = (scores + [-np.inf], firsts, lasts) if len(parts) == 1 else None
        return self.built[piece]

    def stay_apart(self, left: str, right: str) -> bool:
        """Whether merging the joined text gives just these two pieces: no merge over the boundary ever comes first."""
        a, b = self.merges(left), self.merges(right)
        if a is None or b is None:
            return False
        (own, _, lasts), (other, firsts, _) = a, b
        i = j = 0
        across = self.scores.get(lasts[0] + firsts[0], -np.inf)
        while True:
            if across > own[i] and across >= other[j]:
                return False
            if own[i] == other[j] == -np.inf:
                return True
            if own[i] >= other[j]:
                i += 1
            else:
                j += 1
            across = self.scores.get(lasts[i] + firsts[j], -np.inf)

    def id_list(self, pieces: list[str]) -> list[int]:
        """Ids of pieces; a character that the model lacks becomes its bytes."""
        out = list(map(self.ids.get, pieces))
        if None not in out:
            return out
        out = []
        for p in pieces:
            if p in self.ids:
                out.append(self.ids[p])
            elif self.bytes:
                out += [self.bytes[b] for b in p.encode()]
            else:
                out.append(self.unknown)
        return out

    def extend(self, text: str, best: list[tuple[float, str] | None], stop: int) -> None:
        """Append to ``best``, which has the best weight and last piece of paths to the first places of ``text``, the same for
        all others. Pieces begin before ``stop`` and may end after it."""
        known, agree, longest, unigram = self.ids, self.agree, self.longest, self.unigram
        for end in range(len(best), len(text) + 1):
            found = None
            for at in range(min(end, stop) - 1, max(end - longest, 0) - 1, -1):
                here = best[at]
                if here is None:
                    continue
                piece = text[at:end]
                if piece not in known and end > at + 1:
                    continue
                if agree.get((here[1], piece)) is False:
                    continue
                step = self.step(here[1], piece)
                if step is not None and (found is None or here[0] + step > found[0]):
                    found = (here[0] + step, piece)
                    if not unigram:  # no other path has a finite weight
                        break
            best.append(found)

    def trace(self, best: list[tuple[float, str] | None], end: int, first: int) -> list[str]:
        """Pieces of the best path from ``first`` to ``end``."""
        pieces = []
        while end > first:
            pieces.append(best[end][1])
            end -= len(pieces[-1])
        return pieces[::-1]

    def best_path(self, word: str) -> list[str]:
        """Pieces of the best path through a text that begins and ends where words do.

        For a byte-pair model only one path has a finite weight. It is searched from the left, long pieces first; a place
        where it cannot go on is left for good, as only one finite path leads to each place.
        """
        if self.unigram:
            best: list[tuple[float, str] | None] = [(0.0, "")]
            self.extend(word, best, len(word))
            return self.trace(best, len(word), 0)
        begun, shorter, agree, end = self.begun, self.shorter, self.agree, len(word)
        pieces: list[str] = []
        closed: set[int] = set()
        at, before, piece = 0, "", None
        while at < end:
            if piece is None:
                piece, n = word[at], 2
                while (longer := begun.get(word[at:at + n])) and at + n <= end:
                    piece = longer
                    n += 1
            while piece:
                if at + len(piece) not in closed:
                    apart = agree.get((before, piece)) if before else True
                    if apart or (apart is None and self.step(before, piece) is not None):
                        break
                piece = shorter[piece] if len(piece) > 1 else ""
            if piece:
                pieces.append(piece)
                at += len(piece)
                before, piece = piece, None
            else:
                closed.add(at)
                at -= len(pieces.pop())
                piece = shorter[before] if len(before) > 1 else ""
                before = pieces[-1] if pieces else ""
        return pieces

    def states(self, text: str, at: int) -> list[State]:
        """Every state that a path can have at a boundary: pieces that begin before it and reach it, or OPEN."""
        if is_open(text, at):
            return [OPEN]
        return [(back, text[at - back:end]) for back in range(1, min(self.longest, at) + 1)
                for end in range(at, min(at - back + self.longest, len(text)) + 1)
                if text[at - back:end] in self.ids or end == at == at - back + 1]

    def leave(self, text: str, start: int, stop: int, entry: State) -> list[tuple[float, str] | None]:
        """Best paths through text[start:stop] that enter in one state; ``text`` also holds what pieces can reach around."""
        first = start - entry[0] + len(entry[1])
        best: list[tuple[float, str] | None] = [None] * first + [(0.0, entry[1])]
        self.extend(text, best, stop)
        return best


def is_open(text: str, at: int) -> bool:
    """Whether no piece can lie over this place: the ends of a text, and where a word begins."""
    return at in (0, len(text)) or text[at] == MARK != text[at - 1]


def encode(docs: DataFrame, model_path: str, text: str = "text", chunk: int = CHUNK, decoded: str | None = None) -> DataFrame:
    """Return ``docs`` plus ``token_ids``, as the sentencepiece library encodes ``text`` with this model.

    Texts of more than ``chunk`` characters are spread over tasks. ``model_path`` must be readable on every executor. Null and
    empty texts have no tokens. Every text is encoded whole; rows with equal texts are encoded alike. A column of ``docs`` named
    like an added one is replaced.

    ``decoded`` names one more column for what the tokens decode to, as :func:`decode` gives it. The task that encodes a text
    then decodes it too, which takes one Python process where two calls in a row take two.
    """
    added = {"token_ids": "cast(array() as array<int>)"} | ({decoded: "''"} if decoded else {})
    rows = pack(docs, text, **added)
    schema = T.StructType([T.StructField(f.name, f.dataType, True) for f in rows.schema])
    giant = F.coalesce(F.char_length("_text"), F.lit(0)) > chunk
    short = rows.filter(~giant).mapInArrow(lambda b: _encode(b, model_path, decoded), schema)
    long_rows = rows.filter(giant).drop(*added).withColumn("row_key", F.xxhash64("_text"))
    ids = encode_long(long_rows.select("row_key", F.col("_text").alias("text")).dropDuplicates(["row_key"]), model_path, chunk)
    if decoded:
        ids = decode(ids, model_path, name=decoded)
    return unpack(short.unionByName(long_rows.join(ids, "row_key").select(*rows.columns)), docs, text, list(added))


def encode_long(texts: DataFrame, model_path: str, chunk: int = CHUNK) -> DataFrame:
    """``row_key`` and ``token_ids`` of texts cut into chunks that any task can take."""
    chunks = stored(texts.mapInArrow(
        lambda b: _chunks(b, model_path, chunk), "row_key long, chunk int, before string, text string, after string")
        .repartition("row_key", "chunk"), "chunks")  # the chunks of one text go to different tasks
    matrices = chunks.mapInArrow(lambda b: _matrices(b, model_path), f"row_key long, chunk int, {_MATRIX}")
    chosen = matrices.groupBy("row_key").agg(F.array_sort(F.collect_list(F.struct("chunk", "matrix"))).alias("matrices"))
    chosen = chosen.mapInArrow(_best_states, f"row_key long, chunk int, entry {_STATE}, leave {_STATE}")
    pieces = chunks.join(chosen, ["row_key", "chunk"]).mapInArrow(
        lambda b: _trace_back(b, model_path), "row_key long, chunk int, ids array<int>")
    ordered = F.array_sort(F.collect_list(F.struct("chunk", "ids")))
    return pieces.groupBy("row_key").agg(F.flatten(F.transform(ordered, lambda c: c["ids"])).alias("token_ids"))


_STATE = "struct<back:int,piece:string>"
_MATRIX = f"matrix array<struct<entry:{_STATE},leave:{_STATE},weight:double>>"


class _Encoder:
    """Ids of whole words, remembered."""

    def __init__(self, path: str):
        self.model = PieceModel(path)
        self.known: dict[str, bytes] = {}
        self.size = 0

    def ids(self, text: str) -> np.ndarray:
        """Ids of a text that begins and ends where words do."""
        words = self.model.words_of(text)
        new = set(words).difference(self.known)
        if new and self.size > WORD_BYTES:
            self.known.clear()
            self.size = 0
            new = set(words)
        for word in new:
            self.known[word] = ids = array("i", self.model.id_list(self.model.best_path(word))).tobytes()
            self.size += len(word) + len(ids) + ENTRY_BYTES
        return np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.int32)


@lru_cache(maxsize=1)
def _encoder(path: str) -> _Encoder:
    """One encoder for each Python worker: later tasks find the words that earlier ones met."""
    return _Encoder(path)


def _encode(batches: Iterator[pa.RecordBatch], path: str, decoded: str | None) -> Iterator[pa.RecordBatch]:
    """Fill the column of ids, and that of decoded texts if it is named, a bounded number of text bytes at a time."""
    encoder = _encoder(path)
    for batch in batches:
        for rows, _, _ in W.text_slices(batch["_text"]):
            part = batch.slice(rows.start, rows.stop - rows.start)
            ids = []
            for value in part["_text"]:
                text = value.as_py()
                ids.append(encoder.ids(encoder.model.lead + text.replace(" ", MARK) if text else ""))
            offsets = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            column = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids), pa.int32()))
            part = part.set_column(part.schema.get_field_index("token_ids"), "token_ids", column)
            if decoded:
                texts = pa.array([_decoder(path).text(i) for i in ids], pa.string())
                part = part.set_column(part.schema.get_field_index(decoded), decoded, texts)
            yield part


def _chunks(batches: Iterator[pa.RecordBatch], path: str, size: int) -> Iterator[pa.RecordBatch]:
    """Chunks of each text, with the characters before and after them that a piece over their bounds can reach.

    A cut goes before a word where one begins in the chunk's last quarter, else anywhere.
    """
    model = _encoder(path).model
    for batch in batches:
        for key, value in zip(batch["row_key"].to_pylist(), batch["text"], strict=True):
            text = model.lead + value.as_py().replace(" ", MARK)
            start, rows = 0, []
            while start < len(text):
                stop = min(start + size, len(text))
                stop = next((cut for cut in range(stop, stop - size // 4, -1) if is_open(text, cut)), stop)
                rows.append({"row_key": key, "chunk": len(rows), "before": text[max(0, start - model.longest):start],
                             "text": text[start:stop], "after": text[stop:stop + model.longest]})
                start = stop
            yield pa.RecordBatch.from_pylist(rows, pa.schema([
                ("row_key", pa.int64()), ("chunk", pa.int32()), *[(c, pa.string()) for c in ("before", "text", "after")]]))


def _settled(text: str, start: int, stop: int) -> tuple[int, int]:
    """First and last place of a chunk where a word begins; (stop, stop) if there is none."""
    places = [next((i for i in way if is_open(text, i)), stop) for way in (range(start, stop), range(stop, start - 1, -1))]
    return places[0], places[1]


def _matrices(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    """The finite entries of each chunk's matrix: state at its start, state at its end, weight of the best path between.

    Between the first and the last word that begins in a chunk all paths agree, so that stretch needs no weight.
    """
    model = _encoder(path).model
    kind = pa.struct([("back", pa.int32()), ("piece", pa.string())])
    schema = pa.schema([("row_key", pa.int64()), ("chunk", pa.int32()),
                        ("matrix", pa.list_(pa.struct([("entry", kind), ("leave", kind), ("weight", pa.float64())])))])
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            text, start, stop = _around(row)
            first, last = _settled(text, start, stop)
            heads, tails = model.states(text, start), model.states(text, stop)
            if first < stop or is_open(text, stop):
                into = [(h, 0.0 if first == start else _weight(model.leave(text[:first], start, first, h), first, OPEN))
                        for h in heads]
                out = model.leave(text, last, stop, OPEN) if last < stop else None
                cells = [(h, t, w + (_weight(out, stop, t) if out else 0.0)) for h, w in into for t in tails]
            else:
                cells = []
                for h in heads:
                    best = model.leave(text, start, stop, h)
                    cells += [(h, t, _weight(best, stop, t)) for t in tails]
            rows.append({"row_key": row["row_key"], "chunk": row["chunk"], "matrix": [
                {"entry": dict(zip(("back", "piece"), h, strict=True)), "leave": dict(zip(("back", "piece"), t, strict=True)),
                 "weight": w} for h, t, w in cells if w > -np.inf]})
        yield pa.RecordBatch.from_pylist(rows, schema)


def _around(row: dict) -> tuple[str, int, int]:
    return row["before"] + row["text"] + row["after"], len(row["before"]), len(row["before"]) + len(row["text"])


def _weight(best: list[tuple[float, str] | None], stop: int, state: State) -> float:
    """Weight of the best path that is in this state at ``stop``."""
    end = stop - state[0] + len(state[1])
    here = best[end] if end < len(best) else None
    return here[0] if here and (state == OPEN or here[1] == state[1]) else -np.inf


def _best_states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Combine the matrices of a text from left to right and follow the best total back to each chunk's two states."""
    for batch in batches:
        for row in batch.to_pylist():
            totals, steps = {OPEN: 0.0}, []
            for item in row["matrices"]:
                best: dict[State, tuple[float, State]] = {}
                for cell in item["matrix"]:
                    entry, leave = (tuple(cell[c].values()) for c in ("entry", "leave"))
                    if entry in totals and totals[entry] + cell["weight"] > best.get(leave, (-np.inf,))[0]:
                        best[leave] = (totals[entry] + cell["weight"], entry)
                steps.append(best)
                totals = {state: total for state, (total, _) in best.items()}
            state, rows = OPEN, []
            for item, best in zip(reversed(row["matrices"]), reversed(steps), strict=True):
                entry = best[state][1]
                rows.append({"row_key": row["row_key"], "chunk": item["chunk"], "entry": entry, "leave": state})
                state = entry
            for r in rows:
                r["entry"], r["leave"] = ({"back": s[0], "piece": s[1]} for s in (r["entry"], r["leave"]))
            kind = pa.struct([("back", pa.int32()), ("piece", pa.string())])
            yield pa.RecordBatch.from_pylist(rows, pa.schema([
                ("row_key", pa.int64()), ("chunk", pa.int32()), ("entry", kind), ("leave", kind)]))


def _trace_back(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    """Ids of the pieces that begin in each chunk, given its states."""
    encoder = _encoder(path)
    model = encoder.model
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            text, start, stop = _around(row)
            entry, leave = (tuple(row[c].values()) for c in ("entry", "leave"))
            begin, end = start - entry[0] + len(entry[1]), stop - leave[0] + len(leave[1])
            first, last = _settled(text, start, stop)
            if first < stop or is_open(text, stop):
                ids = model.id_list(model.trace(model.leave(text[:first], start, first, entry), first, begin)) \
                    if first > start else []
                ids += encoder.ids(text[first:last]).tolist() if last > first else []
                ids += model.id_list(model.trace(model.leave(text, last, stop, OPEN), end, last)) if last < stop else []
            else:
                ids = model.id_list(model.trace(model.leave(text, start, stop, entry), end, begin))
            rows.append({"row_key": row["row_key"], "chunk": row["chunk"], "ids": ids})
        yield pa.RecordBatch.from_pylist(rows, pa.schema([
            ("row_key", pa.int64()), ("chunk", pa.int32()), ("ids", pa.list_(pa.int32()))]))


def decode(docs: DataFrame, model_path: str, token_ids: str = "token_ids", name: str = "decoded") -> DataFrame:
    """Return ``docs`` plus the text of ``token_ids``, as the sentencepiece library decodes them.

    Null and empty lists give an empty text. Bytes that are no UTF-8 become replacement characters; control pieces give none.
    """
    rows = docs.select(F.struct("*").alias("_row"), F.col(token_ids).cast("array<int>").alias("_ids"))
    schema = T.StructType([rows.schema["_row"], T.StructField("_text", T.StringType())])
    back = rows.mapInArrow(lambda b: _decode(b, model_path), schema)
    return back.select(*[F.col("_row").getField(c).alias(c) for c in docs.columns if c != name], F.col("_text").alias(name))


class _Decoder:
    """The bytes that each piece stands for."""

    def __init__(self, path: str):
        model = _model_file(path)
        self.lead = model.normalizer_spec.add_dummy_prefix
        shown = [bytes([int(p.piece[3:5], 16)]) if p.type == 6 else b"" if p.type == 3 else " \u2047 ".encode() if p.type == 2
                 else p.piece.replace(MARK, " ").encode() for p in model.pieces]
        self.data = np.frombuffer(b"".join(shown), np.uint8)
        self.ends = np.cumsum([len(b) for b in shown])
        self.starts = self.ends - [len(b) for b in shown]

    def text(self, ids: np.ndarray) -> str:
        text = self.data[W.ranges(self.starts[ids], self.ends[ids])].tobytes().decode("utf-8", "replace")
        return text[1:] if self.lead and text.startswith(" ") else text


@lru_cache(maxsize=1)
def _decoder(path: str) -> _Decoder:
    return _Decoder(path)


#: Tokens decoded at once.
_DECODED = 1 << 20


def _decode(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    """Texts of lists of ids, a bounded number of ids or one list at a time."""
    decoder = _decoder(path)
    for batch in batches:
        lists = batch["_ids"]
        first = np.r_[0, np.cumsum(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))]
        ids = lists.flatten().to_numpy(zero_copy_only=False)
        start = 0
        while start < len(lists):
            stop = max(start + 1, int(np.searchsorted(first, first[start] + _DECODED, "right")) - 1)
            texts = [decoder.text(ids[lo:hi]) for lo, hi in zip(first[start:stop], first[start + 1:stop + 1], strict=True)]
            yield pa.RecordBatch.from_arrays([batch["_row"].slice(start, stop - start), pa.array(texts, pa.string())],
                                             ["_row", "_text"])
            start = stop
