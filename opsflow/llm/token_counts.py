"""Token counts of whole texts, as a tokenizer library gives them, without keeping any token.

Texts are cut at safe boundaries: before a single blank that is followed by a non-blank, where no token of the
supported vocabularies spans the cut. Equal pieces have equal counts, so each distinct piece is encoded once for many
texts, in batches balanced by bytes, and a text's length is the sum over its pieces.

A long run without such a boundary is encoded in blocks that overlap. Byte-pair tokens are the library's own for a whole
run exactly if they are so for every two neighbours, so two blocks join at any token boundary where the last token of the
one and the first of the other stay apart when encoded together. The tokenizer sees no more than a block at a time.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from opsflow.llm.packing import pack, unpack

#: Characters of text worked on at once, and bytes handed to the tokenizer in one call.
TEXT_BLOCK, ENCODE_BYTES = 1 << 20, 1 << 18
#: Distinct pieces whose counts a task remembers.
REMEMBERED = 400_000
#: Characters of the longest piece that is remembered.
SHORT = 256
#: Characters of a run without safe boundaries that are encoded at once, and at its end those too few to end a special string.
RUN_BLOCK, RUN_END = 1 << 16, 64
#: Token boundaries that are tried before a block is made larger.
_TRIES = 64

#: A blank whose neighbours are both white space (or that ends the text after white space) is no safe boundary.
_UNSAFE = re.compile(r"\s (?=\s|$)")
_SAFE_CUT = re.compile(r"(?<=\S)(?= )")


def count_tokens(docs: DataFrame, tokenizer_path: str, text: str = "text") -> DataFrame:
    """Return ``docs`` plus ``n_tokens`` (long): tokens without begin, end or other added special tokens.

    ``tokenizer_path`` names a ``.json`` file of the tokenizers library (special strings inside a text are handled as
    that library does by default) or a sentencepiece ``.model``; it must be readable on every executor. A null or
    empty text has no tokens. Runs without blanks are encoded in blocks where the file is a byte-level byte-pair model that
    changes no text beforehand; other models take such a run whole.
    """
    rows = pack(docs, text, n_tokens="0L")
    schema = T.StructType([T.StructField(f.name, f.dataType, True) for f in rows.schema])
    return unpack(rows.mapInArrow(lambda b: _count(b, tokenizer_path), schema), docs, text, ["n_tokens"])


def _count(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    lengths, run_length = _lengths_of(path)
    lead = " " if path.endswith(".model") else ""  # sentencepiece itself puts a blank before every text
    known: dict[str, int] = {}
    for batch in batches:
        counts = []
        for value in batch["_text"]:
            total = 0
            content = value.as_py()
            for pieces in _pieces(lead + content if content else ""):
                if max(map(len, pieces), default=0) > SHORT:
                    total += sum(run_length(p) for p in pieces if len(p) > SHORT)
                    pieces = [p for p in pieces if len(p) <= SHORT]
                new = set(pieces).difference(known)
                if len(known) + len(new) > REMEMBERED:
                    known.clear()
                    new = set(pieces)
                if new:
                    _learn(new, known, lengths)
                total += sum(map(known.__getitem__, pieces))
            counts.append(total)
        at = batch.schema.get_field_index("n_tokens")
        yield batch.set_column(at, "n_tokens", pa.array(counts, pa.int64()))


def _pieces(text: str) -> Iterator[list[str]]:
    """Pieces between safe boundaries, each with the blank before it, a bounded number of characters at a time."""
    start = 0
    while start < len(text):
        stop = start + TEXT_BLOCK
        while 0 < (stop := text.find(" ", stop)) and (text[stop - 1].isspace() or text[stop + 1:stop + 2].isspace()):
            stop += 1
        part = text[start:stop] if stop > 0 else text[start:]
        if _UNSAFE.search(part) or "  " in part:
            yield _SAFE_CUT.split(part)
        else:
            first, *rest = part.split(" ")
            yield ([first] if first else []) + [" " + w for w in rest]
        start += len(part)


def _learn(pieces: set[str], known: dict[str, int], lengths: Callable[[list[str]], list[int]]) -> None:
    """Encode the pieces in calls of about equal bytes."""
    call, size = [], 0
    for piece in pieces:
        call.append(piece)
        size += len(piece)
        if size >= ENCODE_BYTES:
            known.update(zip(call, lengths(call), strict=True))
            call, size = [], 0
    if call:
        known.update(zip(call, lengths(call), strict=True))


def _lengths_of(path: str) -> tuple[Callable[[list[str]], list[int]], Callable[[str], int]]:
    """Functions that count the tokens of many short pieces, and of one piece of any length."""
    if path.endswith(".json"):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use every core
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        lengths = lambda texts: [len(e) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        if _joins_anywhere(path):
            return lengths, lambda run: _run_length(run, lambda t: tokenizer.encode(t, add_special_tokens=False))
    elif path.endswith(".model"):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        # the library's own blank replaces the piece's first; a lone blank is one token
        lengths = lambda texts: [len(e) or 1 for e in model.encode([t[1:] for t in texts], num_threads=1)]
    else:
        raise ValueError(f"unsupported tokenizer file: {path}")
    return lengths, lambda run: lengths([run])[0]


def _joins_anywhere(path: str) -> bool:
    """Whether blocks of a run may be joined: plain byte-pair merges inside the words of the byte-level splitter."""
    with open(path, encoding="utf-8") as file:
        parts = json.load(file)
    splitter, model = parts["pre_tokenizer"] or {}, parts["model"]
    return (parts["normalizer"] is None and splitter.get("type") == "ByteLevel" and splitter.get("use_regex", True)
            and not splitter["add_prefix_space"] and model["type"] == "BPE" and not model.get("dropout")
            and not model.get("ignore_merges") and not model.get("end_of_word_suffix")
            and all(len(t["content"]) < RUN_END and not t["lstrip"] and not t["rstrip"] for t in parts["added_tokens"]))


def _run_length(run: str, encode: Callable) -> int:
    """Tokens of a run of any length, a block at a time."""
    total, start, size = 0, 0, RUN_BLOCK
    block = encode(run[:size])
    while start + size < len(run):
        for last in _boundaries(run[start:start + size], block.offsets):
            stop = start + block.offsets[last][1]
            following = encode(run[stop:stop + RUN_BLOCK])
            if _stay_apart(run, start, block, last, stop, following, encode):
                total, start, size, block = total + last + 1, stop, RUN_BLOCK, following
                break
        else:
            size *= 2
            block = encode(run[start:start + size])
    return total + len(block)


def _boundaries(text: str, offsets: list[tuple[int, int]]) -> Iterator[int]:
    """The last tokens after which a block may end: between characters, and clear of apostrophes, which the splitter joins to
    the letters that follow."""
    tried = 0
    for last in range(len(offsets) - 2, -1, -1):
        stop = offsets[last][1]
        if stop <= len(text) - RUN_END and offsets[last + 1][0] == stop and "'" not in text[max(stop - 3, 0):stop + 1]:
            yield last
            tried += 1
            if tried == _TRIES:
                return


def _stay_apart(run: str, start: int, block, last: int, stop: int, following, encode: Callable) -> bool:
    """Whether the characters on both sides of ``stop`` have the same tokens when they are encoded together."""
    left, right = block.offsets[last][0], following.offsets[0][1]
    before = [i for i, o in zip(block.ids[:last + 1][-8:], block.offsets[:last + 1][-8:], strict=True) if o[0] >= left]
    after = [i for i, o in zip(following.ids[:8], following.offsets[:8], strict=True) if o[1] <= right]
    return encode(run[start + left:stop + right]).ids == before + after
