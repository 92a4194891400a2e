"""Packing of tokenised documents into as few training sequences as possible.

Only documents longer than a sequence are cut. A sequence is filled greedily,
longest piece first. Then its shortest piece may make room for two waiting
pieces that together fill the gap more tightly (best two fit).

Pieces of one length are interchangeable, so the plan is made from the number
of pieces of each length, a table no longer than a sequence, whatever the
input: one plan covers all documents. Repeated fillings are planned once. Then
every piece finds its place by its rank among those of its length.
"""

from __future__ import annotations

import json
import os
import re
import string
import unicodedata
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revtide.llm.tables import Scratch
from revtide.llm.textscan import slices
from revtide.operators.numbering import positions

SEQUENCE_TOKENS = 4096
END_TOKEN = 1

# Pieces numbered in one go; a frequent length is split over many such groups.
PIECES_PER_GROUP = 20_000

_KNOWN_WORDS = 300_000
_LATIN = re.compile("[!-~\u00a1-\u024f]+").fullmatch


class PartIds(dict):
    """Token ids of cleaned parts of words, as 32-bit numbers."""

    def __init__(self, model):
        self.model = model
        # The model spells bytes as printable characters: printable ones as
        # themselves, the others, in order, from U+0100 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in plain]
        self.spelling = {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}

    def __missing__(self, part: str) -> bytes:
        if len(self) >= _KNOWN_WORDS:
            self.clear()
        spelled = part if part.isascii() else "".join(map(self.spelling.__getitem__, part.encode()))
        ids = self[part] = array("I", [t.id for t in self.model.tokenize(spelled)]).tobytes()
        return ids


class WordIds(dict):
    """Token ids of words (UTF-8), as unsigned 32-bit numbers.

    ``tokenizer_json`` is the content of a file of the ``tokenizers`` library
    that drops white space. A token then never spans two words, so each
    different word is encoded once and remembered.

    The library spends most of its time on cleaning and splitting a text. So
    Latin words are cleaned here and split by the file's own pattern, and only
    the parts are given to its model.
    """

    def __init__(self, tokenizer_json: str):
        import regex
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        spec = json.loads(tokenizer_json)
        split, *_ = steps = (spec["pre_tokenizer"] or {}).get("pretokenizers", [{}])
        cleaning = [x["type"] for x in (spec["normalizer"] or {}).get("normalizers", [])]
        if [x.get("type") for x in steps] != ["Split", "ByteLevel"] or not split["invert"] or cleaning != ["NFC", "Replace", "Lowercase"]:
            raise ValueError("words can't be encoded one by one with this tokenizer")
        self.special = re.compile("|".join(re.escape(t["content"]) for t in spec["added_tokens"]) or "(?!)").search
        self.split = regex.compile(split["pattern"]["Regex"]).findall
        self.parts = PartIds(self.tokenizer.model)

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= _KNOWN_WORDS:
            self.clear()
        text = word.decode()
        if not _LATIN(text) or self.special(text):
            ids = array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        else:
            text = unicodedata.normalize("NFC", text).lower()
            letters = text.rstrip(string.punctuation)
            if letters.isalpha():  # a word, perhaps with marks behind it
                marks = text[len(letters) :]
                ids = self.parts[letters] + self.parts[marks] if marks else self.parts[letters]
            else:
                ids = b"".join(map(self.parts.__getitem__, self.split(text)))
        self[word] = ids
        return ids


_ENCODERS: dict[int, WordIds] = {}


def token_pieces(
    docs: DataFrame, tokenizer: str | None = None, size: int = SEQUENCE_TOKENS, end_token: int = END_TOKEN, with_ids: bool = True
) -> DataFrame:
    """Tokenised documents in pieces of at most ``size`` tokens.

    ``tokenizer`` is the path of a tokenizer file, by default
    ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names. Returns
    doc_id, piece, start, length, ids_crc32 and, if wanted, ids.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())  # some MB, whatever the input

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = zlib.crc32(spec.value.encode())
        if key not in _ENCODERS:  # kept from task to task, with its words
            _ENCODERS[key] = WordIds(spec.value)
        ids_of, end = _ENCODERS[key].__getitem__, np.array([end_token], "<u4").tobytes()
        for part in (s for b in batches for s in slices(b)):
            texts = part.column("text").cast(pa.large_binary()).fill_null(b"").to_pylist()
            found = [
                (row, at, own[4 * at * size : 4 * (at + 1) * size])
                for row, own in enumerate(b"".join(map(ids_of, t.split())) + end for t in texts)
                for at in range(-(-len(own) // (4 * size)))
            ]
            rows, piece, own = zip(*found)
            piece = np.array(piece, np.int32)
            columns = [
                part.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(piece), pa.array(piece.astype(np.int64) * size),
                pa.array([len(x) // 4 for x in own], pa.int64()), pa.array(map(zlib.crc32, own), pa.int64()),
            ]
            if with_ids:
                ends = np.cumsum([0, *map(len, own)]) // 4
                columns.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(own), np.int32))))
            yield pa.RecordBatch.from_arrays(columns, names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * with_ids]
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def fill_one(there: np.ndarray, size: int) -> dict[int, int]:
    """Lengths for one sequence and how many of each, given how many pieces
    of each length are ``there``."""
    lengths = np.arange(size + 1)
    fill: dict[int, int] = {}
    room, left = size, there.copy()
    longest = np.maximum.accumulate(np.where(left > 0, lengths, 0))  # the longest piece of at most each length
    while length := int(longest[room]):
        n = min(int(left[length]), room // length)
        fill[length] = n
        left[length] -= n
        room -= n * length
        longest = longest if left[length] else np.maximum.accumulate(np.where(left > 0, lengths, 0))
    shortest = min(fill)
    if room and sum(fill.values()) > 1:
        gap = room + shortest
        one = np.flatnonzero(left[: gap] > 0)
        one = one[one > 0]
        two = longest[np.minimum(one, gap - one)]
        single = (two == one) & (left[one] < 2)  # no second piece of this length waits
        two[single] = longest[one[single] - 1]
        both = np.where(two > 0, one + two, 0)
        if len(both) and both.max() > shortest:
            best = int(both.argmax())
            fill[shortest] -= 1
            for length in (int(one[best]), int(two[best])):
                fill[length] = fill.get(length, 0) + 1
    return {length: n for length, n in fill.items() if n}


def plan(there: np.ndarray, size: int) -> np.ndarray:
    """Where the pieces of each length go.

    One row (length, rank, per_sequence, sequence, offset) says: pieces of this
    length, from this rank on, stand ``per_sequence`` to a sequence, from
    ``sequence`` on, the first of them at ``offset``. Sorted by length and rank.
    """
    there, used, sequence, rows = there.copy(), np.zeros(size + 1, np.int64), 0, []
    while there.any():
        fill = fill_one(there, size)
        times = min(int(there[length]) // n for length, n in fill.items())
        offset = 0
        for length, n in fill.items():
            rows.append((length, int(used[length]), n, sequence, offset))
            offset += n * length
            used[length] += n * times
            there[length] -= n * times
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def place(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with the sequence_id that holds each and its offset there.

    ``pieces`` is a stored table with doc_id, piece, length and ids_crc32.
    sequence_ids count from 0.
    """
    there = np.zeros(size + 1, np.int64)
    for r in pieces.groupBy("length").count().collect():  # at most one row per token of a sequence
        there[r["length"]] = r["count"]
    places = plan(there, size)
    keys = places[:, 0] << 48 | places[:, 1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            length, rank = b.column("length").to_numpy(), b.column("rank_of_length").to_numpy() - 1
            at = places[np.searchsorted(keys, length << 48 | rank, "right") - 1]
            within = rank - at[:, 1]
            yield pa.RecordBatch.from_arrays(
                [*b.columns[:-1], pa.array(at[:, 3] + within // at[:, 2]), pa.array(at[:, 4] + within % at[:, 2] * length)],
                [*b.schema.names[:-1], "sequence_id", "offset"],
            )

    groups = max(1, int(there.sum()) // PIECES_PER_GROUP)
    group = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups))
    ranked = positions(pieces.withColumn("group", group), ["length"], ["group", "doc_id", "piece", "ids_crc32"], F.col("group"), "rank_of_length")
    schema = pieces.select("*").schema.add("sequence_id", "long").add("offset", "long")
    return ranked.select(*pieces.columns, "rank_of_length").mapInArrow(run, schema)


def pack(docs: DataFrame, tokenizer: str | None = None, size: int = SEQUENCE_TOKENS, with_ids: bool = True) -> DataFrame:
    """All documents in sequences of at most ``size`` tokens; see
    :func:`token_pieces` and :func:`place`.

    Each document ends with an end token, so a null, empty or blank text is
    that token alone. Repeated rows are packed each. An empty table gives no
    pieces. Columns other than doc_id and text are ignored.
    """
    scratch = Scratch(docs.sparkSession, "two-fit-packing")
    return place(scratch.store(token_pieces(docs, tokenizer, size, with_ids=with_ids)), size)
