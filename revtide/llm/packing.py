"""Packing of tokenised documents into training sequences of one length.

Documents longer than a sequence are first cut into full windows. The rest is
packed best fit decreasing: pieces come longest first, and each goes into the
open sequence with the least room that still holds it. A segment tree over
the remaining room finds that sequence.

Pieces are dealt to packers at random, and each packer fills its own
sequences. With thousands of pieces each, the packers leave hardly more
padding together than one would alone.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revtide.llm.textscan import slices

SEQUENCE_TOKENS = 2048
END_TOKEN = 1
DOCS_PER_PACKER = 20_000

_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_CACHED_WORDS = 400_000


def encoder(tokenizer_json: str) -> Callable[[str], bytes]:
    """A function from text to its token ids, as little-endian unsigned 32-bit numbers.

    ``tokenizer_json`` is the content of a byte-level BPE file of the
    ``tokenizers`` library; the ids equal that library's. Words are encoded
    once and remembered: a token never spans the start of a word that follows
    a space.
    """
    import tiktoken

    spec = json.loads(tokenizer_json)
    vocab = spec["model"]["vocab"]
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    # The file spells bytes as printable characters: printable ones as
    # themselves, the others, in order, from U+0100 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in plain}
    byte_of |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in byte_of.values())}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in vocab.items() if token not in special}
    bpe = tiktoken.Encoding("packing", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens=special)

    class Words(dict):
        def __missing__(self, word: str) -> bytes:
            if len(self) >= _CACHED_WORDS:
                self.clear()
            ids = np.array(bpe.encode(word if self is first else " " + word, allowed_special="all"), "<u4").tobytes()
            self[word] = ids
            return ids

    first, later = Words(), Words()
    blank_run, word_start = re.compile(r" (?:\s|$)"), re.compile(r" (?=\S)")

    def encode(text: str) -> bytes:
        words = word_start.split(text) if blank_run.search(text) else text.split(" ")
        return first[words[0]] + b"".join([later[w] for w in words[1:]])

    return encode


def token_pieces(
    docs: DataFrame, tokenizer: str | None = None, size: int = SEQUENCE_TOKENS, end_token: int = END_TOKEN, with_ids: bool = True
) -> DataFrame:
    """Tokenised documents, cut into full windows and a remainder.

    ``tokenizer`` is the path of a byte-level BPE file, by default
    ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names. Returns
    doc_id, start, length, ids_crc32, doc_tokens and, if wanted, ids for each
    piece. Each document ends with ``end_token``, so an empty or null text is
    that token alone.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        spec = f.read()
    spec = docs.sparkSession.sparkContext.broadcast(spec)  # some MB, whatever the input

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder_of(spec)
        end = np.array([end_token], "<u4").tobytes()
        for part in (s for b in batches for s in slices(b)):
            rows, starts, lengths, sums, totals, ids = [], [], [], [], [], []
            for row, text in enumerate(part.column("text").to_pylist()):
                all_ids = (encode(text) if text else b"") + end
                for at in range(0, len(all_ids), 4 * size):
                    own = all_ids[at : at + 4 * size]
                    rows.append(row)
                    starts.append(at // 4)
                    lengths.append(len(own) // 4)
                    sums.append(zlib.crc32(own))
                    totals.append(len(all_ids) // 4)
                    ids.append(own)
            columns = [part.column("doc_id").take(pa.array(rows, pa.int64())), *(pa.array(x, pa.int64()) for x in (starts, lengths, sums, totals))]
            if with_ids:
                ends = np.cumsum([0, *lengths], dtype=np.int32)
                columns.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), np.int32))))
            yield pa.RecordBatch.from_arrays(columns, names)

    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", *["ids"] * with_ids]
    schema = ", ".join(f"{n} {'array<int>' if n == 'ids' else 'long'}" for n in names)
    return docs.select("doc_id", "text").mapInArrow(run, schema)


_ENCODERS: dict[int, Callable[[str], bytes]] = {}


def _encoder_of(spec) -> Callable[[str], bytes]:
    """One encoder per Python worker, kept from task to task with its words."""
    key = zlib.crc32(spec.value.encode())
    if key not in _ENCODERS:
        _ENCODERS[key] = encoder(spec.value)
    return _ENCODERS[key]


class OpenSequences:
    """Sequences that still have room, found by how much."""

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.open = [0] * (2 * self.leaves)  # a node holds how many sequences are below it
        self.by_room: list[list[tuple[int, int]]] = [[] for _ in range(size + 1)]

    def _count(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.open[node] += change
            node >>= 1

    def put(self, sequence: int, used: int, room: int) -> None:
        if room:
            self.by_room[room].append((sequence, used))
            self._count(room, 1)

    def take(self, length: int) -> tuple[int, int, int] | None:
        """(sequence, used, room) with the least room of at least ``length``."""
        node = length + self.leaves
        while node and not self.open[node]:
            while node & 1:  # a right child: go up until something lies further right
                node >>= 1
            node = node + 1 if node else 0
        if not node:
            return None
        while node < self.leaves:
            node = 2 * node if self.open[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._count(room, -1)
        return (*self.by_room[room].pop(), room)


def best_fit(pieces: DataFrame, size: int = SEQUENCE_TOKENS, packers: int = 1) -> DataFrame:
    """``pieces`` (with doc_id, start and length) with the sequence_id that
    holds each and its offset there. No sequence is longer than ``size``, and
    offsets leave no gap. sequence_id tells sequences apart; it isn't dense."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, made = OpenSequences(size), TaskContext.get().partitionId() << 40
        for b in batches:
            ids, offsets = [], []
            for length in b.column("length").to_pylist():
                found = waiting.take(length)
                if found is None:
                    found, made = (made, 0, size), made + 1
                sequence, used, room = found
                ids.append(sequence)
                offsets.append(used)
                waiting.put(sequence, used + length, room - length)
            yield pa.RecordBatch.from_arrays(
                [*b.columns, pa.array(ids, pa.int64()), pa.array(offsets, pa.int64())], [*b.schema.names, "sequence_id", "offset"]
            )

    schema = pieces.select("*").schema.add("sequence_id", "long").add("offset", "long")
    return (
        pieces.repartition(packers, F.xxhash64("doc_id", "start"))
        .sortWithinPartitions(F.desc("length"), "doc_id", "start")
        .mapInArrow(run, schema)
    )


def pack(docs: DataFrame, tokenizer: str | None = None, size: int = SEQUENCE_TOKENS, with_ids: bool = True) -> DataFrame:
    """All documents in sequences of at most ``size`` tokens; see
    :func:`token_pieces` and :func:`best_fit`. An empty table gives no pieces."""
    packers = max(1, docs.count() // DOCS_PER_PACKER)
    return best_fit(token_pieces(docs, tokenizer, size, with_ids=with_ids), size, packers)
