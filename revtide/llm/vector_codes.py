"""Compression of embedding vectors to short codes.

A vector is rounded to whole numbers and cut into equal consecutive parts.
Each part position has a codebook of a few entries, and a part is stored as
the number of its nearest entry. Codebooks are improved in rounds: every part
goes to its nearest entry, then each entry moves to the mean of its parts.

The different parts of a slice of vectors form a trie, one level per
dimension. Walking it depth first carries the distances to all entries along,
so parts with a common beginning share the work for it. A leaf takes the
nearest entry and counts for as many vectors as have that part. Tasks send
only sums per entry, whose number doesn't depend on the input.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revtide.llm.tables import Scratch

PARTS = 16
ENTRIES = 64  # at most 256: an entry's number takes two hexadecimal digits
ROUNDS = 2
STEPS_PER_UNIT = 256

# Components are kept within this many steps, so that squared distances fit 64 bits.
MAX_STEPS = 2**26

# Leaves whose distances are held at once, and components rounded at once.
_BLOCK_LEAVES = 4096
_BLOCK_COMPONENTS = 1_000_000


@dataclass
class Codebooks:
    """Entries of each part position, in whole steps."""

    size: int  #: components of a vector
    entries: list[np.ndarray]  #: one matrix per part position: entries x components

    def part(self, vectors: np.ndarray, position: int) -> np.ndarray:
        n = len(self.entries)
        return vectors[:, self.size * position // n : self.size * (position + 1) // n]

    def digest(self) -> str:
        """SHA-256 of all components as decimal text, by part, entry and place, joined by commas."""
        return hashlib.sha256(",".join(str(x) for e in self.entries for x in e.ravel().tolist()).encode()).hexdigest()


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """Rows whose ``embedding`` is there and has only finite components."""
    x = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))
    return vectors.where(F.col("embedding").isNotNull() & F.forall(F.col("embedding").cast("array<double>"), x))


def _steps(column: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """Vectors of one length as whole steps, in slices, each with its first row."""
    rows = max(1, _BLOCK_COMPONENTS // max(size, 1))
    for at in range(0, len(column), rows):
        x = column.slice(at, rows).flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        whole = np.clip(np.floor(x * STEPS_PER_UNIT), -MAX_STEPS, MAX_STEPS).astype(np.int64)
        yield at, whole.reshape(len(column.slice(at, rows)), size)


def _walk(leaves: np.ndarray, depth: int, distance: np.ndarray, entries: np.ndarray, found: list) -> None:
    """Visit the sorted, different ``leaves`` below one node of the trie.

    ``distance`` holds the node's squared distance to each entry over the
    ``depth`` components that its leaves share. (Nearest entry, distance) of
    the leaves are appended to ``found`` in order.
    """
    width = leaves.shape[1]
    if len(leaves) > _BLOCK_LEAVES and depth < width:
        value = leaves[:, depth]
        opens = np.flatnonzero(np.append(True, value[1:] != value[:-1]))
        for a, b in zip(opens, np.append(opens[1:], len(leaves))):
            _walk(leaves[a:b], depth + 1, distance + (value[a] - entries[:, depth]) ** 2, entries, found)
        return
    # A small subtree: all its nodes of one depth at once.
    distances, node = distance[None], np.zeros(len(leaves), np.int64)
    opens = np.zeros(len(leaves), bool)
    opens[:1] = True
    for d in range(depth, width):
        opens[1:] |= leaves[1:, d] != leaves[:-1, d]
        first = np.flatnonzero(opens)
        distances = distances[node[first]] + (leaves[first, d, None] - entries[:, d]) ** 2
        node = np.cumsum(opens) - 1
    best = distances.argmin(axis=1)  # the first of equally near entries
    found.append((best[node], distances[np.arange(len(best)), best][node]))


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, ...]:
    """The different rows of ``parts`` with their nearest entries.

    Returns them sorted, how often each occurs, its entry, its squared
    distance, and the place of each row of ``parts`` among them."""
    order = np.lexsort(parts.T[::-1]) if parts.shape[1] else np.arange(len(parts))
    ranked = parts[order]
    opens = np.append(True, (ranked[1:] != ranked[:-1]).any(axis=1))
    leaves = ranked[opens]
    place = np.empty(len(parts), np.int64)
    place[order] = np.cumsum(opens) - 1
    found: list[tuple[np.ndarray, np.ndarray]] = []
    _walk(leaves, 0, np.zeros(len(entries), np.int64), entries, found)
    entry, distance = (np.concatenate(x) for x in zip(*found))
    return leaves, np.bincount(place), entry, distance, place


def first_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES) -> Codebooks:
    """Codebooks made of the vectors with the smallest ids."""
    rows = vectors.select("vec_id", "embedding").orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(entries).collect()
    size = len(rows[0].embedding) if rows else 0
    start = pa.array([r.embedding for r in rows if len(r.embedding) == size], pa.list_(pa.float64()))
    whole = np.concatenate([np.zeros((0, size), np.int64), *(v for _, v in _steps(start, size))])
    books = Codebooks(size, [whole] * parts)
    return Codebooks(size, [books.part(whole, p) for p in range(parts)])


def improve(vectors: DataFrame, books: Codebooks) -> Codebooks:
    """Move each entry to the mean of the parts nearest to it, rounded down;
    entries without parts stay."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [np.zeros((len(e), e.shape[1] + 1), np.int64) for e in books.entries]
        for batch in batches:
            for _, whole in _steps(batch.column("embedding"), books.size):
                for p, entries in enumerate(books.entries):
                    leaves, count, entry, _, _ = nearest(books.part(whole, p), entries)
                    np.add.at(sums[p], entry, np.column_stack([leaves, np.ones_like(count)]) * count[:, None])
        total = np.concatenate([s.ravel() for s in sums])
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["slot", "total"])

    totals = vectors.select("embedding").mapInArrow(run, "slot long, total long")
    # One number per component of the codebooks, and one per entry.
    found = totals.groupBy("slot").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()
    by_slot = {r.slot: int(r.total) for r in found}
    improved, at = [], 0
    for entries in books.entries:
        n, width = entries.shape
        new = entries.copy()
        for e in range(n):
            count = by_slot.get(at + width, 0)
            if count:
                new[e] = [by_slot.get(at + d, 0) // count for d in range(width)]
            at += width + 1
        improved.append(new)
    return Codebooks(books.size, improved)


def encode(vectors: DataFrame, books: Codebooks) -> DataFrame:
    """vec_id and label with the ``code`` of each vector (two hexadecimal digits
    per part) and its ``error``, the squared distance to what the code stands for."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, whole in _steps(batch.column("embedding"), books.size):
                code, error = np.zeros((len(whole), len(books.entries)), np.uint8), np.zeros(len(whole), np.int64)
                for p, entries in enumerate(books.entries):
                    _, _, entry, distance, place = nearest(books.part(whole, p), entries)
                    code[:, p] = entry[place]
                    error += distance[place]
                part = batch.slice(at, len(whole))
                yield pa.RecordBatch.from_arrays(
                    [part.column("vec_id"), part.column("label"), pa.array([c.tobytes().hex() for c in code], pa.string()), pa.array(error)],
                    ["vec_id", "label", "code", "error"],
                )

    kinds = vectors.select("vec_id", "label").schema
    return vectors.select("vec_id", "label", "embedding").mapInArrow(run, kinds.add("code", "string").add("error", "long"))


def compress(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> DataFrame:
    """Codes of all vectors of a table with ``vec_id``, ``embedding`` and ``label``.

    Returns vec_id, code, error, label_error (the errors of all vectors with
    the same label, null being a label of its own) and codebooks_sha256.

    Rows are left out if their vector is null, has a null, infinite or NaN
    component, or another length than the vector with the smallest id.
    Repeated rows count each. Components beyond 2**18 count as 2**18. Of
    equally near entries the first is taken. A length that ``parts`` doesn't
    divide gives parts that differ by one component. An empty table has no codes.
    """
    scratch = Scratch(vectors.sparkSession, "vector-codes")
    known = whole_vectors(vectors)
    books = first_codebooks(known, parts, entries)
    known = known.where(F.size("embedding") == books.size)
    for _ in range(rounds):
        books = improve(known, books)
    coded = scratch.store(encode(known, books))
    by_label = coded.groupBy(F.col("label").alias("same_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("same_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256")
    )
