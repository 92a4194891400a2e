"""Documents that contain benchmark passages, also in another order.

Texts are compared by greedy string tiling: the longest common run of words
that overlaps no earlier tile is marked, again and again, until no run of
``min_match`` words is left. The share of a benchmark item's words under tiles
tells whether a document contains it, wherever the pieces stand.

Runs of ``min_match`` words are found by rolling hashes and an equi-join with
those of the benchmark. Documents first drop runs whose bit is not set in a
bitmap of the benchmark's hashes. The bitmap has a fixed size, so large
benchmarks only let more runs through; the join is exact in any case.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revtide.llm.textscan import ngrams, slices, tokens

MIN_MATCH = 5
MIN_COVERAGE = 0.6

BITMAP_BITS = 2**24
_BLOCK_BITS = 2**15  # bits in one value of Spark's bitmap aggregate

# All ASCII characters but letters and digits separate words here, so that
# new punctuation doesn't hide a passage.
_BREAKS = bytes(c for c in range(128) if not chr(c).isalnum())


def _runs(column: pa.Array, n: int) -> tuple[np.ndarray, ...]:
    """Hash, text and position of each run of ``n`` words, and all texts' word counts."""
    t = tokens(column, lower=True, breaks=_BREAKS)
    keys, text = ngrams(t.hashes, n), t.text
    at = np.flatnonzero(text[: len(keys)] == text[n - 1 : n - 1 + len(keys)])
    return keys[at], text[at], at - t.first[text[at]], np.diff(t.first)


def _benchmark_runs(benchmark: DataFrame, n: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (s for b in batches for s in slices(b)):
            keys, row, place, size = _runs(part.column("text"), n)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.view(np.int64)), part.column("item_id").take(pa.array(row)), pa.array(place), pa.array(size[row])],
                ["run_key", "item_id", "item_at", "item_words"],
            )

    return benchmark.select("item_id", "text").distinct().mapInArrow(
        run, "run_key long, item_id long, item_at long, item_words long"
    )


def _bitmap(runs: DataFrame) -> np.ndarray:
    """One bit for each slot of the hashes; at most BITMAP_BITS / 8 bytes."""
    slot = F.pmod("run_key", F.lit(BITMAP_BITS))
    blocks = (
        runs.groupBy((slot / _BLOCK_BITS).cast("int").alias("block"))
        .agg(F.bitmap_construct_agg(slot % _BLOCK_BITS).alias("bits")).collect()
    )
    out = np.zeros((BITMAP_BITS // _BLOCK_BITS, _BLOCK_BITS // 8), np.uint8)
    for b in blocks:
        out[b.block] = np.frombuffer(b.bits, np.uint8)
    return out.ravel()


def tiles(doc_at: np.ndarray, item_at: np.ndarray, n: int) -> list[tuple[int, int, int]]:
    """Greedy tiling of a document and an item from the places where they share
    runs of ``n`` words: (start in document, start in item, words) per tile."""
    order = np.lexsort((item_at, item_at - doc_at))
    d, i = doc_at[order], item_at[order]
    new = np.ones(len(d), bool)
    new[1:] = (np.diff(i) != 1) | (np.diff(d) != 1)
    opens = np.flatnonzero(new)
    sizes = np.diff(np.append(opens, len(d))) + n - 1
    waiting = [(-int(k), int(a), int(b)) for k, a, b in zip(sizes, i[opens], d[opens])]
    heapq.heapify(waiting)
    used_i, used_d, found = set(), set(), []
    while waiting:
        size, a, b = heapq.heappop(waiting)
        free = [a + k not in used_i and b + k not in used_d for k in range(-size)]
        if all(free):
            found.append((b, a, -size))
            used_i.update(range(a, a - size))
            used_d.update(range(b, b - size))
            continue
        k = 0
        while k < -size:  # what earlier tiles left of this match waits for its turn
            end = k
            while end < -size and free[end]:
                end += 1
            if end - k >= n:
                heapq.heappush(waiting, (k - end, a + k, b + k))
            k = end + 1
    return found


def contaminated(
    docs: DataFrame, benchmark: DataFrame, min_match: int = MIN_MATCH, min_coverage: float = MIN_COVERAGE
) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains.

    Words are compared without case and punctuation. Returns doc_id, item_id,
    item_words, covered_words, coverage (their ratio, at least
    ``min_coverage``) and n_tiles. An item with fewer than ``min_match`` words
    must stand in the document whole. Null and empty texts match nothing. Rows
    with a null doc_id or item_id are left out. Rows that repeat a doc_id count
    as one text.
    """
    items = benchmark.where("item_id is not null")
    found = _matches(docs, _benchmark_runs(items, min_match), min_match, min_coverage)
    for words in range(1, min_match):
        short = _benchmark_runs(items, words).where(F.col("item_words") == words)
        if not short.isEmpty():
            found = found.unionByName(_matches(docs, short, words, 1.0))
    return found


def _matches(docs: DataFrame, runs: DataFrame, min_match: int, min_coverage: float) -> DataFrame:
    bitmap = _bitmap(runs)

    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (s for b in batches for s in slices(b)):
            keys, row, place, _ = _runs(part.column("text"), min_match)
            slot = keys % np.uint64(BITMAP_BITS)
            bits = bitmap[(slot >> np.uint64(3)).astype(np.int64)] >> (slot & np.uint64(7)).astype(np.uint8)
            some = np.flatnonzero(bits & 1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[some].view(np.int64)), part.column("doc_id").take(pa.array(row[some])), pa.array(place[some])],
                ["run_key", "doc_id", "doc_at"],
            )

    def tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = []
            for places in b.column("places"):
                at = places.values
                found.append(tiles(at.field(0).to_numpy(), at.field(1).to_numpy(), min_match))
            covered = [sum(t[2] for t in f) for f in found]
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id"), b.column("item_id"), b.column("item_words"),
                 pa.array(covered, pa.int64()), pa.array(map(len, found), pa.int64())],
                ["doc_id", "item_id", "item_words", "covered_words", "n_tiles"],
            )

    shared = (
        docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(seeds, "run_key long, doc_id long, doc_at long")
        .join(runs, "run_key")
        .groupBy("doc_id", "item_id", "item_words")
        # Too few different runs can't cover enough of the item.
        .agg(F.collect_set(F.struct("doc_at", "item_at")).alias("places"))
        .where(F.size("places") * min_match >= min_coverage * F.col("item_words"))
    )
    return (
        shared.mapInArrow(tile, "doc_id long, item_id long, item_words long, covered_words long, n_tiles long")
        .withColumn("coverage", F.col("covered_words") / F.col("item_words"))
        .where(F.col("coverage") >= min_coverage)
    )


def decontaminate(docs: DataFrame, benchmark: DataFrame, **limits) -> DataFrame:
    """``docs`` without documents that contain a benchmark item; rows with a
    null doc_id stay, and so do clean texts that share their id with another."""
    key = F.when(F.col("doc_id").isNotNull(), F.xxhash64("doc_id", "text"))
    leaked = contaminated(docs.select(key.alias("doc_id"), "text"), benchmark, **limits).select(F.col("doc_id").alias("leaked")).distinct()
    return docs.join(leaked, key == leaked["leaked"], "left_anti")
