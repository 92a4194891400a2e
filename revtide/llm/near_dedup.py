"""Near-duplicate groups by MinHash.

A document is the set of its distinct word shingles. One hash function fills
all signature bins at once (one-permutation hashing); an empty bin takes the
value of the first filled bin in its own random order of bins (optimal
densification). Signatures are cut into bands, and documents that agree on a
band share a bucket.

Within a bucket only the member with the smallest id is compared with the
others, so a bucket of n documents gives n - 1 candidate pairs. Each pair is
confirmed on the full shingle sets. Large groups of copies settle here.

In some buckets, members of several groups remain that haven't met. They are
compared where they share a rare shingle: of two similar sets, the rarest fifth
or so must have one in common. So no link is lost to the star shape, and many
documents with a common passage don't meet because of it.

Documents with equal sets are folded into one representative first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revtide.llm.tables import Scratch
from revtide.llm.textscan import mix, ngrams, powers, slices, tokens

SHINGLE_WORDS = 5
MIN_PERCENT = 80
# At a similarity of 0.8, a pair shares no band with a probability of 3e-6.
BANDS, BAND_BINS = 32, 5

_SEED = np.uint64(0xA0761D6478BD642F)


def shingle_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Each text's sorted distinct shingle hashes. A text with fewer words
    than a shingle has its whole word sequence as the only element."""
    t = tokens(column, lower=True)
    grams = ngrams(t.hashes, words)
    for a, b in zip(t.first[:-1], t.first[1:]):
        if b - a >= words:
            yield np.unique(grams[a : b - words + 1])
        elif b > a:
            yield ngrams(t.hashes[a:b], int(b - a))
        else:
            yield np.zeros(0, np.uint64)


class Signer:
    """Turns shingle sets into signatures and band keys."""

    def __init__(self, bands: int, band_bins: int):
        self.bands, self.bins = bands, bands * band_bins
        step = 2**64 // self.bins
        self.edges = np.array([i * step for i in range(self.bins)], np.uint64)
        rng = np.random.default_rng(7)
        self.order = np.stack([rng.permutation(self.bins) for _ in range(self.bins)])

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """One row per (non-empty) set: the least hash of each bin."""
        out = np.zeros((len(sets), self.bins), np.uint64)
        filled = np.zeros((len(sets), self.bins), bool)
        for row, s in enumerate(sets):
            at = np.searchsorted(s, self.edges)
            filled[row] = at < np.append(at[1:], len(s))
            out[row] = s[np.minimum(at, len(s) - 1)]
        row, empty = np.nonzero(~filled)
        for turn in range(self.bins):
            if len(row) == 0:
                break
            source = self.order[empty, turn]
            found = filled[row, source]
            out[row[found], empty[found]] = out[row[found], source[found]]
            row, empty = row[~found], empty[~found]
        return out

    def band_keys(self, sets: list[np.ndarray]) -> np.ndarray:
        sig = mix(self.signatures(sets)).reshape(len(sets), self.bands, -1)
        keys = (sig * powers(sig.shape[2])).sum(axis=2, dtype=np.uint64)
        return mix(keys + np.arange(1, self.bands + 1, dtype=np.uint64) * _SEED)


def sketch(docs: DataFrame, words: int, bands: int = BANDS, band_bins: int = BAND_BINS) -> DataFrame:
    """Per row: doc_id, n_shingles, a 128-bit fingerprint of the set and band keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signer = Signer(bands, band_bins)
        for part in (s for b in batches for s in slices(b)):
            sets = list(shingle_sets(part.column("text"), words))
            size = np.array([len(s) for s in sets], np.int64)
            full = np.flatnonzero(size)
            keys = signer.band_keys([sets[i] for i in full]).view(np.int64)
            ends = np.cumsum(np.where(size > 0, bands, 0), dtype=np.int32)
            prints = [
                np.array([mix(s ^ seed).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)
                for seed in (_SEED, ~_SEED)
            ]
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"), pa.array(size), pa.array(prints[0]), pa.array(prints[1]),
                    pa.ListArray.from_arrays(pa.array(np.append(np.int32(0), ends)), pa.array(keys.ravel())),
                ],
                ["doc_id", "n_shingles", "print_a", "print_b", "bands"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_shingles long, print_a long, print_b long, bands array<long>"
    )


def _sets(docs: DataFrame, words: int) -> DataFrame:
    """doc_id and shingle set of each row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (s for b in batches for s in slices(b)):
            sets = [s.view(np.int64) for s in shingle_sets(part.column("text"), words)]
            ends = np.cumsum([0, *map(len, sets)], dtype=np.int32)
            values = pa.array(np.concatenate([*sets, np.zeros(0, np.int64)]))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends), values)], ["doc_id", "shingles"]
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, shingles array<long>")


def components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """Connected components of ``links`` (a, b): node and the smallest node it
    can reach.

    Alternates two steps, each a grouping with a join, until nothing changes:
    every node hands its larger neighbours, then its smaller ones, to its
    smallest neighbour.
    """
    def state(edges: DataFrame):
        return edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()

    edges = scratch.store(
        links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
        .where("node != root").distinct()
    )
    now, before = state(edges), None
    while now != before:
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("low"))
        large = (
            both.join(least, "node")
            .where("root > node")
            .select(F.col("root").alias("node"), F.least("low", "node").alias("root"))
            .distinct()
        )
        low = large.groupBy("node").agg(F.min("root").alias("low"))
        edges = scratch.store(
            large.join(low, "node")
            .select(F.explode(F.array(
                F.struct("node", F.col("low").alias("root")),
                F.struct(F.col("root").alias("node"), F.col("low").alias("root")),
            )).alias("e"))
            .select("e.*").where("node != root").distinct()
        )
        now, before = state(edges), now
    return edges


def _confirmed(pairs: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """The ``pairs`` (a, b) that are similar enough on their full sets."""
    both = F.size(F.array_intersect("x", "y"))
    return (
        pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x")), "a")
        .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y")), "b")
        .where(100 * both >= min_percent * (F.size("x") + F.size("y") - both))
        .select("a", "b")
    )


def _sharing_rare_shingles(docs: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """Pairs (a, b) of ``docs`` (doc_id, root) with different roots that may be
    similar enough.

    Put all shingles in one order, the rarest first. What two sets share lies at
    or behind their first shared shingle, in both. So that one must come early
    enough in each set to leave room for all that similar sets need to share.
    """
    own = sets.join(docs, "doc_id").select(
        "doc_id", "root", F.xxhash64("shingles").alias("of_set"), F.size("shingles").alias("n"), F.explode("shingles").alias("shingle")
    )
    # Others have no part in what sets share.
    repeated = own.groupBy("shingle").agg(F.count("*").alias("seen")).where("seen > 1")
    one_set = Window.partitionBy("doc_id", "of_set").orderBy(F.desc("seen"), F.desc("shingle"))
    rare = (
        own.join(repeated, "shingle").withColumn("room", F.row_number().over(one_set))
        .where(100 * F.col("room") >= min_percent * F.col("n")).select("shingle", "doc_id", "root", "n", "room")
    )
    other = rare.select("shingle", *[F.col(c).alias(f"other_{c}") for c in ("doc_id", "root", "n", "room")])
    enough = (100 + min_percent) * F.least("room", "other_room") >= min_percent * (F.col("n") + F.col("other_n"))
    return (
        rare.join(other, (rare["shingle"] == other["shingle"]) & (F.col("root") < F.col("other_root")) & enough)
        .select(F.col("doc_id").alias("a"), F.col("other_doc_id").alias("b")).distinct()
    )


def near_duplicates(
    docs: DataFrame,
    words: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
    n_bands: int = BANDS,
    band_bins: int = BAND_BINS,
) -> DataFrame:
    """Groups of documents linked by a similarity of ``min_percent`` or more.

    Words are runs of characters other than the space and U+0009 to U+000D,
    with A-Z lower-cased. The similarity of two documents is the share of
    their shingles that both have.

    Returns one row per row of ``docs``: doc_id, n_shingles, component_id (the
    smallest doc_id reachable over links) and kept (it is that document).
    Texts that are null or without words are linked with nothing. Rows with a
    null doc_id are kept, with a null component_id. Rows that repeat a doc_id
    are one document: a link of any of them counts for all.
    """
    scratch = Scratch(docs.sparkSession, "near-dedup")
    rows = scratch.store(sketch(docs, words, n_bands, band_bins))
    named = rows.where("doc_id is not null and n_shingles > 0")
    prints = ["n_shingles", "print_a", "print_b"]
    # One representative per distinct set: its smallest id.
    same = named.groupBy(*prints).agg(F.min("doc_id").alias("rep"), F.count("*").alias("copies"))
    many = scratch.store(same.where("copies > 1").drop("copies"))
    copies = named.select("doc_id", *prints).join(many, prints).select(F.col("doc_id").alias("a"), F.col("rep").alias("b"))
    firsts = (
        named.join(many, prints, "left")
        .where("rep is null or rep = doc_id")
        .select("doc_id", "n_shingles", F.explode("bands").alias("bucket"))
    )
    shared = firsts.groupBy("bucket").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    waiting = scratch.store(firsts.join(shared.select("bucket", "low"), "bucket").select("bucket", "low", "doc_id", "n_shingles").distinct())
    sets = scratch.store(_sets(docs.join(waiting.select("doc_id").distinct(), "doc_id", "left_semi"), words))
    stars = waiting.where("doc_id != low").join(named.select(F.col("doc_id").alias("low"), F.col("n_shingles").alias("n_low")).distinct(), "low")
    stars = stars.where(100 * F.least("n_shingles", "n_low") >= min_percent * F.greatest("n_shingles", "n_low"))
    found = _confirmed(stars.select(F.col("low").alias("a"), F.col("doc_id").alias("b")).distinct(), sets, min_percent)
    links = components(copies.where("a != b").unionByName(found), scratch)

    root = lambda df: df.join(links.select(F.col("node").alias("doc_id"), "root"), "doc_id", "left").withColumn("root", F.coalesce("root", "doc_id"))
    rest = root(waiting.where("doc_id != low").select("bucket", "doc_id"))
    split = rest.groupBy("bucket").agg(F.min("root").alias("first"), F.max("root").alias("last")).where("first != last")
    unmet = scratch.store(rest.join(split.select("bucket"), "bucket").select("doc_id", "root").distinct())
    late = scratch.store(_confirmed(_sharing_rare_shingles(unmet, sets, min_percent), sets, min_percent))
    if not late.isEmpty():
        # Groups that belong together; their members keep out of this.
        ends = root(late.select(F.col("a").alias("doc_id"), "b")).select(F.col("root").alias("a"), F.col("b").alias("doc_id"))
        merged = components(root(ends).select("a", F.col("root").alias("b")), scratch).select(F.col("node").alias("root"), F.col("root").alias("new"))
        members = links.unionByName(merged.select(F.col("root").alias("node"), "root"))
        links = members.join(merged, "root", "left").select("node", F.coalesce("new", "root").alias("root"))
    roots = links.groupBy(F.col("node").alias("doc_id")).agg(F.min("root").alias("root"))
    return (
        rows.select("doc_id", "n_shingles")
        .join(roots, "doc_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )
