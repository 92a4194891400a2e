"""Phrases whose words stand together more often than chance would have it.

Phrases are counted as stripes: each word keys the counts of the phrases that
begin with it. Tasks make stripes of their own texts, and Spark adds them up
phrase by phrase. Scores need only these counts.

Most phrases are rare, and spelling them all out would move far more data than
the texts hold. So phrases are first counted by a hash, for one word more at a
time: those that share a slot are counted together, so a slot with a low count
has no frequent phrase. A frequent phrase has frequent parts only, so others are
left out before. Only phrases in slots with a high count get stripes, which
count them exactly. No stripe has to fit one task: its phrases are spread by
their own keys.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revtide.llm.tables import Scratch
from revtide.llm.textscan import Tokens, mix, ngrams, slices, tokens

MAX_WORDS = 5
MIN_COUNT = 100
TOP = 2000

# Phrases don't span these characters.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
_BREAKS = b" \t" + PIECE_ENDS

# Text from which a task makes one set of stripes.
_STRIPE_BYTES = 8_000_000

_MAX_SLOTS = 2**28
_BLOCKS = 256  # parts of the slots that are added up apart from each other


def _lang_codes(column: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The languages of a column, each row's number among them, and a hash of each."""
    coded = column.dictionary_encode()
    hashes = mix(np.array([zlib.crc32(x.encode()) for x in coded.dictionary.to_pylist()], np.uint64))
    return coded.dictionary, coded.indices.to_numpy(), hashes


@dataclass
class _Words:
    """The words of some texts, in order."""

    tokens: Tokens
    langs: pa.Array  #: the languages of the texts
    lang: np.ndarray  #: index of each word's language in ``langs``
    lang_hash: np.ndarray  #: hash of each word's language
    piece: np.ndarray  #: changes with the piece and with the text

    @classmethod
    def of(cls, part: pa.RecordBatch) -> _Words:
        t = tokens(part.column("text"), lower=True, breaks=_BREAKS)
        langs, lang, hashes = _lang_codes(part.column("lang"))
        lang = lang[t.text]
        ends = np.zeros(256, np.int64)
        ends[list(PIECE_ENDS)] = 1
        return cls(t, langs, lang, hashes[lang], np.cumsum(ends[t.raw])[t.start] + t.text)

    def phrases(self, words: int) -> np.ndarray:
        """First word of each phrase of ``words`` words."""
        at = np.arange(max(0, len(self.lang) - words + 1))
        return at[self.piece[at] == self.piece[at + words - 1]]

    def slots(self, words: int, slots: int) -> np.ndarray:
        """Slot of each run of ``words`` words, by its first word."""
        keys = ngrams(self.tokens.hashes, words)
        return ((keys ^ self.lang_hash[: len(keys)]) % np.uint64(slots)).astype(np.int64)

    def marked(self, words: int, bits: np.ndarray) -> np.ndarray:
        """Whether the slot of each run of ``words`` words is set in ``bits``."""
        slot = self.slots(words, 8 * len(bits))
        return (bits[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 > 0


def _busy_slots(texts: DataFrame, words: int, min_count: int, slots: int, shorter: np.ndarray | None) -> np.ndarray:
    """A bitmap of the slots whose phrases of ``words`` words occur ``min_count``
    times or more in all. With the bitmap of phrases one word ``shorter``, those
    with other parts don't count."""
    width = slots // _BLOCKS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (s for b in batches for s in slices(b, max_bytes=_STRIPE_BYTES)):
            w = _Words.of(part)
            at = w.phrases(words)
            if shorter is not None:
                there = w.marked(words - 1, shorter)
                at = at[there[at] & there[at + 1]]
            slot, n = np.unique(w.slots(words, slots)[at].astype(np.int32), return_counts=True)
            block, first = np.unique(slot // width, return_index=True)
            bounds = pa.array(np.append(first, len(slot)), pa.int32())
            lists = [pa.ListArray.from_arrays(bounds, pa.array(x, pa.int32())) for x in (slot % width, n)]
            yield pa.RecordBatch.from_arrays([pa.array(block, pa.int32()), *lists], ["block", "slot", "n"])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width)
        for b in batches:
            total += np.bincount(b.column("slot").flatten(), b.column("n").flatten(), width)
            block = b.column("block")[:1]
        bits = np.packbits(total >= min_count, bitorder="little")
        yield pa.RecordBatch.from_arrays([block, pa.array([bits.tobytes()], pa.binary())], ["block", "bits"])

    blocks = texts.mapInArrow(count, "block int, slot array<int>, n array<int>").groupBy("block").applyInArrow(add_up, "block int, bits binary")
    out = np.zeros((_BLOCKS, width // 8), np.uint8)
    for r in blocks.collect():  # at most _MAX_SLOTS bits in all
        out[r.block] = np.frombuffer(r.bits, np.uint8)
    return out.ravel()


def _stripes_of(w: _Words, busy: dict[int, np.ndarray | None]) -> pa.RecordBatch:
    """Stripes (lang, prefix, followers) of some texts; see ``stripes``."""
    t, lang = w.tokens, w.lang
    inside = np.ones(256, bool)
    inside[list(_BREAKS)] = False
    spelled = pa.Array.from_buffers(
        pa.large_string(), len(t.start),
        [None, pa.py_buffer(np.append(0, np.cumsum(t.end - t.start))), pa.py_buffer(t.raw[inside[t.raw]])],
    ).dictionary_encode()
    vocabulary, word = spelled.dictionary, spelled.indices.to_numpy().astype(np.int64)
    spell = lambda at: vocabulary.take(pa.array(word[at])).cast(pa.string())

    found = []
    for words, bits in busy.items():
        at = w.phrases(words)
        if bits is not None:
            at = at[w.marked(words, bits)[at]]
        phrase = lang[at].astype(np.int64)  # one number for each different phrase
        for k in range(words):
            if k > 1:
                phrase = np.unique(phrase, return_inverse=True)[1]
            phrase = phrase * len(vocabulary) + word[at + k]
        _, first, count = np.unique(phrase, return_index=True, return_counts=True)
        at = at[first]
        rest = pc.binary_join_element_wise(*[spell(at + k) for k in range(min(1, words - 1), words)], " ")
        found.append((at, np.full(len(at), words, np.int32), rest, count))
    at, words, count = (np.concatenate([f[i] for f in found]) for i in (0, 1, 3))
    rest = pa.concat_arrays([f[2] for f in found])

    stripe = lang[at].astype(np.int64) * (len(vocabulary) + 1) + np.where(words > 1, word[at] + 1, 0)
    order = np.argsort(stripe, kind="stable")
    at, words, stripe = at[order], words[order], stripe[order]
    opens = np.flatnonzero(np.append(True, stripe[1:] != stripe[:-1])[: len(stripe)])
    followers = pa.StructArray.from_arrays([pa.array(words), rest.take(pa.array(order)), pa.array(count[order])], ["words", "next", "n"])
    prefix = pc.if_else(pa.array(words[opens] > 1), spell(at[opens]), "")
    return pa.RecordBatch.from_arrays(
        [w.langs.take(pa.array(lang[at[opens]])), prefix, pa.ListArray.from_arrays(pa.array(np.append(opens, len(at)), pa.int32()), followers)],
        ["lang", "prefix", "followers"],
    )


def stripes(texts: DataFrame, busy: dict[int, np.ndarray | None]) -> DataFrame:
    """How often each phrase occurs, as its first word (``prefix``) and what
    follows it (``next``). Single words follow an empty prefix.

    ``texts`` has lang and text. ``busy`` has the lengths of the phrases to
    count, in words, each with a bitmap of the slots to which they are limited,
    or None for all."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (s for b in batches for s in slices(b, max_bytes=_STRIPE_BYTES)):
            yield _stripes_of(_Words.of(part), busy)

    own = texts.mapInArrow(run, "lang string, prefix string, followers array<struct<words: int, next: string, n: long>>")
    return own.select("lang", "prefix", F.inline("followers")).groupBy("lang", "words", "prefix", "next").agg(F.sum("n").alias("n"))


def frequent_phrases(texts: DataFrame, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT) -> tuple[DataFrame, DataFrame]:
    """(phrases, totals): lang, phrase, words and n of all phrases that occur
    ``min_count`` times, single words included; and the words of each language."""
    scratch = Scratch(texts.sparkSession, "collocations")
    # The stripe of the empty prefix, with all rare words in one entry.
    follower = F.when(F.col("n") >= min_count, F.col("next"))
    words = scratch.store(stripes(texts, {1: None}).groupBy("lang", follower.alias("phrase")).agg(F.sum("n").alias("n")))
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    found = words.where("phrase is not null").select("lang", "phrase", F.lit(1).alias("words"), "n")
    slots = 2**20
    while slots < min((words.agg(F.sum("n")).first()[0] or 0) // 2, _MAX_SLOTS):
        slots *= 2
    busy, shorter = {}, None
    for k in range(2, max_words + 1):
        shorter = _busy_slots(texts, k, min_count, slots, shorter)
        if not shorter.any():
            break
        busy[k] = shorter
    if busy:
        longer = stripes(texts, busy).where(F.col("n") >= min_count)
        found = found.unionByName(scratch.store(longer.select("lang", F.concat_ws(" ", "prefix", "next").alias("phrase"), "words", "n")))
    return found, totals


def collocations(docs: DataFrame, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language by how much more often their words
    stand together than by chance.

    A phrase has 2 to ``max_words`` words and occurs ``min_count`` times or
    more. Cut in two, it scores 1000 * a * n / (l * r), rounded down: a, l and r
    are the occurrences of the phrase and its two parts, n those of all words.
    The cut with the lowest score counts, the earliest of equal ones. A phrase
    that always stands in the same longer one is left out. A-Z count as a-z.

    Returns lang, rank, phrase, a, l, r, n and score. Equal scores are ordered by
    a, then by phrase. A null lang counts as ``und``; null and empty texts have no
    words; repeated rows count each; an empty table has no phrases.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    found, totals = frequent_phrases(texts, max_words, min_count)
    count = found.select("lang", "phrase", "n")
    cut = (
        found.where("words > 1").withColumnRenamed("n", "a")
        .select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
        .select("*", F.expr("substring_index(phrase, ' ', k)").alias("first"), F.expr("substring_index(phrase, ' ', k - words)").alias("rest"))
        .join(count.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
        .join(count.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
        .join(totals.withColumnRenamed("total", "n"), "lang")
    )
    # Whole numbers of up to 38 digits.
    score = F.expr("(1000 * cast(a as decimal(19,0)) * cast(n as decimal(16,0))) div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))")
    lowest = cut.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("low"))
    # Where a phrase always stands in a longer one, it does so in one that has a single word more.
    shorter = F.array(F.expr("substring_index(phrase, ' ', words - 1)"), F.expr("substring_index(phrase, ' ', 1 - words)"))
    extended = (
        found.where("words > 2").select("lang", F.explode(shorter).alias("phrase"), "n")
        .groupBy("lang", "phrase").agg(F.max("n").alias("longest"))
    )
    kept = lowest.join(extended, ["lang", "phrase"], "left").where("longest is null or longest < a")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (
        kept.select("lang", "phrase", "a", "low.l", "low.r", "n", "low.score")
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
        .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
    )
