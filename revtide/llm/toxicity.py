"""Toxicity of texts whose words may be disguised.

Writers hide words by look-alike characters (``1d10t``), by spacing letters out
(``i d i o t``) and by repeating them (``idiooot``). Such a spelling is read as
the output of a noisy channel: it spans a lattice of possible letters, and the
Viterbi path under a letter trigram model of the whole corpus restores the
word. Words without such marks have a single reading and are left alone.

The restored text is scored by a logistic model over words, learned from
labelled documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revtide.llm.tables import Scratch, labelled_sample
from revtide.llm.textscan import slices, text_bytes, tokens

# The word model is fitted on at most about this many labelled documents.
SAMPLE_ROWS = 20_000
# Words (hashed to slots) that tell the labels apart best get a weight.
WEIGHTED_WORDS = 300
_SLOTS = 2**22

# Letters that a look-alike character can stand for.
LOOKALIKES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t",
}
SPACERS = " .-_*"

# Log-probabilities of the channel: a look-alike stands for itself, a gap between
# single letters ends a word, a letter in a run of three or more is a repetition.
_AS_ITSELF, _GAP, _REPEATED = -6.0, -4.0, -1.0

_EDGE = 26  # anything that isn't an ASCII letter
_CODE = np.full(256, _EDGE, np.int64)
_CODE[97:123] = _CODE[65:91] = np.arange(26)

_LETTER = _CODE < _EDGE
_LOOK = np.zeros(256, bool)
_LOOK[[ord(c) for c in LOOKALIKES]] = True
_SPACER = np.zeros(256, bool)
_SPACER[[ord(c) for c in SPACERS]] = True
_WORD_BREAKS = bytes(c for c in range(128) if not chr(c).isalnum())


def letter_model(docs: DataFrame) -> np.ndarray:
    """Log-probability of each letter after each pair of letters, counted over
    all texts. Each task sends its counts of the 27**3 combinations."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(27**3, np.int64)
        for part in (s for b in batches for s in slices(b)):
            code = _CODE[text_bytes(part.column("text"))[0]]
            seen += np.bincount((code[:-2] * 27 + code[1:-1]) * 27 + code[2:], minlength=27**3)
        slots = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(seen[slots])], ["slot", "n"])

    found = docs.select("text").mapInArrow(run, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).collect()
    n = np.zeros(27**3)
    n[[r.slot for r in found]] = [r.n for r in found]
    n = n.reshape(27, 27, 27)
    pairs = n.sum(axis=0)
    after_one = (pairs + 0.5) / (pairs + 0.5).sum(axis=1, keepdims=True)
    return np.log((n + 5 * after_one) / (n.sum(axis=2, keepdims=True) + 5))


def decoder(model: np.ndarray) -> Callable[[str], str]:
    """A function that restores one disguised spelling."""
    logs = model.tolist()

    @lru_cache(maxsize=100_000)
    def decode(seen: str) -> str:
        seen = seen.lower()
        paths = {(_EDGE, _EDGE): (0.0, "")}  # the last two letters: best score, its text
        for i, c in enumerate(seen):
            readings = [(x, 0.0) for x in LOOKALIKES.get(c, "")]
            readings.append((c, _GAP if c in SPACERS else _AS_ITSELF if readings else 0.0))
            silent = 0.0 if c in SPACERS else _REPEATED if i and c == seen[i - 1] and c * 3 in seen else None
            after: dict[tuple[int, int], tuple[float, str]] = {}
            for (a, b), (score, text) in paths.items():
                steps = [
                    ((b, k), score + cost + logs[a][b][k], text + x)
                    for x, cost in readings for k in (ord(x) - 97 if "a" <= x <= "z" else _EDGE,)
                ]
                if silent is not None:
                    steps.append(((a, b), score + silent, text))
                for state, value, spelled in steps:
                    if state not in after or value > after[state][0]:
                        after[state] = (value, spelled)
            paths = after
        return max((score + logs[a][b][_EDGE], text) for (a, b), (score, text) in paths.items())[1]

    return decode


def disguised(raw: np.ndarray, offsets: np.ndarray) -> list[tuple[int, int]]:
    """Byte ranges of spellings that need decoding, in order: words with a
    look-alike beside a letter or with a letter three times in a row, and at
    least three single characters with equal gaps. Three digits or signs
    alone are left as a number."""
    if len(raw) < 3:
        return []
    letter, look, spacer = _LETTER[raw], _LOOK[raw], _SPACER[raw]
    marks = np.zeros(len(raw), bool)
    marks[:-2] = letter[:-2] & (raw[:-2] == raw[1:-1]) & (raw[:-2] == raw[2:])
    hidden = np.append(0, np.cumsum(marks | look))
    inside = np.ones(len(raw) + 1, bool)
    inside[offsets] = False  # neighbours in one text
    marks[:-1] |= look[:-1] & letter[1:] & inside[1:-1]
    marks[1:] |= look[1:] & letter[:-1] & inside[1:-1]
    # Words are runs of letters and look-alikes here; punctuation isn't touched.
    char = letter | look
    edge = np.flatnonzero(~char)
    inner = offsets[1:-1]
    edge = np.unique(np.concatenate([edge, inner - 0.5]))  # a word ends with its text
    at = np.flatnonzero(marks & char)
    k = np.searchsorted(edge, at)
    start = np.where(k > 0, np.floor(np.append(-1.0, edge)[k]) + 1, 0).astype(np.int64)
    end = np.ceil(np.append(edge, len(raw))[k]).astype(np.int64)
    closing = np.isin(raw, list(b"!|+"))  # at the end of a word these are punctuation
    while (more := (end > start) & closing[end - 1]).any():
        end = end - more
    odd = hidden[end] > hidden[start]
    spans = set(zip(start[odd].tolist(), end[odd].tolist()))
    # Single characters: one character between two gaps.
    gap_before = np.append(True, ~char[:-1])
    gap_after = np.append(~char[1:], True)
    starts = offsets[(offsets > 0) & (offsets < len(raw))]
    gap_before[starts] = gap_after[starts - 1] = True
    single = np.flatnonzero(char & gap_before & gap_after)
    if len(single) > 2:
        own = np.searchsorted(offsets, single, "right")
        others = np.cumsum(~spacer)
        joined = (np.diff(own) == 0) & (others[single[1:] - 1] == others[single[:-1]])
        gap = np.where(joined, np.diff(single), 0)
        first = np.flatnonzero(np.append(True, gap[1:] != gap[:-1]))
        last = np.append(first[1:], len(gap))
        lettered = np.append(0, np.cumsum(letter[single]))
        long = (gap[first] > 0) & (last - first >= 2) & ((last - first >= 3) | (lettered[last + 1] > lettered[first]))
        spans.update(zip(single[first[long]].tolist(), (single[last[long]] + 1).tolist()))
    out, upto = [], 0
    for a, b in sorted(spans):
        while b > a and closing[b - 1]:
            b -= 1
        if a >= upto and b > a:
            out.append((a, b))
            upto = b
    return out


def restore(column: pa.Array, decode: Callable[[str], str]) -> pa.Array:
    """The texts with disguised words spelled out. Null texts become empty."""
    raw, offsets = text_bytes(column)
    spans = disguised(raw, offsets)
    blob, parts, upto = raw.tobytes(), [], 0
    grown = np.zeros(len(spans), np.int64)
    for i, (a, b) in enumerate(spans):
        new = decode(blob[a:b].decode()).encode()
        parts += [blob[upto:a], new]
        grown[i], upto = len(new) - (b - a), b
    parts.append(blob[upto:])
    # Spans lie inside one text, so each text's end moves by the growth before it.
    moved = np.concatenate([[0], np.cumsum(grown)])[np.searchsorted(np.array([b for _, b in spans], np.int64), offsets, "right")]
    return pa.LargeStringArray.from_buffers(
        len(column), pa.py_buffer((offsets + moved).astype(np.int64).tobytes()), pa.py_buffer(b"".join(parts))
    )


def _word_slots(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Slot and text of each word."""
    t = tokens(column, lower=True, breaks=_WORD_BREAKS)
    return (t.hashes % np.uint64(_SLOTS)).astype(np.int64), t.text


class WordModel:
    """Logistic regression on which of the weighted words a text has."""

    def __init__(self, slots: np.ndarray, weights: np.ndarray, base: float):
        self.slots, self.weights, self.base = slots, weights, base

    def features(self, column: pa.Array) -> np.ndarray:
        x = np.zeros((len(column), len(self.slots)), np.float32)
        if len(self.slots):
            slot, text = _word_slots(column)
            k = np.minimum(np.searchsorted(self.slots, slot), len(self.slots) - 1)
            hit = self.slots[k] == slot
            x[text[hit], k[hit]] = 1
        return x

    def score(self, column: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.base + self.features(column) @ self.weights)))


def _logistic(x: np.ndarray, y: np.ndarray, l2: float = 0.3, turns: int = 12) -> tuple[np.ndarray, float]:
    """Weights and intercept by Newton's method, with a pull towards zero."""
    x = np.hstack([x.astype(np.float64), np.ones((len(x), 1))])
    pull = np.full(x.shape[1], l2)
    pull[-1] = 1e-3
    w = np.zeros(x.shape[1])
    for _ in range(turns):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + np.diag(pull)
        w += np.linalg.solve(curve, x.T @ (y - p) - pull * w)
    return w[:-1], float(w[-1])


def fit(
    docs: DataFrame, labels: DataFrame, label: str, eligible: Column, letters: np.ndarray, sample_rows: int = SAMPLE_ROWS
) -> WordModel:
    """Learn ``label`` (0 or 1) of ``labels`` from restored texts, on up to
    about ``sample_rows`` labelled documents where ``eligible`` (on doc_id) holds."""
    scratch = Scratch(docs.sparkSession, "toxicity")

    def restored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = decoder(letters)
        for part in (s for b in batches for s in slices(b)):
            yield pa.RecordBatch.from_arrays([restore(part.column("text"), decode).cast(pa.string()), part.column("label")], ["text", "label"])

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (s for b in batches for s in slices(b)):
            slot, text = _word_slots(part.column("text"))
            seen = np.unique(text * _SLOTS + slot)
            yield pa.RecordBatch.from_arrays([pa.array(seen % _SLOTS), part.column("label").take(pa.array(seen // _SLOTS))], ["slot", "label"])

    sample = scratch.store(labelled_sample(docs, labels, label, eligible, sample_rows).mapInArrow(restored, "text string, label int"))
    n, ones = sample.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    if ones in (0, n):
        share = (ones + 0.5) / (n + 1)
        return WordModel(np.zeros(0, np.int64), np.zeros(0), float(np.log(share / (1 - share))))
    # Words whose documents' labels differ most from the average, in standard deviations.
    mean = ones / n
    odd = F.abs(F.col("ones") - mean * F.col("n")) / F.sqrt(mean * (1 - mean) * F.col("n"))
    best = (
        sample.mapInArrow(words, "slot long, label int").groupBy("slot")
        .agg(F.count("*").alias("n"), F.sum("label").alias("ones")).where("n >= 5")
        .orderBy(odd.desc(), "slot").limit(WEIGHTED_WORDS).collect()
    )
    model = WordModel(np.sort(np.array([r.slot for r in best], np.int64)), np.zeros(len(best)), 0.0)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (s for b in batches for s in slices(b)):
            rows = np.packbits(model.features(part.column("text")).astype(bool), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array([r.tobytes() for r in rows], pa.binary()), part.column("label")], ["x", "label"])

    rows = sorted(sample.mapInArrow(features, "x binary, label int").collect())
    x = np.unpackbits(np.stack([np.frombuffer(r.x, np.uint8) for r in rows]), axis=1)[:, : len(best)]
    weights, base = _logistic(x, np.array([r.label for r in rows], float))
    return WordModel(model.slots, weights, base)


def score(docs: DataFrame, letters: np.ndarray, model: WordModel) -> DataFrame:
    """doc_id, restored text and score (0 to 1, higher: label 1 is likelier)
    for each row. Null texts count as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = decoder(letters)
        for part in (s for b in batches for s in slices(b)):
            text = restore(part.column("text"), decode)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), text.cast(pa.string()), pa.array(model.score(text).astype(np.float64))],
                ["doc_id", "restored", "score"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, restored string, score double")
