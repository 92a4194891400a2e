"""Language of a text by its nearest centroid.

A text is a vector of TF-IDF weights of its letter n-grams, scaled to length
one. Each language has several centroids, found by clustering its training
texts, so that different kinds of text in one language each have one near by.
The language of the centroid with the greatest cosine wins; texts far from all
centroids are rejected.

N-grams are runs of one to three UTF-8 bytes with A-Z lower-cased and all other
ASCII characters read as a blank, hashed into a fixed number of dimensions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revtide.llm.tables import free_name
from revtide.llm.textscan import mix, slices, text_bytes

DIMENSIONS = 4096
CENTROIDS = 4
# Centroids are fitted on at most about this many texts of each language.
SAMPLE_ROWS = 1_000
MIN_COSINE = 0.1

UNKNOWN = "und"

# Blank for every ASCII character but letters, lower case for letters; other bytes as they are.
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[:128] = [ord(chr(c).lower()) if chr(c).isalpha() else 32 for c in range(128)]
_DIM_OF = (mix(np.arange(1, 2**16 + 1, dtype=np.uint64)) % np.uint64(DIMENSIONS)).astype(np.int32)


def ngram_counts(column: pa.Array) -> np.ndarray:
    """One row of hashed n-gram counts per text."""
    raw, ends = text_bytes(column)
    raw = _FOLD[raw]
    rows = len(ends) - 1
    base = np.repeat(np.arange(rows, dtype=np.int32) * DIMENSIONS, np.diff(ends))
    out = np.zeros(rows * DIMENSIONS, np.int64)
    code = raw.astype(np.int32)
    for n in (1, 2, 3):
        if n > 1:
            code = (code[:-1] * 257 + raw[n - 1 :] * n) & 0xFFFF
        inside = base[: len(code)] == base[n - 1 :]  # a run that goes on into the next text doesn't count
        out += np.bincount((base[: len(code)] + _DIM_OF[code])[inside], minlength=len(out))
    out = out.reshape(rows, DIMENSIONS)
    blank = int(_DIM_OF[32])
    out[:, blank] = 0  # says more about layout than about language
    return out


def vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """TF-IDF rows of length one (zero for texts without n-grams)."""
    x = np.log1p(counts.astype(np.float32)) * idf
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


def cluster(x: np.ndarray, k: int, turns: int = 10) -> np.ndarray:
    """Centroids of up to ``k`` groups of unit vectors, by cosine."""
    picked = [0]
    near = x @ x[0]
    while len(picked) < min(k, len(x)):  # start from texts far from each other
        picked.append(int(np.argmin(near)))
        near = np.maximum(near, x @ x[picked[-1]])
    centres = x[picked]
    for _ in range(turns):
        own = np.argmax(x @ centres.T, axis=1)
        centres = np.stack([x[own == c].sum(axis=0) if (own == c).any() else centres[c] for c in range(len(centres))])
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-9)
    return centres.astype(np.float32)


def _document_frequencies(docs: DataFrame) -> tuple[int, np.ndarray]:
    """How many of all texts have each n-gram slot; one small row per task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, seen = 0, np.zeros(DIMENSIONS, np.int64)
        for part in (s for b in batches for s in slices(b, max_bytes=500_000)):
            for a in range(0, part.num_rows, 1000):
                seen += (ngram_counts(part.column("text").slice(a, 1000)) > 0).sum(axis=0)
            rows += part.num_rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, DIMENSIONS)), pa.array(np.append(rows, seen))], ["slot", "n"])

    found = docs.select("text").mapInArrow(run, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).collect()
    by = {r.slot: r.n for r in found}
    return by.get(-1, 0), np.array([by.get(i, 0) for i in range(DIMENSIONS)])


def fit(docs: DataFrame, eligible: Column, sample_rows: int = SAMPLE_ROWS, centroids: int = CENTROIDS):
    """(languages, their centroids, inverse document frequencies).

    Learns from rows of ``docs`` where ``eligible`` holds and lang and text are
    set: document frequencies from all of them, centroids from up to about
    ``sample_rows`` texts per language.
    """
    known = docs.where(eligible & F.col("lang").isNotNull() & (F.col("text") != ""))
    n, seen = _document_frequencies(known)
    idf = (np.log((1 + n) / (1 + seen)) + 0.1).astype(np.float32)
    sizes = {r.lang: r.n for r in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    cut = F.lit(0.0)
    for lang, size in sizes.items():
        cut = F.when(F.col("lang") == lang, min(1.0, sample_rows / size)).otherwise(cut)
    picked = F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(2**31)) < cut * 2**31

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (s for b in batches for s in slices(b, max_bytes=500_000)):
            counts = np.minimum(ngram_counts(part.column("text")), 65535).astype(np.uint16)
            yield pa.RecordBatch.from_arrays([part.column("lang"), pa.array([r.tobytes() for r in counts], pa.binary())], ["lang", "counts"])

    groups: dict[str, list[np.ndarray]] = {}
    for r in known.where(picked).select("lang", "text").mapInArrow(run, "lang string, counts binary").toLocalIterator():
        groups.setdefault(r.lang, []).append(np.frombuffer(r.counts, np.uint16))
    names, centres = [], []
    for lang in sorted(groups):
        found = cluster(vectors(np.stack(groups.pop(lang)), idf), centroids)
        names += [lang] * len(found)
        centres.append(found)
    return names, np.concatenate(centres) if centres else np.zeros((0, DIMENSIONS), np.float32), idf


def predict(docs: DataFrame, model, min_cosine: float = MIN_COSINE) -> DataFrame:
    """``docs`` with lang_pred, lang_score and lang_accepted.

    lang_pred is the language of the nearest centroid, or ``und`` for a text
    that is null or has no letter (score 0). lang_score is the cosine to the
    nearest centroid. lang_accepted is false for ``und`` and for texts whose
    score is below ``min_cosine``.
    """
    names, centres, idf = model
    added = ["lang_pred", "lang_score", "lang_accepted"]
    worded = free_name(docs, "has_letters")
    docs = docs.select(*[docs[c] for c in docs.columns if c not in added], F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias(worded))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (s for b in batches for s in slices(b, max_bytes=500_000)):
            letters = part.column(worded).to_numpy(zero_copy_only=False)
            if names:
                near = vectors(ngram_counts(part.column("text")), idf) @ centres.T
                best = near.argmax(axis=1)
                score = np.where(letters, np.clip(near[np.arange(len(best)), best], 0, 1), 0.0)
                lang = np.where(letters, np.array(names, object)[best], UNKNOWN)
            else:
                score, lang = np.zeros(part.num_rows), np.full(part.num_rows, UNKNOWN, object)
            kept = part.drop_columns([worded])
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, pa.array(lang, pa.string()), pa.array(score.astype(np.float64)),
                 pa.array((score >= min_cosine) & (lang != UNKNOWN))],
                [*kept.schema.names, *added],
            )

    schema = docs.drop(worded).schema.add("lang_pred", "string").add("lang_score", "double").add("lang_accepted", "boolean")
    return docs.mapInArrow(run, schema)
