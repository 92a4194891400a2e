"""Learned quality score from statistics of a text.

Statistics that need no vocabulary (lengths, kinds of characters, repetition)
feed histogram gradient-boosted trees. Texts are measured and scored in
vectorised batches inside Spark tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from revtide.llm import boosting
from revtide.llm.tables import labelled_sample
from revtide.llm.textscan import ngrams, per_text, slices, tokens

# The trees are fitted on at most about this many labelled documents.
SAMPLE_ROWS = 20_000

# Kinds of bytes that are counted; the last one is the first byte of each other character.
_KINDS = [
    bytes(range(97, 123)), bytes(range(65, 91)), b"0123456789", b".,;:!?'\"()-", b"#*$%&|<>@_=+~^{}[]\\/`", b"\n", b".!?",
    bytes(range(0xC0, 256)),
]
_IS = np.zeros((len(_KINDS), 256), bool)
for _row, _kind in zip(_IS, _KINDS):
    _row[list(_kind)] = True


def _different(hashes: np.ndarray, text: np.ndarray, n_texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Per text: how many different hashes, and the count of its most frequent one."""
    if len(hashes) == 0:
        return np.zeros(n_texts), np.zeros(n_texts)
    order = np.lexsort((hashes, text))
    h, t = hashes[order], text[order]
    heads = np.flatnonzero(np.append(True, (h[1:] != h[:-1]) | (t[1:] != t[:-1])))
    most = np.zeros(n_texts)
    np.maximum.at(most, t[heads], np.diff(np.append(heads, len(h))))
    return np.bincount(t[heads], minlength=n_texts), most


def statistics(column: pa.Array) -> np.ndarray:
    """One row of numbers per text. Null texts count as empty."""
    t = tokens(column)
    rows = len(column)
    size, words = np.diff(t.offsets), np.diff(t.first)
    kinds = [per_text(k[t.raw], t.offsets) / np.maximum(size, 1) for k in _IS]
    length = t.end - t.start
    text = t.text
    different, most = _different(t.hashes, text, rows)
    triples = ngrams(t.hashes, 3)
    inside = text[: len(triples)] == text[2 : 2 + len(triples)]
    different3, _ = _different(triples[inside], text[: len(triples)][inside], rows)
    symbol_end = _IS[4][t.raw[t.end - 1]] if len(text) else np.zeros(0, bool)
    some = np.maximum(words, 1)
    lines = tokens(column, breaks=b"\n")
    n_lines = np.maximum(np.diff(lines.first), 1)
    different_lines, _ = _different(lines.hashes, lines.text, rows)
    return np.stack(
        [
            np.log1p(size), np.log1p(words), *kinds,
            per_text(length, t.first) / some, per_text(length**2, t.first) / some, per_text(length <= 3, t.first) / some,
            per_text(symbol_end, t.first) / some, different / some, most / some, different3 / np.maximum(words - 2, 1),
            np.log1p(size / n_lines), different_lines / n_lines,
        ],
        axis=1,
    )


def fit(docs: DataFrame, labels: DataFrame, label: str, eligible: Column, sample_rows: int = SAMPLE_ROWS) -> boosting.Trees:
    """Learn ``label`` (0 or 1) of ``labels`` from texts of ``docs``, on up to
    about ``sample_rows`` labelled documents where ``eligible`` (on doc_id) holds."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (s for b in batches for s in slices(b)):
            rows = [r.tobytes() for r in statistics(part.column("text"))]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), part.column("label")], ["x", "label"])

    rows = labelled_sample(docs, labels, label, eligible, sample_rows).mapInArrow(run, "x binary, label int").collect()
    rows.sort()  # the same model whatever order tasks end in
    x = np.stack([np.frombuffer(r.x) for r in rows]) if rows else np.zeros((0, 1))
    return boosting.fit(x, np.array([r.label for r in rows], float))


def score(docs: DataFrame, model: boosting.Trees) -> DataFrame:
    """doc_id and score (0 to 1, higher: label 1 is likelier) for each row.
    Null texts score as empty ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (s for b in batches for s in slices(b)):
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(model.predict(statistics(part.column("text"))))], ["doc_id", "score"]
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")
