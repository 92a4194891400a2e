"""Vectorised scanning of Arrow text columns inside Spark tasks.

Texts are read as the UTF-8 bytes Arrow already holds, so finding and hashing
words costs a few numpy passes per byte and no Python object per word. Null
texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# What separates words: the space and the characters U+0009 to U+000D.
BREAKS = b" \t\n\x0b\x0c\r"

# Bytes of text handled at once; a longer text is handled alone.
CHUNK_BYTES = 2_000_000

_M1, _M2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_STEP = np.uint64(0x9E3779B97F4A7C15)  # odd, so powers never vanish
_LETTERS = np.random.default_rng(20).integers(1, 2**64 - 1, 256, dtype=np.uint64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * _M1
    x = (x ^ (x >> np.uint64(27))) * _M2
    return x ^ (x >> np.uint64(31))


def powers(n: int, base: np.uint64 = _STEP) -> np.ndarray:
    """``base`` to the powers 0 to n-1, modulo 2**64."""
    out = np.full(max(n, 1), base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def slices(batch: pa.RecordBatch, column: str = "text", max_bytes: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """``batch`` in runs of rows whose texts hold at most ``max_bytes``
    together, or one longer text each."""
    size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    upto = np.cumsum(size, dtype=np.int64)
    row = 0
    while row < batch.num_rows:
        before = upto[row - 1] if row else 0
        end = max(row + 1, int(np.searchsorted(upto, before + max_bytes, "right")))
        yield batch.slice(row, end - row)
        row = end


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, and where each text starts (and the last ends)."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, at - at[0]


@dataclass
class Tokens:
    """Words (or lines) of several texts, in order."""

    raw: np.ndarray  #: bytes of all texts
    offsets: np.ndarray  #: start of each text in ``raw``, and the end
    start: np.ndarray  #: first byte of each token
    end: np.ndarray  #: byte after each token
    first: np.ndarray  #: index of each text's first token, and the number of tokens
    hashes: np.ndarray  #: 64-bit hash of each token's bytes

    @property
    def text(self) -> np.ndarray:
        """Index of the text that holds each token."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def tokens(column: pa.Array, lower: bool = False, breaks: bytes = BREAKS) -> Tokens:
    """Maximal runs of bytes other than ``breaks``; ``lower`` folds A-Z first."""
    raw, offsets = text_bytes(column)
    if lower:
        raw = _LOWER[raw]
    inside = np.ones(256, bool)
    inside[list(breaks)] = False
    inside = inside[raw]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(raw))]  # a token ends with its text
    opens[edges] |= inside[edges]
    closes[edges - 1] |= inside[edges - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Tokens(raw, offsets, start, end, np.searchsorted(start, offsets), _hash_spans(raw, start, end))


def _hash_spans(raw: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    if len(start) == 0:
        return np.zeros(0, np.uint64)
    size = end - start
    first = np.cumsum(size) - size
    within = np.arange(int(size.sum()), dtype=np.int64) - np.repeat(first, size)
    letters = _LETTERS[raw[within + np.repeat(start, size)]]
    return mix(np.add.reduceat(letters * powers(int(size.max()))[within], first))


def ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of ``n`` tokens, by the run's first token.

    Runs are built by doubling, so the cost grows with log(n). Runs that
    cross from one text into the next are included; callers drop them.
    """
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    out, have, part, size = None, 0, hashes, 1
    step = powers(n + 1)
    while True:
        if n & size:
            keep = len(hashes) - have - size + 1
            out = part[:keep] if out is None else out[:keep] + part[have : have + keep] * step[have]
            have += size
        if have == n:
            return mix(out + np.uint64(n))
        part = part[: len(part) - size] + part[size:] * step[size]
        size *= 2


def per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` over each of the ranges that ``bounds`` separates."""
    total = np.concatenate([[0], np.cumsum(values)])
    return total[bounds[1:]] - total[bounds[:-1]]
