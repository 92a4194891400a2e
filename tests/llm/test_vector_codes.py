"""Vector codes against a plain version in Python integers."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from revtide.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string, slot int"


def plain(rows, parts, entries, rounds):
    kept = [r for r in rows if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])]
    kept.sort(key=lambda r: (r[0] is None, r[0], r[1]))
    width = len(kept[0][1]) // parts
    cut = lambda v: [[math.floor(256 * float(np.float32(x))) for x in v[p * width : (p + 1) * width]] for p in range(parts)]
    whole = [cut(r[1]) for r in kept]
    books = [[w[p] for w in whole[:entries]] for p in range(parts)]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    choose = lambda part, book: min((far(part, e), i) for i, e in enumerate(book))
    for _ in range(rounds):
        for p, book in enumerate(books):
            near = [choose(w[p], book)[1] for w in whole]
            for i in range(len(book)):
                own = [w[p] for w, n in zip(whole, near) if n == i]
                if own:
                    book[i] = [sum(c) // len(own) for c in zip(*own)]
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    out, by_label = [], {}
    for r, w in zip(kept, whole):
        best = [choose(part, book) for part, book in zip(w, books)]
        out.append((r[0], "".join(f"{i:02x}" for _, i in best), sum(d for d, _ in best), r[2]))
        by_label[r[2]] = by_label.get(r[2], 0) + out[-1][2]
    return [(i, code, error, by_label[label], digest) for i, code, error, label in out]


@pytest.mark.parametrize("block", [3, 4096])
def test_codes_equal_a_plain_version(spark, monkeypatch, block):
    monkeypatch.setattr(vector_codes, "_BLOCK_LEAVES", block)
    rng = random.Random(4)
    rows = [(i, [rng.choice([-0.5, -0.004, 0.0, 0.1, rng.gauss(0, 1)]) for _ in range(12)], rng.choice([None, 1, 2])) for i in range(300)]
    rows += [rows[7], (None, rows[3][1], None), (900, None, 1), (901, [None] * 12, 1), (902, [float("nan")] * 12, 1), (903, [math.inf] * 12, 1)]
    rng.shuffle(rows)
    rows = [(*r, "x", 1) for r in rows]
    got = vector_codes.compress(spark.createDataFrame(rows, SCHEMA), parts=4, entries=8).collect()
    assert sorted(map(tuple, got), key=str) == sorted(plain(rows, 4, 8, 2), key=str)


def test_odd_tables(spark):
    assert vector_codes.compress(spark.createDataFrame([], SCHEMA)).collect() == []
    few = [(1, [1e30, 2.0, 3.0], None, "", 0), (2, [1.0, 2.0], None, "", 0)]  # huge, and of another length
    assert [(r.vec_id, r.error) for r in vector_codes.compress(spark.createDataFrame(few, SCHEMA), parts=2).collect()] == [(1, 0)]
