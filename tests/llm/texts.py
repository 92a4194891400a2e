"""Invented texts for the tests, odd ones included."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, bucket string, score string, root long"


def documents(spark, seed: int = 1, n: int = 60):
    """Random texts with exact and edited copies, shared passages, empty and
    null values, repeated rows, one long text, and columns whose names the
    operators use themselves."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(1, 5))) for _ in range(300)]
    passage = rng.choices(words, k=30)
    texts: list[str | None] = []
    for i in range(n):
        kind = rng.random()
        known = [t for t in texts if t]
        if kind < 0.15 and known:
            texts.append(rng.choice(known))
        elif kind < 0.35 and known:
            w = rng.choice(known).split(" ")
            for _ in range(rng.randint(1, 3)):
                w[rng.randrange(len(w))] = rng.choice(words)
            texts.append(" ".join(w))
        else:
            w = rng.choices(words, k=rng.randint(1, 80))
            texts.append(" ".join(w + passage * (kind > 0.8)).replace(" a", "\n A", 2))
    texts += [None, "", " \t\n", "For " * 3000, "x y", "Ünï çödé ß", texts[0]]
    rows = [(i, t, None if i % 7 == 0 else "aa", None if i % 9 == 0 else f"s{i % 2}", None, "b", None, 1) for i, t in enumerate(texts)]
    rows += [rows[0], (None, texts[1], None, None, None, None, None, None)]
    rng.shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA)
