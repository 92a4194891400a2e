"""Collocations against a plain count of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from revtide.llm import collocations
from tests.llm.texts import SCHEMA

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def plain(rows, max_words, min_count, top):
    count, total = Counter(), Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            w = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(w)
            for k in range(1, max_words + 1):
                count.update((lang or "und", tuple(w[i : i + k])) for i in range(len(w) - k + 1))
    frequent = {key: a for key, a in count.items() if len(key[1]) > 1 and a >= min_count}
    out = {}
    for (lang, p), a in frequent.items():
        inside = lambda q: any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))
        if any(o == lang and len(q) > len(p) and f >= a and inside(q) for (o, q), f in frequent.items()):
            continue
        cuts = [(1000 * a * total[lang] // (count[lang, p[:k]] * count[lang, p[k:]]), k) for k in range(1, len(p))]
        score, k = min(cuts)
        out.setdefault(lang, []).append((-score, -a, " ".join(p).encode(), count[lang, p[:k]], count[lang, p[k:]]))
    return [
        (lang, i + 1, p.decode(), -a, l, r, total[lang], -s)
        for lang, found in out.items() for i, (s, a, p, l, r) in enumerate(sorted(found)[:top])
    ]


@pytest.mark.parametrize("top,stripe_bytes", [(20, 300), (2000, 8_000_000)])
def test_collocations_equal_a_plain_count(spark, monkeypatch, top, stripe_bytes):
    monkeypatch.setattr(collocations, "_STRIPE_BYTES", stripe_bytes)
    rng = random.Random(2)
    words = ["New", "york", "the", "café", "Ünder", "ünder", "a", "東京", "x-1", "b"]
    rows: list[tuple] = []
    for i in range(400):
        w = rng.choices(words, [1, 1, 9, 2, 1, 1, 5, 1, 1, 3], k=rng.randint(0, 30))
        w += ["Rio", "de", "Janeiro"] * (i % 3 == 0)
        text = "".join(x + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n"]) for x in w)
        rows.append((text, rng.choice(["en", "fr", None, "und"])))
    rows += [(None, "en"), ("", "fr"), (" .. ", None), ("A a " * 2000, "de"), rows[0], rows[0]]
    docs = spark.createDataFrame([(i, t, lang, None, None, None, None, None) for i, (t, lang) in enumerate(rows)], SCHEMA)
    got = collocations.collocations(docs, min_count=12, top=top).collect()
    assert sorted(map(tuple, got)) == sorted(plain(rows, 5, 12, top))


def test_tables_without_phrases(spark):
    assert collocations.collocations(spark.createDataFrame([], SCHEMA)).collect() == []
    docs = spark.createDataFrame([(1, "a few words", None, None, None, None, None, None)], SCHEMA)
    assert collocations.collocations(docs).collect() == []


def test_rare_phrases_of_frequent_words_are_not_spelled_out(spark, monkeypatch):
    counted, stripes = [], collocations.stripes
    monkeypatch.setattr(collocations, "stripes", lambda *args: counted.append(stripes(*args)) or counted[-1])
    rng = random.Random(3)
    rows = [(" ".join(rng.choices("abcdefghijklmnopqrst", k=200)) + " u v w x", "en") for _ in range(200)]
    found, _ = collocations.frequent_phrases(spark.createDataFrame(rows, "text string, lang string"), min_count=50)
    assert found.where("words > 2").count() > 0
    assert sum(df.where("n < 50").count() for df in counted) < 500  # of some 8,000 different phrases of three words
