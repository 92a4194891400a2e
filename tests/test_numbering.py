"""Bucketed numbering, running maxima and as-of lookups against direct
computations, with tiny buckets so that rows spread over many of them."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from revtide.operators.numbering import as_of, positions, positions_between, positions_within, prior_max


def _data(spark, n=400, seed=7):
    rnd = random.Random(seed)
    rows = [(rnd.choice("abc"), rnd.choice("xy"), rnd.randrange(0, 5000), f"r{i}") for i in range(n)]
    return spark.createDataFrame(rows, "g1 string, g2 string, o bigint, tag string"), rows


def test_positions_match_sorting(spark):
    df, rows = _data(spark)
    for bits in (0, 3, 9, 30):
        got = positions(df, ["g1", "g2"], ["o", "tag"], F.shiftright("o", bits), name="p", carry=("tag",))
        got = {r.tag: (r.p, r.prev_tag) for r in got.collect()}
        want = {}
        for key in {(r[0], r[1]) for r in rows}:
            grp = sorted((r for r in rows if (r[0], r[1]) == key), key=lambda r: (r[2], r[3]))
            for i, r in enumerate(grp):
                want[r[3]] = (i + 1, grp[i - 1][3] if i else None)
        assert got == want, bits


def test_positions_without_groups(spark):
    df, rows = _data(spark, 120)
    got = {r.tag: r.p for r in positions(df, [], ["o", "tag"], F.shiftright("o", 6), name="p").collect()}
    want = {r[3]: i + 1 for i, r in enumerate(sorted(rows, key=lambda r: (r[2], r[3])))}
    assert got == want


def test_prior_max_matches_scan(spark):
    df, rows = _data(spark)
    df = df.withColumn("v", (F.col("o") * 7919) % 1000)
    got = {r.tag: r.m for r in prior_max(df, ["g1"], ["o", "tag"], "v", F.shiftright("o", 4), "m").collect()}
    want = {}
    for g in "abc":
        best = None
        for r in sorted((r for r in rows if r[0] == g), key=lambda r: (r[2], r[3])):
            want[r[3]] = best
            v = (r[2] * 7919) % 1000
            best = v if best is None else max(best, v)
    assert got == want


def test_as_of_matches_scan(spark):
    rnd = random.Random(3)
    left = [(rnd.choice("ab"), rnd.choice([None, *range(0, 300)]), i) for i in range(300)]
    right = [(g, p, f"v{g}{p}") for g in "ab" for p in rnd.sample(range(0, 300), 25)]
    ldf = spark.createDataFrame(left, "g string, p bigint, i bigint")
    rdf = spark.createDataFrame(right, "g string, q bigint, val string")
    got = {r.i: (r.hit.pos, r.hit.value) if r.hit else None for r in as_of(ldf, rdf, ["g"], "p", "q", "val", "hit", 3).collect()}
    want = {}
    for g, p, i in left:
        c = [r for r in right if r[0] == g and p is not None and r[1] <= p]
        want[i] = max(((r[1], r[2]) for r in c), default=None)
    assert got == want


def test_positions_between_matches_full_numbering(spark):
    df, rows = _data(spark)
    full = {r.tag: r.p for r in positions(df, ["g1"], ["o", "tag"], F.shiftright("o", 5), name="p").collect()}
    for lo, hi in ((1, 10), (30, 75), (120, 400), (500, 600)):
        got = {r.tag: r.p for r in positions_between(df, ["g1"], ["o", "tag"], F.shiftright("o", 5), lo, hi, name="p").collect()}
        assert got == {k: v for k, v in full.items() if lo <= v <= hi}


def test_positions_within_keeps_every_wanted_position(spark):
    df, rows = _data(spark)
    full = {r.tag: (r.g1, r.p) for r in positions(df, ["g1"], ["o", "tag"], F.shiftright("o", 5), name="p").collect()}
    bounds = spark.createDataFrame([("a", 5, 20), ("a", 90, 95), ("b", 200, 400)], "g1 string, lo bigint, hi bigint")
    got = {r.tag: (r.g1, r.p) for r in positions_within(df, ["g1"], ["o", "tag"], F.shiftright("o", 5), bounds, name="p").collect()}
    want = {k: v for k, v in full.items() if (v[0] == "a" and (5 <= v[1] <= 20 or 90 <= v[1] <= 95)) or (v[0] == "b" and 200 <= v[1] <= 400)}
    assert all(got[k] == v for k, v in want.items())
    assert all(full[k] == v for k, v in got.items())
    assert not any(v[0] == "c" for v in got.values())
