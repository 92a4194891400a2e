"""Duplicate search against brute-force versions."""

from __future__ import annotations

import re

import numpy as np
import pytest

from revtide.llm import decontamination, line_dedup, near_dedup, substring_dedup
from tests.llm.texts import SCHEMA, documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicate_groups(spark, size):
    docs = documents(spark)
    sets, group = {}, {}
    for r in docs.where("doc_id is not null").collect():
        w = WORD.findall((r.text or "").translate(LOWER))
        sets[r.doc_id] = {tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()
        group[r.doc_id] = r.doc_id
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    got = near_dedup.near_duplicates(docs, words=size).collect()
    assert len(got) == docs.count()
    for r in got:
        if r.doc_id is None:
            assert r.component_id is None and r.kept
        else:
            assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), group[r.doc_id], group[r.doc_id] == r.doc_id)


def test_repeated_windows(spark):
    docs = documents(spark, seed=3)
    rows = sorted(docs.collect(), key=lambda r: (-1 if r.doc_id is None else r.doc_id))
    first, want = {}, []
    for r in rows:
        w = WORD.findall(r.text or "")
        for i in range(len(w) - 19):
            first.setdefault(tuple(w[i : i + 20]), (r.doc_id, i))
    for r in rows:
        w = WORD.findall(r.text or "")
        gone = set()
        for i in range(len(w) - 19):
            if first[tuple(w[i : i + 20])] != (r.doc_id, i):
                gone.update(range(i, i + 20))
        want.append((r.doc_id, len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    got = [tuple(r) for r in substring_dedup.remove_repeats(docs).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_site_boilerplate(spark):
    """A line on all pages of one site goes there and stays where it is rare."""
    rows = [(i, f"own line {i}\n Read  MORE \nread more", None, "a", 1, None, None, None) for i in range(10)]
    rows += [(20 + i, f"other {i}" + "\nread more" * (i == 0), None, "b", 1, None, None, None) for i in range(10)]
    rows += [(40, None, None, "a", 1, None, None, None), (41, "read more", None, None, 1, None, None, None)]
    got = {r.doc_id: r for r in line_dedup.drop_boilerplate(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [got[i].text for i in range(10)] == [f"own line {i}" for i in range(10)]
    assert got[20].text == "other 0\nread more" and got[41].text == "read more"
    assert (got[40].text, got[40].n_lines, got[3].n_dropped) == (None, 0, 2)


def test_boilerplate_of_few_pages(spark):
    """A menu on 6 of 200 pages goes; a line on 4 stays."""
    rows = [(i, f"own line {i}" + "\nmenu" * (i < 6) + "\nquote" * (i > 195), None, "a", 1, None, None, None) for i in range(200)]
    got = {r.doc_id: r.text for r in line_dedup.drop_boilerplate(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {r[0]: r[1].removesuffix("\nmenu") for r in rows}


def test_copies_of_a_page_are_not_boilerplate(spark):
    rows = [(i, f"own line {i}", None, "a", 1, None, None, None) for i in range(20)]
    rows += [(100 + i, "copied line\nand another", None, "a", 1, None, None, None) for i in range(10)]
    got = line_dedup.drop_boilerplate(spark.createDataFrame(rows, SCHEMA)).collect()
    assert all(r.n_dropped == 0 and r.text == r.text_before for r in got)


def test_tiles_mark_the_longest_match_first():
    doc, item = "x a b c d e f y c d e f g z".split(), "a b c d e f g".split()
    at = [(i, j) for i in range(len(doc) - 2) for j in range(len(item) - 2) if doc[i : i + 3] == item[j : j + 3]]
    d, i = np.array(at).T
    assert decontamination.tiles(d, i, 3) == [(1, 0, 6)]
    assert sorted(decontamination.tiles(np.array([0, 1, 9, 10]), np.array([5, 6, 0, 1]), 3)) == [(0, 5, 4), (9, 0, 4)]


def test_reordered_benchmark_passages(spark):
    item = [f"w{i}" for i in range(24)]
    moved = item[12:] + ["between"] + item[:12]
    rows = [(1, "some text " + " ".join(item)), (2, "So: " + ", ".join(moved).upper()), (3, " ".join(item[:10]) + " and more"), (4, None), (5, "")]
    docs = spark.createDataFrame(rows + [rows[0], (None, " ".join(item))], "doc_id long, text string")
    bench = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "too short"), (None, "x")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): (r.coverage, r.n_tiles) for r in decontamination.contaminated(docs, bench).collect()}
    assert got == {(1, 7): (1.0, 1), (2, 7): (1.0, 2)}
    assert {r.doc_id for r in decontamination.decontaminate(docs, bench).collect()} == {3, 4, 5, None}


def test_short_items_and_shared_ids(spark):
    docs = spark.createDataFrame([(1, "So it is: Blue whale, they say."), (1, "clean text"), (2, "a blue and a whale"), (3, "whale")], "doc_id long, text string")
    bench = spark.createDataFrame([(7, "blue whale"), (8, "")], "item_id long, text string")
    assert [(r.doc_id, r.item_id, r.coverage) for r in decontamination.contaminated(docs, bench).collect()] == [(1, 7, 1.0)]
    assert sorted(r.text for r in decontamination.decontaminate(docs, bench).collect()) == ["a blue and a whale", "clean text", "whale"]


@pytest.mark.parametrize("broadcast", [0, 2_000_000])
def test_site_lines_against_a_plain_count(spark, monkeypatch, broadcast):
    """Sites of different sizes, with columns named like the operator's own."""
    monkeypatch.setattr(line_dedup, "BROADCAST_LINES", broadcast)
    rng = np.random.default_rng(8)
    rows = []
    for i in range(400):
        lines = [f"Menu  {k}" if rng.random() < 0.5 else f"menu {k} " for k in range(3) if rng.random() < 0.03 * 4**k]
        site = None if i % 50 == 0 else "big" if i % 4 else "small"
        rows.append((i, "\n".join([f"own {i}", *lines, ""]), site, "x", i))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, Shared_lines string, site long")
    plain = lambda line: " ".join(line.lower().split())
    want = {}
    for i, text, site, *_ in rows:
        pages = [{plain(x) for x in t.split("\n")} for _, t, s, *_ in rows if s == site]
        often = lambda x: plain(x) and sum(plain(x) in p for p in pages) > max(4, 0.1 * len(pages))
        want[i] = text if site is None else "\n".join(x for x in text.split("\n") if not often(x))
    got = line_dedup.drop_boilerplate(docs, max_ratio=0.1).collect()
    assert {r.doc_id: r.text for r in got} == want
    assert {(r.doc_id, r.Shared_lines, r.site) for r in got} == {(i, "x", i) for i in range(400)}


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    bench = spark.createDataFrame([], "item_id long, text string")
    assert near_dedup.near_duplicates(none).count() == 0
    assert substring_dedup.remove_repeats(none).count() == 0
    assert line_dedup.drop_boilerplate(none).count() == 0
    assert decontamination.contaminated(documents(spark), bench).count() == 0


def test_many_copies_beside_many_lookalikes(spark):
    """Edited copies of one text, and texts that share most of it but are too
    different: just below and above the limit, all found as brute force does."""
    rng = np.random.default_rng(3)
    base, rows = [f"w{i}" for i in range(60)], []
    for i in range(500):
        changed = int(rng.integers(0, 5)) if i % 2 else int(rng.integers(4, 9))
        w = list(base)
        for at in rng.choice(60, changed, replace=False):
            w[at] = f"x{rng.integers(0, 40)}"
        rows.append((i, " ".join(w)))
    sets = [{tuple(t.split()[k : k + 2]) for k in range(59)} for _, t in rows]
    root = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    assert len(set(root)) > 20
    got = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), words=2).collect()
    assert {r.doc_id: r.component_id for r in got} == dict(enumerate(root))


def test_similar_sets_share_rare_shingles(spark):
    """Made-up sets around the limit, small and large; one of each pair is in another group."""
    rng, sets, similar = np.random.default_rng(4), [], set()
    for size in (1, 2, 7, 150, 2000):
        for changed in np.unique(np.linspace(0, size // 3, 12).astype(int)):
            x = rng.permutation(size * 3)[:size]
            y = np.concatenate([x[changed:], 10**6 + rng.permutation(size * 3)[:changed]])
            if 100 * (size - changed) >= 80 * (size + changed):
                similar.add((len(sets), len(sets) + 1))
            sets += [x, y]
    table = spark.createDataFrame([(i, s.tolist()) for i, s in enumerate(sets)], "doc_id long, shingles array<long>")
    docs = spark.createDataFrame([(i, i) for i in range(len(sets))], "doc_id long, root long")
    pairs = {(r.a, r.b) for r in near_dedup._sharing_rare_shingles(docs, table, 80).collect()}
    assert similar <= pairs and len(pairs) < len(sets) ** 2 / 8
