"""Compaction, captured deletions and published collections: what holds
afterwards, and what a second or interrupted run does."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from revtide.operators.capture import capture_round
from revtide.operators.lookup import revs_diff
from revtide.plans.upkeep_jobs import capture_deletions, compact_log, known_revisions
from revtide.sources.store import TableStore
from revtide.sources.tables import read_table
from tests import brute
from tests.test_archive_and_sync import key, plain_bodies
from tests.test_sequential_jobs import _registered, _rows

NOW = dt.datetime(2025, 4, 2)


def rows_of(df):
    return sorted(map(tuple, df.collect()))


def test_compaction_goes_on_after_new_revisions(spark, data_root, out_dir):
    src = f"{data_root}/sf0.001"
    before = rows_of(compact_log(spark, src, out_dir))
    assert rows_of(compact_log(spark, src, out_dir)) == before
    st = TableStore(spark, src, out_dir)
    log = read_table(spark, src, "revstore")
    full = {(*key(r), r.rev) for r in log.collect()}
    assert sorted((*key(r), r.rev) for r in known_revisions(st).collect()) == sorted(full)
    requests, dbs = read_table(spark, src, "revs_diff_requests"), read_table(spark, src, "app_dbs")
    assert rows_of(revs_diff(requests, known_revisions(st), dbs)) == rows_of(revs_diff(requests, log, dbs))

    # A newer revision of every tenth document that has one of generation 1.
    end = log.agg(F.max("global_seq")).first()[0]
    new = log.where("rev like '1-%' and global_seq % 10 = 0").select(
        "appid", "dbname", "id", F.lit("999999-new").alias("rev"), (F.col("global_seq") + end).alias("global_seq"), "last_update"
    )
    st.append("revstore", new, "later")
    again = compact_log(spark, src, out_dir).collect()
    positions, latest, winner = {}, {}, {}
    for r in sorted(st.read("revstore").collect(), key=lambda r: r.global_seq):
        positions[r.appid, r.dbname] = positions.get((r.appid, r.dbname), 0) + 1
        row, g = (*r, positions[r.appid, r.dbname]), brute.generation(r.rev)
        latest[key(r)] = row
        if g is not None:
            winner[key(r)] = max(winner.get(key(r), (-1,)), (g, r.rev, row))
    assert {tuple(r) for r in again} == {*latest.values(), *(w[2] for w in winner.values())}
    assert known_revisions(st).count() == len(full) + new.count()


@pytest.mark.parametrize("sub", ["sf0.001", "odd"])
def test_deletions(spark, data_root, sub, out_dir):
    src = f"{data_root}/{sub}"
    registered, bodies = _registered(spark, src), plain_bodies(spark, src)
    present = {key(r) for r in _rows(spark, src, "app_rows")}
    answering = {k[:2] for k in present}
    lengths, winner = {}, {}
    for r in _rows(spark, src, "revstore"):
        lengths[key(r)[:2]] = lengths.get(key(r)[:2], 0) + 1
        g = brute.generation(r["rev"])
        winner[key(r)] = max(winner.get(key(r), (0, "")), (0, "") if g is None else (g, r["rev"]))
    want, stuck = {}, 0
    for k, (g, rev) in sorted(winner.items(), key=lambda x: [p.encode() for p in x[0]]):
        if k in present or k[:2] not in registered & answering or (rev and bodies[(*k, rev)][1]):
            continue
        if g == 2**63 - 1:
            stuck += 1
            continue
        lengths[k[:2]] += 1
        want[k] = (rev or None, g + 1, lengths[k[:2]])
    found = capture_deletions(spark, src, out_dir).collect()
    assert want and {key(r): (r.parent_rev, r.generation, r.seq) for r in found} == want
    assert all(brute.generation(r.rev) == r.generation for r in found)
    st = TableStore(spark, src, out_dir)
    assert st.read_segments("documents_rejects").count() == stuck
    size = st.read("revstore").count()
    assert capture_deletions(spark, src, out_dir).count() == 0 and st.read("revstore").count() == size

    # One of the documents is back, as it was.
    back = spark.createDataFrame([(*key(found[0]), NOW, NOW, "{}")], "appid string, dbname string, id string, last_update timestamp, polled_at timestamp, record string")
    again = capture_round(back, st.read("revstore"), 10**12).collect()
    assert [(key(r), r.generation) for r in again] == [(key(found[0]), found[0].generation + 1)]
