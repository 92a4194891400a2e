"""Approximate reports stay within their tolerances of the exact figures."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from revtide.operators.capture import valid_updates
from revtide.plans import capture_jobs, log_jobs

FOLDERS = ["sf0.01", "odd"]


def _valid(spark, folder):
    rows = valid_updates(spark.read.parquet(f"{folder}/app_updates.parquet"))
    return rows.selectExpr("appid", "dbname", "id", "(unix_micros(polled_at) - unix_micros(last_update)) / 1e6 AS delay").collect()


@pytest.mark.parametrize("sub", FOLDERS)
def test_distinct_documents_within_five_percent(spark, data_root, sub):
    folder = f"{data_root}/{sub}"
    ids, rows = defaultdict(set), Counter()
    for r in spark.read.parquet(f"{folder}/revstore.parquet").collect():
        ids[r.appid, r.dbname].add(r.id)
        rows[r.appid, r.dbname] += 1
    got = {(r.appid, r.dbname): r for r in log_jobs.approx_distinct_docs(spark, folder).collect()}
    assert got.keys() == ids.keys()
    for ns, r in got.items():
        assert r.revisions == rows[ns] and abs(r.docs_estimate - len(ids[ns])) <= 0.05 * len(ids[ns])


@pytest.mark.parametrize("sub", FOLDERS)
def test_delay_quantiles_within_one_percent_of_rank(spark, data_root, sub):
    folder = f"{data_root}/{sub}"
    delays = defaultdict(list)
    for r in _valid(spark, folder):
        delays[r.appid, r.dbname].append(r.delay)
    got = {(r.appid, r.dbname): r for r in capture_jobs.approx_capture_delay_quantiles(spark, folder).collect()}
    assert got.keys() == delays.keys()
    for ns, r in got.items():
        d = sorted(delays[ns])
        n = len(d)
        assert r.records == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            # Ranks that a delay of this value has, give or take one row.
            lo, hi = bisect_left(d, v - 1e-6), bisect_right(d, v + 1e-6)
            assert lo - 1 <= (q + 0.01) * n and hi + 1 >= (q - 0.01) * n


@pytest.mark.parametrize("sub", FOLDERS)
def test_hot_documents_by_share_of_polls(spark, data_root, sub):
    folder = f"{data_root}/{sub}"
    polls, total = Counter(), Counter()
    for r in _valid(spark, folder):
        polls[r.appid, r.dbname, r.id] += 1
        total[r.appid, r.dbname] += 1
    got = {(r.appid, r.dbname, r.id): r.polls_estimate for r in capture_jobs.approx_hot_documents(spark, folder).collect()}
    assert {k for k, n in polls.items() if n >= 0.01 * total[k[:2]]} <= got.keys()
    for k, n in got.items():
        assert polls[k] >= 0.009 * total[k[:2]] and abs(n - polls[k]) <= 0.001 * total[k[:2]]
