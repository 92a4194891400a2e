"""The document history against a plain version, late polls included."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from revtide.operators.history import comparable
from tests import brute
from tests.test_archive_and_sync import key
from tests.test_sequential_jobs import _registered, _rows


def plain_history(spark, src):
    registered, polled, first, present = _registered(spark, src), {}, {}, {}
    for a, d, i, t, at, record in brute.valid_records(_rows(spark, src, "app_updates"), registered):
        k = (a, d, i, t)
        polled[k] = max(polled.get(k, (at, record)), (at, record))
        first[k] = min(first.get(k, at), at)
    rows = [r for r in _rows(spark, src, "app_rows") if key(r)[:2] in registered]
    for r in rows:
        if r["last_update"]:
            k = (*key(r), brute.utc(r["last_update"]))
            present[k] = max(present.get(k, ""), r["doc"] or "")
    there, out, old = {key(r) for r in rows}, {}, None
    versions = sorted(polled.keys() | present.keys())
    for n, k in enumerate(versions):
        doc = brute._obj(polled[k][1] if k in polled else present[k])
        doc = doc and {m: v for m, v in doc.items() if m not in ("id", "last_update")}
        before = (old or {}) if n and versions[n - 1][:3] == k[:3] else {}
        after = versions[n + 1][3] if n + 1 < len(versions) and versions[n + 1][:3] == k[:3] else None
        names = [m for m in before.keys() | (doc or {}).keys() if m not in before or m not in (doc or {}) or before[m] != doc[m]]
        out[k] = (after, first.get(k), after is None and k[:3] in there, sorted(names), doc)
        old = doc
    return out


def result(df):
    utc = lambda t: t and brute.utc(t)
    return {
        (*key(r), brute.utc(r.valid_from)): (utc(r.valid_to), utc(r.first_polled), r.current, r.changed, brute._obj(r.doc))
        for r in df.collect()
    }


def test_equal_values_compare_equal(spark):
    same = [["1", "1.0", "1e0", "10E-1"], ['{"a": 1, "b": "\\u00e9"}', '{"b":"é","a":1.0}'], ["100", "1e2"], ["0", "0.0", "0e3"], ["1e-20"], ['"1"'], ["null"]]
    rows = spark.createDataFrame([(n, t) for n, texts in enumerate(same) for t in texts], "n int, t string")
    found = rows.select("n", comparable(F.parse_json("t")).alias("v")).distinct().collect()
    assert len(found) == len({r.v for r in found}) == len(same), found
