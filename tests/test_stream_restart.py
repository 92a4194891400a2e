"""Streaming jobs stopped after part of their input and restarted later."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from revtide.sources.store import TableStore
from revtide.streaming.jobs import apply_pushed_docs_stream, capture_changes_stream, changes_feed_stream
from tests import brute
from tests.test_sequential_jobs import _registered, _rows

OTHER_TABLES = ("app_dbs", "revstore", "checkpoints", "localdocs", "app_rows", "bulk_docs", "app_updates")


def _split_folder(src: str, name: str, time_col: str, cut):
    """A folder like ``src`` whose table ``name`` is a directory; returns the
    folder and the two halves (before and from ``cut``)."""
    folder = tempfile.mkdtemp(prefix="revtide-split-")
    for t in OTHER_TABLES:
        if t != name:
            os.symlink(f"{src}/{t}.parquet", f"{folder}/{t}.parquet")
    table = pq.read_table(f"{src}/{name}.parquet")
    early = table.filter(pc.less(table[time_col], cut))
    late = table.filter(pc.greater_equal(table[time_col], cut))
    os.makedirs(f"{folder}/{name}.parquet")
    return folder, early, late


def _cut(table_path, col):
    t = pq.read_table(table_path)
    vals = sorted(t[col].to_pylist())
    return vals[len(vals) // 2]


def test_capture_stream_resumes_after_restart(spark, data_root, out_dir):
    src = f"{data_root}/sf0.001"
    cut = _cut(f"{src}/app_updates.parquet", "polled_at")
    folder, early, late = _split_folder(src, "app_updates", "polled_at", cut)
    pq.write_table(early, f"{folder}/app_updates.parquet/part-1.parquet")
    first = capture_changes_stream(spark, folder, out_dir, input_complete=False).count()
    pq.write_table(late, f"{folder}/app_updates.parquet/part-2.parquet")
    df = capture_changes_stream(spark, folder, out_dir)
    want = brute.capture_by_day(_rows(spark, src, "app_updates"), _rows(spark, src, "revstore"), _registered(spark, src))
    cols = ["appid", "dbname", "id", "batch_day", "change", "generation", "seq"]
    rows = df.collect()
    # A revision's suffix depends on the head its micro-batch started from,
    # so only the generation part of rev is compared after a restart.
    assert all(r.rev.split("-", 1)[0] == str(r.generation) for r in rows)
    assert len({(r.appid, r.dbname, r.id, r.rev) for r in rows}) == len(rows)
    got = sorted((tuple(r[c] for c in cols) for r in rows), key=str)
    assert 0 < first < len(got)
    assert got == sorted(((*w[:6], w[8]) for w in want), key=str)


def test_published_revisions_never_change(spark, data_root, out_dir):
    """Later rows of a day that is captured already, one of them for a document
    that the day's first round captured too, and a run that was cut short."""
    src = f"{data_root}/sf0.001"
    folder, rows, _ = _split_folder(src, "app_updates", *_END["app_updates"])
    half = rows.num_rows // 2
    day = rows.take(list(range(half)))
    pq.write_table(day, f"{folder}/app_updates.parquet/part-1.parquet")
    published = lambda df: {(r.appid, r.dbname, r.id, r.rev): (r.seq, r.batch_day) for r in df.collect()}
    first = published(capture_changes_stream(spark, folder, out_dir))
    assert published(capture_changes_stream(spark, folder, out_dir)) == first
    changed = day.slice(0, 50).set_column(
        day.schema.get_field_index("record"), "record",
        [[json.dumps(json.loads(r) | {"last_update": 1743379200}) if r.startswith("{") else r for r in day.slice(0, 50)["record"].to_pylist()]],
    )
    pq.write_table(changed, f"{folder}/app_updates.parquet/part-2.parquet")
    second = published(capture_changes_stream(spark, folder, out_dir))
    assert first.items() < second.items()

    st = TableStore(spark, folder, out_dir)
    last = st.segments("capture_runs")[-1].rsplit("/", 1)[-1]
    os.rename(f"{out_dir}/waiting_app_updates/{last}", f"{out_dir}/waiting_app_updates/_cut-short")
    pq.write_table(rows.slice(half), f"{folder}/app_updates.parquet/part-3.parquet")
    third = published(capture_changes_stream(spark, folder, out_dir))
    assert second.items() < third.items()
    log = [(r.appid, r.dbname, r.id, r.rev) for r in st.read("revstore").collect()]
    assert len(log) == len(set(log))
    ends = {}
    for (appid, dbname, _, _), (seq, _) in third.items():
        ends.setdefault((appid, dbname), []).append(seq)
    assert all(sorted(s) == list(range(min(s), max(s) + 1)) for s in ends.values())


def test_feed_stream_continues_numbering(spark, data_root, out_dir):
    src = f"{data_root}/sf0.001"
    cut = _cut(f"{src}/revstore.parquet", "global_seq")
    folder, early, late = _split_folder(src, "revstore", "global_seq", cut)
    pq.write_table(early, f"{folder}/revstore.parquet/part-1.parquet")
    changes_feed_stream(spark, folder, out_dir).count()
    pq.write_table(late, f"{folder}/revstore.parquet/part-2.parquet")
    got = changes_feed_stream(spark, folder, out_dir).collect()
    rows = sorted(_rows(spark, src, "revstore"), key=lambda r: (r["global_seq"], r["id"], r["rev"]))
    want, n = {}, {}
    for r in rows:
        k = (r["appid"], r["dbname"])
        n[k] = n.get(k, 0) + 1
        want[r["global_seq"]] = n[k]
    assert len(got) == len(rows)
    assert {r.global_seq: r.seq for r in got} == want


def _interleaved(src: str, name: str, parts: int) -> str:
    """A folder like ``src`` whose table ``name`` is dealt row by row into files."""
    folder, rows, _ = _split_folder(src, name, *_END[name])
    for k in range(parts):
        pq.write_table(rows.take(list(range(k, len(rows), parts))), f"{folder}/{name}.parquet/part-{k}.parquet")
    return folder


_FAR = dt.datetime(2100, 1, 1, tzinfo=dt.timezone.utc)
_END = {"app_updates": ("polled_at", _FAR), "bulk_docs": ("received_at", _FAR), "revstore": ("global_seq", 2**62)}


def test_feed_stream_refuses_rows_that_come_too_late(spark, data_root, out_dir):
    folder = _interleaved(f"{data_root}/sf0.001", "revstore", 2)
    with pytest.raises(Exception, match="global_seq order"):
        changes_feed_stream(spark, folder, out_dir, max_files=1)
