"""Partial updates of stored tables."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from revtide.operators.archive import put_documents
from revtide.sources.store import TableStore

ROWS = "appid string, dbname string, collection string, id string, last_update timestamp, doc string"


def _documents(st):
    return {r.id: r.doc for r in st.read("app_rows").collect()}


def _put(spark, st, docs, label, **options):
    """Write ``docs`` (id to body, None removes) into table app_rows."""
    writes = spark.createDataFrame([("a", "d", i, doc) for i, doc in docs.items()], "appid string, dbname string, id string, doc string")
    writes = writes.withColumn("last_update", F.lit("2025-01-01").cast("timestamp"))
    st.update("app_rows", writes, lambda rows: put_documents(rows, writes), label, **options)


def test_an_update_writes_only_the_parts_it_touches(spark, out_dir):
    base = f"{out_dir}/base"
    want = {f"m/{k}": str(k) for k in range(500)}
    rows = [("a", "d", "m", i, None, doc) for i, doc in want.items()]
    spark.createDataFrame(rows, ROWS).coalesce(1).write.parquet(f"{base}/app_rows.parquet")
    st = TableStore(spark, base, f"{out_dir}/out")
    _put(spark, st, {"m/1": "new"}, "first", part_bytes=100)
    want["m/1"] = "new"
    parts = lambda snapshot: {d for d in os.listdir(snapshot) if d.startswith("part=")}
    everything = parts(st.snapshots("app_rows")[0])
    assert _documents(st) == want and len(everything) > 10

    change = {"m/2": None, "m/3": "other", "x/1": "added"}
    for _ in range(2):  # the second time is a replay
        _put(spark, st, change, "second")
        want = {k: v for k, v in (want | change).items() if v is not None}
        assert _documents(st) == want
        assert len(st.snapshots("app_rows")) == 2
        assert 1 <= len(parts(st.snapshots("app_rows")[1])) <= 3


def test_parts_without_documents_stay_empty(spark, out_dir):
    st = TableStore(spark, None, out_dir)
    start = spark.createDataFrame([], ROWS)
    _put(spark, st, {"m/1": "1", None: "no id"}, "first", start=start)
    assert _documents(st) == {"m/1": "1", None: "no id"}
    _put(spark, st, {"m/1": None}, "second")
    assert _documents(st) == {None: "no id"}
    st.replace("app_rows", start, "emptied")
    assert _documents(st) == {}
    _put(spark, st, {"m/2": "2"}, "third")
    assert _documents(st) == {"m/2": "2"}


def test_a_step_cut_short_is_not_hidden_by_later_ones(spark, out_dir):
    st = TableStore(spark, None, out_dir)
    _put(spark, st, {"m/1": "1", "m/2": "2"}, "first", start=spark.createDataFrame([], ROWS))
    _put(spark, st, {"m/1": "changed"}, "second")
    os.remove(f"{st.snapshots('app_rows')[1]}/_SUCCESS")
    _put(spark, st, {"m/2": "later"}, "third")
    _put(spark, st, {"m/1": "changed"}, "second")
    assert _documents(st) == {"m/1": "changed", "m/2": "later"}


def test_a_large_part_is_written_by_several_tasks(spark, out_dir):
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    base, before = f"{out_dir}/base", spark.conf.get(size)
    rows = spark.range(0, 40_000, 1, 8).selectExpr("'a' AS appid", "'d' AS dbname", "'m' AS collection", "concat('m/', id) AS id", "timestamp'2024-01-01' AS last_update", "sha2(cast(id AS string), 256) AS doc")
    rows.write.parquet(f"{base}/app_rows.parquet")
    st = TableStore(spark, base, f"{out_dir}/out")
    spark.conf.set(size, "256k")
    try:
        _put(spark, st, {"m/1": "new"}, "first")
    finally:
        spark.conf.set(size, before)
    (part,) = [d for d in os.listdir(st.snapshots("app_rows")[0]) if d.startswith("part=")]
    assert len([f for f in os.listdir(f"{st.snapshots('app_rows')[0]}/{part}") if f.endswith(".parquet")]) > 3
    assert st.read("app_rows").count() == 40_000 and st.read("app_rows").where("doc = 'new'").count() == 1
