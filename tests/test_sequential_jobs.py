"""Push apply and per-day capture against plain sequential versions."""

from __future__ import annotations

import datetime as dt
import json
import pytest
from pyspark.sql import functions as F
from revtide.streaming.jobs import apply_pushed_docs_stream, capture_changes_stream
from tests import brute

FOLDERS = ["sf0.001", "odd"]


def _rows(spark, folder, name):
    return [r.asDict() for r in spark.read.parquet(f"{folder}/{name}.parquet").collect()]


def _registered(spark, folder):
    return {(r["appid"], r["dbname"]) for r in _rows(spark, folder, "app_dbs")}


def _push_expected(spark, folder):
    return sorted(
        brute.push_docs(_rows(spark, folder, "bulk_docs"), _rows(spark, folder, "revstore"), _registered(spark, folder)),
        key=str,
    )


def _outcomes(df):
    cols = ["session_id", "request_no", "appid", "dbname", "id", "rev", "generation", "outcome", "route"]
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=str)


def test_apply_stream_equals_batch(spark, data_root, out_dir):
    folder = f"{data_root}/sf0.001"
    got = _outcomes(apply_pushed_docs_stream(spark, folder, out_dir))
    assert got == _push_expected(spark, folder)


@pytest.mark.parametrize("sub", FOLDERS)
def test_capture_stream_matches_day_by_day(spark, data_root, sub, out_dir):
    folder = f"{data_root}/{sub}"
    want = brute.capture_by_day(
        _rows(spark, folder, "app_updates"), _rows(spark, folder, "revstore"), _registered(spark, folder)
    )
    df = capture_changes_stream(spark, folder, out_dir)
    cols = ["appid", "dbname", "id", "batch_day", "change", "generation", "rev", "last_update", "seq"]
    got = sorted((tuple(r[c] for c in cols) for r in df.collect()), key=str)
    want = sorted(((*w[:7], brute.utc(w[7]).replace(tzinfo=None), w[8]) for w in want), key=str)
    got = [(*g[:7], g[7].replace(tzinfo=None), g[8]) for g in got]
    assert got == want


def test_replicate_converges_and_resumes(spark, data_root, out_dir):
    from revtide.operators.log import heads
    from revtide.plans.replicate_jobs import replicate
    from revtide.sources.store import TableStore

    folder = f"{data_root}/sf0.001"
    first = replicate(spark, folder, out_dir).collect()
    assert sum(r.applied for r in first) == sum(r.fetched for r in first) > 0
    st = TableStore(spark, None, out_dir)
    src = spark.read.parquet(f"{folder}/revstore.parquet")
    app_dbs = {(r.appid, r.dbname) for r in spark.read.parquet(f"{folder}/app_dbs.parquet").collect()}
    with_body = {(r.appid, r.dbname, r.id) for r in spark.read.parquet(f"{folder}/app_rows.parquet").collect()}
    want = {(r.appid, r.dbname, r.id, r.rev) for r in heads(src, "winner").collect()
            if (r.appid, r.dbname) in app_dbs and (r.appid, r.dbname, r.id) in with_body}
    got = {(r.appid, r.dbname, r.id, r.rev) for r in heads(st.read("revstore")).collect()}
    assert got == want
    second = replicate(spark, folder, out_dir).collect()
    assert second == [] or all(r.entries == 0 for r in second)


def test_capture_rerun_adds_nothing(spark, data_root, out_dir):
    from revtide.plans.capture_jobs import capture_changes, capture_incremental
    from revtide.sources.store import TableStore

    folder = f"{data_root}/odd"
    first = capture_changes(spark, folder, out_dir).count()
    st = TableStore(spark, folder, out_dir)
    log_rows, ck_rows = st.read("revstore").count(), st.read("checkpoints").count()
    assert first > 0
    assert capture_changes(spark, folder, out_dir).count() == 0
    assert capture_incremental(spark, folder, out_dir).count() == 0
    assert (st.read("revstore").count(), st.read("checkpoints").count()) == (log_rows, ck_rows)
    seqs = st.read("revstore").groupBy("appid", "dbname").agg(F.count("*").alias("n"), F.max("global_seq").alias("m"))
    assert seqs.count() > 0


def test_captured_positions_agree_with_log_order(spark, data_root, out_dir):
    """Feed positions reported by the capture stream equal the positions the
    log gives the same rows when numbered again by global_seq."""
    from revtide.operators.log import sequence_log
    from revtide.sources.store import TableStore

    folder = f"{data_root}/sf0.001"
    captured = capture_changes_stream(spark, folder, out_dir)
    renumbered = sequence_log(TableStore(spark, folder, out_dir).read("revstore"))
    j = captured.join(renumbered, ["appid", "dbname", "id", "rev"]).select(
        captured.seq.alias("reported"), renumbered.seq.alias("renumbered")
    )
    rows = j.collect()
    assert len(rows) == captured.count() > 0
    assert all(r.reported == r.renumbered for r in rows)


def test_replica_converges_on_a_log_with_conflicts(spark, out_dir):
    """An edit captured after a lower revision was logged last still reaches the replica."""
    import json

    from revtide.plans.capture_jobs import capture_changes
    from revtide.plans.replicate_jobs import replicate
    from revtide.sources.store import TableStore

    at = dt.datetime(2025, 2, 1, tzinfo=dt.timezone.utc)
    folder = f"{out_dir}/source"

    def save(name, rows, schema):
        spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
        spark.catalog.refreshByPath(folder)

    log = "appid string, dbname string, id string, rev string, global_seq long, last_update timestamp"
    rows = "appid string, dbname string, collection string, id string, last_update timestamp, doc string"
    save("app_dbs", [("a", "d", "http://x", at)], "appid string, dbname string, endpoint string, registered_at timestamp")
    save("localdocs", [], "appid string, dbname string, id string, rev string, doc string")
    save("checkpoints", [], "appid string, dbname string, seq long, checkpoint_ts timestamp")
    save("revstore", [("a", "d", "m/1", "5-c", 1, at)], log)
    save("app_rows", [("a", "d", "m", "m/1", at, '{"score": 1}')], rows)
    replicate(spark, folder, f"{out_dir}/replica").collect()

    later = at + dt.timedelta(hours=2)
    save("revstore", [("a", "d", "m/1", "5-c", 1, at), ("a", "d", "m/1", "2-x", 2, at)], log)
    record = json.dumps({"id": "m/1", "last_update": "2025-02-01T02:00:00Z", "score": 2})
    save("app_updates", [("a", "d", later, "m", record)], "appid string, dbname string, polled_at timestamp, collection string, record string")
    (new,) = capture_changes(spark, folder, f"{out_dir}/capture", by="winner").collect()
    assert new.generation == 6
    save("revstore", [("a", "d", "m/1", "5-c", 1, at), ("a", "d", "m/1", "2-x", 2, at), ("a", "d", "m/1", new.rev, 3, later)], log)
    save("app_rows", [("a", "d", "m", "m/1", later, '{"score": 2}')], rows)
    replicate(spark, folder, f"{out_dir}/replica").collect()
    (got,) = TableStore(spark, None, f"{out_dir}/replica").read("app_rows").collect()
    assert json.loads(got.doc) == {"score": 2}


def test_refused_revision_is_judged_afresh(spark):
    """Made-up pushes: a refused revision later loses, and is logged then."""
    from revtide.operators import apply as P

    at = dt.datetime(2025, 1, 10, tzinfo=dt.timezone.utc)
    cols = ("appid string, dbname string, session_id bigint, request_no int, pos int, received_at timestamp, "
            "id string, rev string, generation bigint, deleted boolean, doc string")
    sent = [(1, "3-a"), (2, "3-a"), (2, "4-b"), (3, "3-a"), (4, "4-b"), (5, "2-c")]
    writes = spark.createDataFrame(
        [("a", "d", s, 1, i, at + dt.timedelta(minutes=s), "x", r, int(r[0]), False, "{}") for i, (s, r) in enumerate(sent)], cols
    )
    log = spark.createDataFrame([], "appid string, dbname string, id string, rev string, global_seq bigint, last_update timestamp")
    answers = spark.createDataFrame(
        [("a", "d", "x", r, "update", False) for r in ("3-a", "4-b")],
        "appid string, dbname string, id string, rev string, route string, accepted boolean",
    )
    got = P.reconcile_answered(writes, log, answers, lambda name, df: df.checkpoint()).collect()
    assert {(r.session_id, r.rev): r.outcome for r in got} == {
        (1, "3-a"): "refused", (2, "3-a"): "lost", (2, "4-b"): "refused", (3, "3-a"): "known", (4, "4-b"): "refused",
        (5, "2-c"): "stale",
    }


def test_repeated_refusals_are_settled_in_fixed_steps(spark):
    """Made-up pushes: few revisions of few documents, offered again and again to
    an application that takes no updates, and deletes of some documents only."""
    import random

    from revtide.operators import apply as P

    rnd, at, pushed = random.Random(5), dt.datetime(2025, 1, 10, tzinfo=dt.timezone.utc), []
    for session in range(40):
        for pos in range(12):
            doc = {"_id": f"m/{rnd.randrange(8)}", "_rev": f"{rnd.choice((1, 2, 9, 10))}-{rnd.choice('abc')}", "_deleted": rnd.random() < 0.2}
            pushed.append({
                "appid": "a", "dbname": "d", "session_id": session, "request_no": 1, "pos": pos, "new_edits": False,
                "received_at": at + dt.timedelta(days=rnd.randrange(3), minutes=pos), "doc": json.dumps(doc),
            })
    refuses = lambda key, route: route == "update" or (route == "delete" and key[2] < "m/4")
    want = brute.push_docs(pushed, [], {("a", "d")}, refuses)

    schema = "appid string, dbname string, session_id bigint, request_no int, pos int, new_edits boolean, received_at timestamp, doc string"
    writes = P.replicated_writes(spark.createDataFrame([tuple(p.values()) for p in pushed], schema))
    log = spark.createDataFrame([], "appid string, dbname string, id string, rev string, global_seq bigint, last_update timestamp")
    answers = writes.select("appid", "dbname", "id", "rev").distinct().selectExpr("*", "explode(array('update', 'delete')) AS route")
    answers = answers.selectExpr("*", "route = 'delete' and id >= 'm/4' AS accepted")
    saved = []
    got = _outcomes(P.push_outcomes(P.reconcile_answered(writes, log, answers, lambda name, df: saved.append(name) or df.checkpoint())))
    assert got == sorted(want, key=str)
    again = [w for w in want if w[7] == "refused"]
    assert len(again) > len({w[4:6] for w in again}) + 5
    assert len(saved) <= 5
