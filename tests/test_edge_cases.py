"""Operators on small hand-built tables, one test per tricky rule.

The team and match names below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json


from revtide.operators import apply as P
from revtide.operators import capture as C
from revtide.operators import feed as FD
from revtide.operators import log as L
from revtide.operators import lookup as LK
from revtide.streaming.jobs import capture_changes_stream

UTC = dt.timezone.utc
T0 = dt.datetime(2025, 1, 10, 12, 0, tzinfo=UTC)
LOG = "appid string, dbname string, id string, rev string, global_seq bigint, last_update timestamp"
ROWS = "appid string, dbname string, collection string, id string, last_update timestamp, doc string"
UPD = "appid string, dbname string, polled_at timestamp, collection string, record string"
PUSH = ("appid string, dbname string, session_id bigint, request_no int, pos int, new_edits boolean, "
        "received_at timestamp, doc string")
DBS = "appid string, dbname string, endpoint string, registered_at timestamp"


def t(minutes=0):
    return T0 + dt.timedelta(minutes=minutes)


def log(spark, rows):
    return spark.createDataFrame([("a", "d", i, r, s, t(s)) for i, r, s in rows], LOG)


def registry(spark, *ns):
    return spark.createDataFrame([(a, d, f"https://{a}/{d}", T0) for a, d in ns], DBS)


def push(spark, docs, session=1, request=1, at=None, new_edits=False):
    return spark.createDataFrame(
        [("a", "d", session, request, i, new_edits, at or t(100), json.dumps(d)) for i, d in enumerate(docs)], PUSH
    )


def test_nearest_checkpoint_at_or_before_since(spark):
    ck = spark.createDataFrame([("a", "d", s, t(s)) for s in (2, 5, 9)], "appid string, dbname string, seq bigint, checkpoint_ts timestamp")
    req = spark.createDataFrame([(1, T0, "a", "d", 7), (2, T0, "a", "d", 1), (3, T0, "a", "d", None)],
                                "session_id bigint, requested_at timestamp, appid string, dbname string, since bigint")
    got = {r.session_id: (r.checkpoint_seq, r.since) for r in C.checkpoint_as_of(req, ck).collect()}
    assert got == {1: (5, 7), 2: (None, 1), 3: (None, 0)}


def test_page_filters_before_limiting(spark):
    lg = log(spark, [(f"doc{i}", f"1-{i}", i) for i in range(1, 251)])
    numbered = L.sequence_log(lg)
    req = spark.createDataFrame([(1, T0, "a", "d", 100, 100)],
                                "session_id bigint, requested_at timestamp, appid string, dbname string, since bigint, page_limit int")
    page = FD.serve_changes_feed(req, numbered, registry(spark, ("a", "d"))).collect()
    assert sorted(r.seq for r in page) == list(range(101, 201))
    assert {r.last_seq for r in page} == {200}


def test_generations_compare_as_numbers(spark):
    w = P.batch_winners(P.replicated_writes(push(spark, [{"_id": "m", "_rev": "9-z"}, {"_id": "m", "_rev": "10-a"}])))
    (r,) = w.collect()
    assert (r.rev, r.text_order_differs, r.candidates) == ("10-a", True, 2)


def test_stale_winner_is_logged_not_applied_and_ties_pass(spark):
    lg = log(spark, [("m", "1-a", 1), ("m", "2-b", 2), ("m", "3-c", 3)])
    batches = push(spark, [{"_id": "m", "_rev": "2-x"}], session=1, at=t(10)).unionByName(
        push(spark, [{"_id": "m", "_rev": "3-x"}], session=2, at=t(20)))
    rec = P.reconcile_batches(P.replicated_writes(batches), lg)
    got = {r.rev: r.outcome for r in rec.collect()}
    assert got == {"2-x": "stale", "3-x": "applied"}
    assert {r.rev for r in P.logged_revisions(rec, 3).collect()} == {"2-x", "3-x"}


def test_namespaces_never_mix(spark):
    lg = log(spark, [("x", "1-a", 1)])
    offers = spark.createDataFrame([(1, "a", "other", "x", ["1-a"])],
                                   "session_id bigint, appid string, dbname string, id string, revs array<string>")
    got = LK.revs_diff(offers, lg, registry(spark, ("a", "d"), ("a", "other"))).collect()
    assert [(r.dbname, r.rev) for r in got] == [("other", "1-a")]


def test_offers_are_a_set(spark):
    lg = log(spark, [("x", "1-a", 1)])
    offers = spark.createDataFrame([(1, "a", "d", "x", ["1-a", "1-a"]), (1, "a", "d", "x", ["1-a"])],
                                   "session_id bigint, appid string, dbname string, id string, revs array<string>")
    reg = registry(spark, ("a", "d"))
    assert LK.revs_diff(offers, lg, reg).count() == 0
    (g,) = LK.revs_diff_grouped(offers, lg, reg).collect()
    assert g.missing == []


def test_body_without_revision_has_null_rev(spark):
    rows = spark.createDataFrame([("a", "d", "teams", "teams/t1", T0, '{"name": "Made Up"}')], ROWS)
    req = spark.createDataFrame([(1, "a", "d", "teams/t1"), (1, "a", "d", "_local/x"), (1, "a", "d", "")],
                                "session_id bigint, appid string, dbname string, key string")
    (r,) = LK.all_docs(req, rows, log(spark, [("other", "1-a", 1)]), registry(spark, ("a", "d"))).collect()
    assert r.rev is None and json.loads(r.doc) == {"name": "Made Up", "_id": "teams/t1"} and r.total_rows == 1


def test_bulk_get_serves_only_heads(spark):
    lg = log(spark, [("m", "1-a", 1), ("m", "2-b", 2)])
    rows = spark.createDataFrame([("a", "d", "matches", "m", T0, '{"score": "0-1"}')], ROWS)
    req = spark.createDataFrame([(1, "a", "d", i, r) for i, r in (("m", "2-b"), ("m", "1-a"), ("u", "1-z"))],
                                "session_id bigint, appid string, dbname string, id string, rev string")
    got = {(r.rev, r.ok, r.reason) for r in LK.bulk_get(req, lg, rows, registry(spark, ("a", "d"))).collect()}
    assert got == {("2-b", True, None), ("1-a", False, "not_head"), ("1-z", False, "unknown_id")}


def test_capture_ignores_partitioning(spark):
    updates = spark.createDataFrame(
        [("a", "d", t(60 + i), "teams", json.dumps({"id": f"teams/{i % 7}", "last_update": f"2025-01-0{1 + i % 5}T00:00:00Z"}))
         for i in range(40)], UPD)
    lg = log(spark, [("teams/1", "1-a", 1), ("teams/2", "3-b", 2)])
    valid = C.valid_updates(updates)
    one = sorted(map(tuple, C.capture_round(valid.repartition(1), lg, 2).collect()))
    many = sorted(map(tuple, C.capture_round(valid.repartition(16), lg.repartition(16), 2).collect()))
    assert one == many and len(one) == 7


def test_unknown_id_with_generation_two_is_an_update_and_inserted(spark):
    writes = P.replicated_writes(push(spark, [{"_id": "teams/n", "_rev": "2-b", "name": "Made Up"}]))
    (r,) = P.route_writes(push(spark, [{"_id": "teams/n", "_rev": "2-b"}])).collect()
    assert r.route == "update"
    rows = spark.createDataFrame([], ROWS)
    (row,) = P.apply_changes(rows, writes).collect()
    assert (row.id, row.collection, json.loads(row.doc)) == ("teams/n", "teams", {"name": "Made Up"})


def test_bad_rows_are_rejected_and_empty_input_keeps_schema(spark):
    assert L.parse_revisions(log(spark, [("m", "x-1", 1)])).collect()[0].malformed
    bad = spark.createDataFrame([("a", "d", T0, "teams", '{"id": "t", "last_update": "junk"}')], UPD)
    assert C.parse_updates(bad).collect()[0].reason == "unparseable_last_update"
    empty = C.capture_round(C.valid_updates(spark.createDataFrame([], UPD)), log(spark, []), 0)
    assert empty.count() == 0 and empty.columns[-2:] == ["seq", "global_seq"]


def test_head_by_arrival_winner_by_revision(spark):
    lg = log(spark, [("m", "3-c", 1), ("m", "2-x", 2)])
    (h,) = L.head_revisions(lg).collect()
    (w,) = L.winning_revisions(lg).collect()
    assert (h.rev, h.below_max, w.rev, w.is_head) == ("2-x", True, "3-c", False)
    assert [r.rev for r in L.heads(lg).collect()] == ["2-x"]
    assert [r.rev for r in L.heads(lg, by="winner").collect()] == ["3-c"]


def test_epochs_and_offsets_are_utc(spark):
    rec = spark.createDataFrame([("a", "d", T0, "c", '{"id": "x", "last_update": 1469001600}'),
                                 ("a", "d", T0, "c", '{"id": "y", "last_update": "2016-07-20T10:00:00+02:00"}'),
                                 ("a", "d", T0, "c", '{"id": "z", "last_update": "1469001600"}')], UPD)
    got = {r.id: r.last_update for r in C.parse_updates(rec).collect()}
    want = dt.datetime(2016, 7, 20, 8, 0)
    assert got["x"].replace(tzinfo=None) == want and got["y"].replace(tzinfo=None) == want and got["z"] is None


def test_routes(spark):
    docs = [{"_id": "a1", "_rev": "1-a", "_deleted": True}, {"_id": "a2", "_rev": "1-a"}, {"_id": "a3", "_rev": "10-a"}]
    got = {r.id: r.route for r in P.route_writes(push(spark, docs)).collect()}
    assert got == {"a1": "delete", "a2": "create", "a3": "update"}


def test_older_source_time_is_a_change_and_cursor_is_exclusive(spark):
    lg = log(spark, [("m", "1-a", 50)])
    rows = spark.createDataFrame([("a", "d", "matches", "m", t(10), None), ("a", "d", "matches", "n", t(20), None)], ROWS)
    got = {r.id: r.status for r in C.detect_changes(rows, L.heads(lg)).collect()}
    assert got == {"m": "changed", "n": "new"}
    ck = spark.createDataFrame([("a", "d", 3, t(20))], "appid string, dbname string, seq bigint, checkpoint_ts timestamp")
    assert [r.id for r in C.updated_since(rows, ck).collect()] == []


def test_registered_namespace_without_revisions_has_zero(spark):
    got = {(r.appid, r.dbname): r.last_seq for r in L.last_seq(registry(spark, ("a", "d"), ("a", "e")), log(spark, [("m", "1-a", 1)])).collect()}
    assert got == {("a", "d"): 1, ("a", "e"): 0}


def test_pull_then_push_scenario(spark):
    """Pull two rows into an empty log, then push a new team and an edited match."""
    reg = registry(spark, ("a", "d"))
    updates = spark.createDataFrame([
        ("a", "d", t(1), "teams", json.dumps({"id": "teams/alder01", "last_update": "2025-01-10T11:00:00Z", "name": "Alder Otters"})),
        ("a", "d", t(1), "matches", json.dumps({"id": "matches/round-7", "last_update": "2025-01-10T11:30:00Z", "score": "0-1"})),
    ], UPD)
    pulled = C.capture_round(C.valid_updates(updates), log(spark, []), 0)
    revs = {r.id: r.rev for r in pulled.collect()}
    assert {r.generation for r in pulled.collect()} == {1} and len(revs) == 2
    the_log = pulled.select("appid", "dbname", "id", "rev", "global_seq", "last_update")
    rows = spark.createDataFrame([
        ("a", "d", "teams", "teams/alder01", dt.datetime(2025, 1, 10, 11, 0, tzinfo=UTC), '{"name": "Alder Otters"}'),
        ("a", "d", "matches", "matches/round-7", dt.datetime(2025, 1, 10, 11, 30, tzinfo=UTC), '{"score": "0-1"}'),
    ], ROWS)
    req = spark.createDataFrame([(1, "a", "d", k) for k in revs], "session_id bigint, appid string, dbname string, key string")
    docs = {r.id: json.loads(r.doc) for r in LK.all_docs(req, rows, the_log, reg).collect()}
    assert docs["teams/alder01"]["name"] == "Alder Otters" and docs["matches/round-7"]["score"] == "0-1"

    pushes = push(spark, [
        {"_id": "teams/birch02", "_rev": "1-x", "name": "Birch Badgers"},
        {"_id": "matches/round-7", "_rev": "2-y", "score": "1-1"},
    ])
    writes = P.replicated_writes(pushes)
    rec = P.reconcile_batches(writes, the_log)
    routes = {r.id: (r.outcome, r.route) for r in rec.collect()}
    assert routes == {"teams/birch02": ("applied", "create"), "matches/round-7": ("applied", "update")}
    final = {r.id: json.loads(r.doc) for r in P.apply_winners(rows, P.applied_writes(rec)).collect()}
    assert final["teams/birch02"] == {"name": "Birch Badgers"} and final["matches/round-7"] == {"score": "1-1"}


def test_declared_formats_extend_text_times(spark):
    rec = spark.createDataFrame([("a", "d", T0, "c", '{"id": "x", "last_update": "July 20, 2016"}')], UPD)
    assert C.normalize_timestamps(rec).collect()[0].ok is False
    (r,) = C.normalize_timestamps(rec, ("MMMM d, yyyy",)).collect()
    assert r.last_update.replace(tzinfo=None) == dt.datetime(2016, 7, 20)


def test_union_of_typed_tables(spark):
    teams = spark.createDataFrame([("teams/1", "Made Up", t(5)), ("teams/2", None, t(-5))],
                                  "id string, name string, changed timestamp")
    matches = spark.createDataFrame([("matches/1", 3, t(9))], "id string, score int, updated timestamp")
    got = C.union_tables({"teams": (teams, "changed"), "matches": (matches, "updated")}, T0).collect()
    recs = {r.table_name: json.loads(r.record) for r in got}
    assert len(got) == 2 and recs["teams"]["name"] == "Made Up" and recs["matches"]["score"] == 3
    assert "changed" in recs["teams"] and set(recs["matches"]) == {"id", "score", "updated"}
