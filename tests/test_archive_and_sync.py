"""Recovered revisions, rollback and two-way sync against plain versions, and
what a second or interrupted run does."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from revtide.plans.archive_jobs import archive_revision_bodies, roll_back_documents
from revtide.plans.sync_jobs import replica_bodies, replica_store, sync_replicas
from revtide.sources.store import TableStore
from tests import brute
from tests.test_sequential_jobs import _registered, _rows

AS_OF = dt.datetime(2025, 2, 15, tzinfo=dt.timezone.utc)


def value(text):
    """A JSON text as something that can be compared, numbers by value."""
    return None if text is None else json.dumps(json.loads(text), sort_keys=True)


def without(doc, drop):
    return json.dumps({k: v for k, v in json.loads(doc).items() if not drop(k)})


def pushes(rows):
    """Distinct valid replicated pushes with id, rev, generation and deleted."""
    out = []
    for t in {tuple(sorted(r.items())) for r in rows}:
        r, o = dict(t), brute._obj(dict(t)["doc"])
        if r["new_edits"] or o is None or not isinstance(o.get("_id"), str) or o["_id"].startswith("_local/"):
            continue
        g = brute.generation(o["_rev"]) if isinstance(o.get("_rev"), str) else None
        if g is not None:
            out.append(r | {"id": o["_id"], "rev": o["_rev"], "generation": g, "deleted": o.get("_deleted") is True})
    return out


def key(r):
    return r["appid"], r["dbname"], r["id"]


def underscored(name):
    return name.startswith("_")


def plain_bodies(spark, src):
    """(source, deleted, doc) of each (KEY, rev) of the log."""
    writes = pushes(_rows(spark, src, "bulk_docs"))
    batch_ts, pushed = {}, {}
    for w in writes:
        b = (w["session_id"], w["request_no"])
        batch_ts[b] = max(batch_ts.get(b, w["received_at"]), w["received_at"])
    for w in writes:
        b = (w["session_id"], w["request_no"])
        at, within = (batch_ts[b], *b), (w["pos"], w["received_at"], w["doc"])
        old = pushed.get((*key(w), w["rev"]))
        if old is None or at < old[0] or (at == old[0] and within > old[1]):
            pushed[(*key(w), w["rev"])] = (at, within, w)
    polled, present = {}, {}
    updates, every = _rows(spark, src, "app_updates"), _rows(spark, src, "app_updates")
    for a, d, i, t, at, record in brute.valid_records(updates, {(r["appid"], r["dbname"]) for r in every}):
        polled[a, d, i, t] = max(polled.get((a, d, i, t), (at, record)), (at, record))
    for r in _rows(spark, src, "app_rows"):
        if r["last_update"] and r["doc"] is not None:
            k = (*key(r), brute.utc(r["last_update"]))
            present[k] = max(present.get(k, r["doc"]), r["doc"])
    out = {}
    for r in _rows(spark, src, "revstore"):
        k, version = (*key(r), r["rev"]), (*key(r), brute.utc(r["last_update"]))
        if k in pushed:
            w = pushed[k][2]
            out[k] = ("push", w["deleted"], None if w["deleted"] else without(w["doc"], underscored))
        elif version in polled:
            out[k] = ("poll", False, without(polled[version][1], lambda n: n in ("id", "last_update")))
        elif version in present:
            out[k] = ("app", False, present[version])
        else:
            out[k] = (None, False, None)
    return out


@pytest.mark.parametrize("sub", ["sf0.001", "odd"])
def test_bodies_of_old_revisions(spark, data_root, sub, out_dir):
    src = f"{data_root}/{sub}"
    want = {k: (s, d, value(doc)) for k, (s, d, doc) in plain_bodies(spark, src).items()}
    got = archive_revision_bodies(spark, src, out_dir).collect()
    assert len(got) == len(_rows(spark, src, "revstore"))
    assert {(*key(r), r.rev): (r.source, r.deleted, value(r.doc)) for r in got} == want
    again = archive_revision_bodies(spark, src, out_dir).collect()
    assert sorted(map(str, again)) == sorted(map(str, got))
    kept = TableStore(spark, src, out_dir).read_segments("revision_bodies")
    assert kept.count() == kept.select("appid", "dbname", "id", "rev").distinct().count() == sum(s is not None for s, _, _ in want.values())


@pytest.mark.parametrize("sub", ["sf0.001", "odd"])
def test_rollback(spark, data_root, sub, out_dir):
    src = f"{data_root}/{sub}"
    registered, bodies, history = _registered(spark, src), plain_bodies(spark, src), {}
    for r in _rows(spark, src, "revstore"):
        g = brute.generation(r["rev"])
        if g is not None and key(r)[:2] in registered:
            history.setdefault(key(r), []).append((g, r["rev"], brute.utc(r["last_update"])))
    want = {}
    for k, revs in history.items():
        if max(revs)[2] > AS_OF:
            target = max((r for r in revs if r[2] <= AS_OF), default=(None, None))[1]
            source, deleted, doc = bodies[(*k, target)] if target else (None, True, None)
            action = "delete" if deleted else "restore" if source else "lost"
            want[k] = (target, action, None if action == "lost" else max(revs)[0] + 1, value(doc) if action == "restore" else None)
    result = lambda df: {key(r): (r.target_rev, r.action, r.generation, value(r.doc)) for r in df.collect()}
    assert result(roll_back_documents(spark, src, out_dir)) == want
    st = TableStore(spark, src, out_dir)
    log, table = st.read("revstore"), {key(r): r for r in st.read("app_rows").collect()}
    heads = {k: r for k, r in ((key(r), r) for r in sorted(log.collect(), key=lambda r: r.global_seq))}
    for k, (_, action, generation, doc) in want.items():
        assert action == "lost" or brute.generation(heads[k].rev) == generation
        assert action != "delete" or k not in table
        assert action != "restore" or value(table[k].doc) == doc
    lost = next(iter(st._children(f"{out_dir}/lost_documents")))
    assert spark.read.parquet(lost).count() == sum(a == "lost" for _, a, _, _ in want.values())
    before = log.count()
    # The last step's output is taken away, as if the run had been cut short there.
    st._fs(lost)[1].rename(st._Path(lost), st._Path(f"{out_dir}/cut-short"))
    assert result(roll_back_documents(spark, src, out_dir)) == want == result(roll_back_documents(spark, src, out_dir))
    assert st.read("revstore").count() == before


def plain_sync(spark, src):
    registered, hub, rows, replica, out = _registered(spark, src), {}, {}, {}, {}
    for r in _rows(spark, src, "revstore"):
        g = brute.generation(r["rev"])
        if g is not None and key(r)[:2] in registered:
            hub[key(r)] = max(hub.get(key(r), (-1, "")), (g, r["rev"], r["last_update"] and brute.utc(r["last_update"])))
    order = lambda r: (r["last_update"] is not None, r["last_update"], r["doc"] is not None, r["doc"])
    for r in _rows(spark, src, "app_rows"):
        if key(r)[:2] in registered and (key(r) not in rows or order(r) > order(rows[key(r)])):
            rows[key(r)] = r
    sent = lambda w: tuple(w[c] for c in ("received_at", "session_id", "request_no", "pos", "doc"))
    for w in pushes(_rows(spark, src, "bulk_docs")):
        if key(w)[:2] in registered:
            revs = replica.setdefault(key(w), {})
            v = (w["generation"], w["rev"])
            if v not in revs or sent(w) > sent(revs[v]):
                revs[v] = w
    for k in hub.keys() | rows.keys() | replica.keys():
        known, row = hub.get(k), rows.get(k)
        mine = [((*known[:2],), "hub")] if known else []
        t = row and row["last_update"] and brute.utc(row["last_update"])
        if row and (not known or (t and t != known[2])):
            g = known[0] + 1 if known else 1
            text = "|".join([*k, known[1] if known else "", str(brute.micros(t)) if t else ""])
            mine.append(((g, f"{g}-{brute.hashlib.md5(text.encode()).hexdigest()}"), "captured"))
        theirs = max(replica.get(k, {}), default=None)
        best = max([v for v, _ in mine] + ([theirs] if theirs else []))
        origin = dict(mine).get(best, "replica")
        if origin == "replica":
            w = replica[k][best]
            doc = None if w["deleted"] else without(w["doc"], underscored)
        else:
            doc = without(row["doc"], underscored) if row and row["doc"] else None
        out[k] = (best[1], best[0], origin, value(doc))
    return out


def both_sides(spark, src, out):
    """(log, documents) of the gateway and of the replica, in registered namespaces."""
    hub = TableStore(spark, src, out)
    replica, registered = replica_store(hub), _registered(spark, src)
    mine = {key(r): value(r.doc) for r in hub.read("app_rows").collect() if key(r)[:2] in registered and r.doc}
    bodies = {(*key(r), r.rev): value(r.doc) for r in replica_bodies(replica).collect()}
    logs = [{(*key(r), r.rev) for r in st.read("revstore").collect() if key(r)[:2] in registered} for st in (hub, replica)]
    top = {}
    for *k, rev in logs[1]:
        if (g := brute.generation(rev)) is not None:
            top[tuple(k)] = max(top.get(tuple(k), (g, rev)), (g, rev))
    return logs, mine, {k: doc for k, (_, rev) in top.items() if (doc := bodies.get((*k, rev))) is not None}


@pytest.mark.parametrize("sub", ["sf0.001", "odd"])
def test_both_sides_agree(spark, data_root, sub, out_dir):
    src = f"{data_root}/{sub}"
    result = lambda df: {key(r): (r.rev, r.generation, r.origin, value(r.doc)) for r in df.collect()}
    first = sync_replicas(spark, src, out_dir)
    assert result(first) == plain_sync(spark, src)
    (hub_log, replica_log), mine, theirs = both_sides(spark, src, out_dir)
    assert hub_log == replica_log
    if sub != "odd":  # there, documents can have several rows
        assert mine == theirs


def test_later_syncs(spark, data_root, out_dir):
    """Nothing new, an interrupted sync, and later edits on both sides, one of
    them under a stale revision that was logged last. The edits are made up."""
    src = f"{data_root}/sf0.001"
    rounds = lambda: [tuple(r) for r in TableStore(spark, src, out_dir).read("sync_rounds").orderBy("round").collect()]
    state = lambda df: {key(r): (r.rev, value(r.doc)) for r in df.collect()}
    first = state(sync_replicas(spark, src, out_dir))
    hub = TableStore(spark, src, out_dir)
    done = hub.segments("sync_rounds")[-1]
    hub._fs(done)[1].rename(hub._Path(done), hub._Path(f"{out_dir}/cut-short"))
    assert state(sync_replicas(spark, src, out_dir)) == first
    assert state(sync_replicas(spark, src, out_dir)) == first
    assert rounds()[1:] == [(1, 0, 0)]

    table, (a, b) = hub.read("app_rows"), [k for k, (_, doc) in sorted(first.items()) if doc][:2]
    at = dt.datetime(2025, 4, 2)
    edited = [(*a[:2], "c", a[2], at, '{"name": "edited here"}')]
    hub.replace("app_rows", table.where(~same_key(a)).unionByName(spark.createDataFrame(edited, table.schema)), "edit")
    stale = spark.createDataFrame([(*a, "1-stale", 10**9, at)], hub.read("revstore").schema)
    hub.append("revstore", stale, "stale")
    replica = replica_store(hub)
    generation = brute.generation(first[b][0]) + 1
    replica.append("revstore", spark.createDataFrame([(*b, f"{generation}-there", 10**9, at)], stale.schema), "edit")
    body = [(*b, f"{generation}-there", 9, False, '{"name": "edited there"}')]
    replica.append("bodies", spark.createDataFrame(body, "appid string, dbname string, id string, rev string, round int, deleted boolean, doc string"), "edit")
    last = state(sync_replicas(spark, src, out_dir))
    assert json.loads(last[a][1]) == {"name": "edited here"} and last[b] == (f"{generation}-there", value('{"name": "edited there"}'))
    assert {k: v for k, v in last.items() if k not in (a, b)} == {k: v for k, v in first.items() if k not in (a, b)}
    logs, mine, theirs = both_sides(spark, src, out_dir)
    assert logs[0] == logs[1] and mine == theirs


def same_key(k):
    return (F.col("appid") == k[0]) & (F.col("dbname") == k[1]) & (F.col("id") == k[2])
