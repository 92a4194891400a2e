"""Plain-Python versions of the sequential jobs, for checking the Spark ones
on small tables: pushes applied one batch after another, and capture rounds
run one day after another."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import re
from decimal import ROUND_HALF_UP, Decimal

UTC = dt.timezone.utc
_TIME = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?")


def generation(rev):
    if rev is None:
        return None
    p = rev.split("-", 1)[0]
    if re.fullmatch("[0-9]+", p) and int(p) < 2**63:
        return int(p)
    return None


def _obj(text):
    try:
        v = json.loads(text, parse_float=Decimal)
    except (TypeError, ValueError):
        return None
    return v if isinstance(v, dict) else None


def parse_time(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, Decimal)):
        micros = int((Decimal(v) * 1000000).quantize(Decimal(1), rounding=ROUND_HALF_UP))
        return dt.datetime(1970, 1, 1, tzinfo=UTC) + dt.timedelta(microseconds=micros)
    if isinstance(v, str) and _TIME.fullmatch(v):
        try:
            t = dt.datetime.fromisoformat(v.replace("Z", "+00:00"))
        except ValueError:
            return None
        return t.replace(tzinfo=UTC) if t.tzinfo is None else t.astimezone(UTC)
    return None


def utc(t):
    return t if t.tzinfo else t.replace(tzinfo=UTC)


def valid_records(rows, registered):
    """(appid, dbname, id, last_update, polled_at, record) of valid records."""
    out = []
    for r in rows:
        if (r["appid"], r["dbname"]) not in registered:
            continue
        o = _obj(r["record"])
        if o is None or not isinstance(o.get("id"), str):
            continue
        t = parse_time(o.get("last_update"))
        if t is None:
            continue
        out.append((r["appid"], r["dbname"], o["id"], t, utc(r["polled_at"]), r["record"]))
    return out


def micros(t):
    return (t - dt.datetime(1970, 1, 1, tzinfo=UTC)) // dt.timedelta(microseconds=1)


def mint(gen, appid, dbname, id_, parent, t):
    text = "|".join([appid, dbname, id_, parent or "", str(micros(t))])
    return f"{gen}-{hashlib.md5(text.encode()).hexdigest()}"


def capture_by_day(updates, revstore, registered):
    """Capture rounds, one per UTC day of polled_at, in day order."""
    heads, ends, first_head = {}, {}, {}
    for r in sorted(revstore, key=lambda r: (r["global_seq"], r["id"], r["rev"])):
        k = (r["appid"], r["dbname"], r["id"])
        heads[k] = (r["rev"], utc(r["last_update"]))
        ends[k[:2]] = ends.get(k[:2], 0) + 1
    first_head = {k: v[0] for k, v in heads.items()}
    recs = valid_records(updates, registered)
    out = []
    for day in sorted({r[4].date() for r in recs}):
        best = {}
        for a, d, i, t, p, rec in recs:
            if p.date() != day:
                continue
            k = (a, d, i)
            if k not in best or (t, p, rec) > best[k]:
                best[k] = (t, p, rec)
        new = []
        for k, (t, _, _) in best.items():
            h = heads.get(k)
            if h is None:
                new.append((k, "new", 1, t))
            elif h[1] != t:
                new.append((k, "changed", (generation(h[0]) or 0) + 1, t))
        new.sort(key=lambda x: (x[0][:2], x[3], x[0][2]))
        for k, change, gen, t in new:
            ends[k[:2]] = ends.get(k[:2], 0) + 1
            rev = mint(gen, *k, first_head.get(k), t)
            heads[k] = (rev, t)
            out.append((*k, day, change, gen, rev, t, ends[k[:2]]))
    return out


# Filled by push_docs: the winner rev of a lost revision, or the stored
# generation that made a winner stale, by (batch, KEY, rev).
lost_to = {}


def _last(w):
    return w["pos"], utc(w["received_at"]), w["doc"]


def push_docs(bulk_docs, revstore, registered, refuses=lambda key, route: False):
    """Outcome per (batch, KEY, rev) of pushes applied one batch at a time.
    ``refuses`` tells which winners the application doesn't take."""
    rows = {tuple(sorted(r.items())) for r in bulk_docs}
    writes = []
    for t in rows:
        r = dict(t)
        if r["new_edits"] or (r["appid"], r["dbname"]) not in registered:
            continue
        o = _obj(r["doc"])
        if o is None:
            continue
        i, rev = o.get("_id"), o.get("_rev")
        if not isinstance(i, str) or i.startswith("_local/") or not isinstance(rev, str):
            continue
        g = generation(rev)
        if g is None:
            continue
        writes.append(dict(r, id=i, rev=rev, generation=g, deleted=o.get("_deleted") is True))
    logged = {(r["appid"], r["dbname"], r["id"], r["rev"]) for r in revstore}
    top = {}
    for r in revstore:
        g = generation(r["rev"])
        k = (r["appid"], r["dbname"], r["id"])
        if g is not None:
            top[k] = max(top.get(k, 0), g)
    batches = {}
    for w in writes:
        batches.setdefault((w["session_id"], w["request_no"]), []).append(w)
    order = sorted(batches, key=lambda b: (max(utc(w["received_at"]) for w in batches[b]), *b))
    out = []
    lost_to.clear()
    for b in order:
        per_rev = {}
        for w in batches[b]:
            k = (w["appid"], w["dbname"], w["id"], w["rev"])
            if k not in per_rev or _last(w) > _last(per_rev[k]):
                per_rev[k] = w
        fresh, winners = [], {}
        for k, w in per_rev.items():
            if k in logged:
                out.append((*b, *k, w["generation"], "known", None))
                continue
            fresh.append(w)
            kk = k[:3]
            if kk not in winners or (w["generation"], w["rev"], w["pos"]) > (
                winners[kk]["generation"], winners[kk]["rev"], winners[kk]["pos"]
            ):
                winners[kk] = w
        for w in fresh:
            kk = (w["appid"], w["dbname"], w["id"])
            k = (*kk, w["rev"])
            if winners[kk] is not w:
                out.append((*b, *k, w["generation"], "lost", None))
                lost_to[(*b, *k)] = winners[kk]["rev"]
            elif top.get(kk, 0) > w["generation"]:
                out.append((*b, *k, w["generation"], "stale", None))
                lost_to[(*b, *k)] = top.get(kk, 0)
            else:
                route = "delete" if w["deleted"] else ("create" if w["generation"] == 1 else "update")
                w["refused"] = refuses(kk, route)
                out.append((*b, *k, w["generation"], "refused" if w["refused"] else "applied", route))
        for w in fresh:
            if w.get("refused"):
                continue
            kk = (w["appid"], w["dbname"], w["id"])
            logged.add((*kk, w["rev"]))
            top[kk] = max(top.get(kk, 0), w["generation"])
    return out
