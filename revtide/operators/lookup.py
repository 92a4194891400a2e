"""Replica reads: which offered revisions are missing, and current documents.

Requests are usually far smaller than the log, so the log is first narrowed
to the requested keys (a broadcast semi join when the keys fit) before any
per-document aggregation; bodies are joined last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revtide.functions import records as R
from revtide.operators.joins import narrow_to, only_registered, restrict_to, small_distinct
from revtide.operators.log import heads
from revtide.schema import KEY, LOCAL_PREFIX, NS


def offers(requests: DataFrame) -> DataFrame:
    """Distinct offered (session_id, KEY, rev); null ids and empty lists offer nothing."""
    return (
        requests.where(F.col("id").isNotNull())
        .select("session_id", *KEY, F.explode("revs").alias("rev"))
        .where(F.col("rev").isNotNull())
        .distinct()
    )


def known_pairs(pairs: DataFrame, log: DataFrame) -> DataFrame:
    """Distinct (KEY, rev) of ``pairs`` that the log holds.

    When the pairs fit in a broadcast, the log is filtered as it is scanned;
    otherwise both sides are shuffled on (KEY, rev).
    """
    on = [*KEY, "rev"]
    p = small_distinct(pairs, on)
    l = log.select(*on)
    if p is not None:
        return l.join(p, on, "left_semi").distinct()
    return l.join(pairs.select(*on).distinct(), on, "left_semi").distinct()


def revs_diff(requests: DataFrame, log: DataFrame, app_dbs: DataFrame) -> DataFrame:
    """Distinct offered (session, KEY, rev) of registered namespaces that the log lacks."""
    o = offers(only_registered(requests, app_dbs))
    known = known_pairs(o, log)
    return o.join(known, [*KEY, "rev"], "left_anti").select("session_id", *KEY, "rev")


def revs_diff_grouped(requests: DataFrame, log: DataFrame, app_dbs: DataFrame) -> DataFrame:
    """Per offered (session, KEY): the sorted missing revisions, empty when none."""
    reg = only_registered(requests, app_dbs).where(F.col("id").isNotNull())
    ids = reg.select("session_id", *KEY).distinct()
    missing = revs_diff(requests, log, app_dbs)
    grouped = missing.groupBy("session_id", *KEY).agg(F.array_sort(F.collect_set("rev")).alias("missing"))
    return ids.join(grouped, ["session_id", *KEY], "left").select(
        "session_id", *KEY,
        F.coalesce("missing", F.array().cast("array<string>")).alias("missing"),
    )


def diff_summary(requests: DataFrame, log: DataFrame, app_dbs: DataFrame) -> DataFrame:
    """Per namespace: sessions, offers, missing and known offers."""
    o = offers(only_registered(requests, app_dbs))
    known = known_pairs(o, log).withColumn("_known", F.lit(1))
    j = o.join(known, [*KEY, "rev"], "left")
    return j.groupBy(*NS).agg(
        F.count_distinct("session_id").alias("sessions"),
        F.count(F.lit(1)).alias("offers"),
        F.sum(F.when(F.col("_known").isNull(), 1).otherwise(0)).cast("bigint").alias("missing"),
        F.sum(F.coalesce("_known", F.lit(0))).cast("bigint").alias("known"),
    )


def latest_rows(app_rows: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """One application row per KEY: the greatest last_update (nulls lowest).

    Remaining ties are broken by the greatest doc text. ``keys`` may narrow
    the rows to those of its documents, but other documents can remain."""
    rows = app_rows if keys is None else narrow_to(app_rows, keys, list(KEY))
    return rows.groupBy(*KEY).agg(
        F.max(F.struct("last_update", "doc", "collection")).alias("r")
    ).select(*KEY, "r.last_update", "r.doc", "r.collection")


def document_json(doc, id_col, rev_col):
    """The body with _id and _rev members set; _rev omitted when null."""
    return R.to_json_text(R.with_members(R.as_member_map(doc), _id=F.col(id_col), _rev=F.col(rev_col)))


def fetch_docs(requests: DataFrame, app_rows: DataFrame) -> DataFrame:
    """Application rows whose KEY was requested."""
    keys = requests.select(*NS, F.col("key").alias("id")).distinct()
    return restrict_to(app_rows, keys, list(KEY)).select(
        *NS, "collection", "id", "last_update", "doc"
    )


def all_docs(requests: DataFrame, app_rows: DataFrame, log: DataFrame, app_dbs: DataFrame) -> DataFrame:
    """Per distinct requested key with a body: the body with _id and the head _rev, and rows per session."""
    req = (
        only_registered(requests, app_dbs)
        .where((F.col("key") != "") & ~F.col("key").startswith(LOCAL_PREFIX))
        .select("session_id", *NS, F.col("key").alias("id"))
        .distinct()
    )
    keys = req.select(*KEY).distinct()
    rows = latest_rows(app_rows, keys)
    h = heads(narrow_to(log, keys, list(KEY))).select(*KEY, "rev")
    j = req.join(rows, list(KEY)).join(h, list(KEY), "left")
    w = Window.partitionBy("session_id", *NS)
    return j.select(
        "session_id", *KEY, "rev", "last_update",
        document_json("doc", "id", "rev").alias("doc"),
        F.count(F.lit(1)).over(w).alias("total_rows"),
    )


def _pair_status(pairs: DataFrame, app_rows: DataFrame, log: DataFrame) -> DataFrame:
    keys = pairs.select(*KEY).distinct()
    h = heads(narrow_to(log, keys, list(KEY))).select(*KEY, F.col("rev").alias("head_rev"))
    rows = latest_rows(app_rows, keys).withColumn("_has_row", F.lit(True))
    j = pairs.join(h, list(KEY), "left").join(rows, list(KEY), "left")
    reason = (
        F.when(F.col("head_rev").isNull(), "unknown_id")
        .when(F.col("rev") != F.col("head_rev"), "not_head")
        .when(F.col("_has_row").isNull(), "no_body")
    )
    return j.withColumn("reason", reason).withColumn("ok", F.col("reason").isNull())


def request_pairs(requests: DataFrame) -> DataFrame:
    """Distinct requested (session, KEY, rev) pairs."""
    return requests.select("session_id", *KEY, "rev").distinct()


def bulk_get(requests: DataFrame, log: DataFrame, app_rows: DataFrame, app_dbs: DataFrame) -> DataFrame:
    """Per distinct requested pair: the document when it is the head with a body, else the reason."""
    pairs = request_pairs(only_registered(requests, app_dbs))
    s = _pair_status(pairs, app_rows, log)
    return s.select(
        "session_id", *KEY, "rev", "ok", "reason",
        F.when(F.col("ok"), document_json("doc", "id", "rev")).alias("doc"),
    )


def bulk_get_summary(requests: DataFrame, log: DataFrame, app_rows: DataFrame, app_dbs: DataFrame) -> DataFrame:
    """Per namespace: requested pairs by outcome."""
    pairs = request_pairs(only_registered(requests, app_dbs))
    s = _pair_status(pairs, app_rows, log)

    def n(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    return s.groupBy(*NS).agg(
        F.count(F.lit(1)).alias("pairs"),
        n(F.col("ok")).alias("served"),
        n(F.col("reason") == "not_head").alias("not_head"),
        n(F.col("reason") == "unknown_id").alias("unknown_id"),
        n(F.col("reason") == "no_body").alias("no_body"),
    )


def current_requests(requests: DataFrame, log: DataFrame) -> DataFrame:
    """Distinct requested pairs whose rev is the document's head."""
    pairs = request_pairs(requests)
    keys = pairs.select(*KEY).distinct()
    h = heads(narrow_to(log, keys, list(KEY))).select(*KEY, "rev")
    return pairs.join(h, [*KEY, "rev"], "left_semi").select("session_id", *KEY, "rev")


def unserved_requests(requests: DataFrame, log: DataFrame, app_rows: DataFrame) -> DataFrame:
    """Distinct requested pairs that cannot be served."""
    pairs = request_pairs(requests)
    s = _pair_status(pairs, app_rows, log)
    return s.where(~F.col("ok")).select("session_id", *KEY, "rev")


def to_documents(app_rows: DataFrame, log: DataFrame) -> DataFrame:
    """Application rows with a body as documents with _id and the head _rev."""
    rows = app_rows.where(F.col("doc").isNotNull())
    keys = rows.select(*KEY).distinct()
    h = heads(narrow_to(log, keys, list(KEY))).select(*KEY, "rev")
    j = rows.join(h, list(KEY), "left")
    return j.select(*KEY, "rev", document_json("doc", "id", "rev").alias("document"))


def untracked_rows(app_rows: DataFrame, log: DataFrame) -> DataFrame:
    """Application rows whose KEY the log never had."""
    logged = log.select(*KEY).distinct()
    return app_rows.join(logged, list(KEY), "left_anti").select(
        *NS, "collection", "id", "last_update", "doc"
    )


def orphan_heads(log: DataFrame, app_rows: DataFrame) -> DataFrame:
    """Heads of documents without an application row."""
    from revtide.functions.revisions import generation
    from revtide.operators.log import document_summary

    s = document_summary(log)
    present = app_rows.select(*KEY).distinct()
    return s.join(present, list(KEY), "left_anti").select(
        *KEY,
        F.col("head.rev").alias("rev"),
        generation(F.col("head.rev")).alias("generation"),
        F.col("head.last_update").alias("last_update"),
        "revisions",
    )


def initial_snapshot(log: DataFrame, app_rows: DataFrame, app_dbs: DataFrame) -> DataFrame:
    """Every registered document with a head and a body: head rev, feed position and body."""
    from revtide.operators.log import sequence_log

    numbered = sequence_log(only_registered(log, app_dbs))
    h = numbered.groupBy(*KEY).agg(F.max(F.struct("global_seq", "rev", "seq")).alias("h")).select(
        *KEY, "h.rev", "h.seq"
    )
    rows = latest_rows(only_registered(app_rows, app_dbs))
    return h.join(rows, list(KEY)).select(
        *KEY, "rev", "seq", document_json("doc", "id", "rev").alias("doc")
    )
