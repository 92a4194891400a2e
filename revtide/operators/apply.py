"""Push: reconcile replicated edits and apply them to the application table.

A pushed document is valid when it is a JSON object with a string ``_id``
(not a local id) and a string ``_rev`` with a generation. Within one request
batch the winner of each document is its greatest revision; a winner whose
generation is below what the log already holds is stale and is logged but
not applied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revtide.functions import records as R
from revtide.functions.revisions import generation
from revtide.operators.joins import fits, narrow_to, only_registered, small_distinct, with_registered_flag
from revtide.schema import KEY, LOCAL_PREFIX, NS

BATCH = ["session_id", "request_no"]
PUSH_COLUMNS = ["appid", "dbname", "session_id", "request_no", "pos", "new_edits", "received_at", "doc"]


def parse_pushed(bulk_docs: DataFrame) -> DataFrame:
    """Pushed rows with ``is_object``, ``id``, ``rev``, ``generation``,
    ``deleted`` and ``valid`` parsed from the document."""
    d = R.with_parsed(bulk_docs, "doc")
    obj = R.is_object("doc", "_v")
    rev_v = R.member("_v", "_rev")
    del_v = R.member("_v", "_deleted")
    d = d.select(
        *bulk_docs.columns,
        obj.alias("is_object"),
        F.when(obj, R.string_member("_v", "_id")).alias("id"),
        F.when(obj, R.string_member("_v", "_rev")).alias("rev"),
        F.when(obj, R.json_type(rev_v)).alias("_rev_type"),
        F.coalesce(
            F.when(obj & (R.json_type(del_v) == "boolean"), F.variant_get(del_v, "$", "boolean")),
            F.lit(False),
        ).alias("deleted"),
    )
    d = d.withColumn("generation", generation("rev"))
    valid = (
        F.col("is_object")
        & F.col("id").isNotNull()
        & ~F.coalesce(F.col("id").startswith(LOCAL_PREFIX), F.lit(False))
        & F.col("rev").isNotNull()
        & F.col("generation").isNotNull()
    )
    return d.withColumn("valid", valid)


def distinct_pushes(bulk_docs: DataFrame) -> DataFrame:
    """Exact repeated rows (retries) count once."""
    return bulk_docs.select(*PUSH_COLUMNS).distinct()


def replicated_writes(bulk_docs: DataFrame) -> DataFrame:
    """Valid pushed docs sent with new_edits false, exact repeats once."""
    return parse_pushed(distinct_pushes(bulk_docs).where(~F.col("new_edits"))).where("valid")


def route_expr(deleted="deleted", rev="rev") -> F.Column:
    """'delete' when deleted, else 'create' for a generation-1 rev, else 'update'."""
    return (
        F.when(F.col(deleted), "delete")
        .when(F.col(rev).startswith("1-"), "create")
        .otherwise("update")
    )


def route_writes(bulk_docs: DataFrame) -> DataFrame:
    """Valid pushed documents labelled as the application receives them."""
    p = parse_pushed(bulk_docs).where("valid")
    return p.select(*NS, *BATCH, "pos", "id", "rev", route_expr().alias("route"))


def to_records(bulk_docs: DataFrame) -> DataFrame:
    """Pushed JSON objects with a string _id as application records: _id, _rev and _deleted leave the body."""
    p = parse_pushed(bulk_docs).where(F.col("is_object") & F.col("id").isNotNull())
    body = R.to_json_text(R.without_members(R.as_member_map("doc"), names=("_id", "_rev", "_deleted")))
    return p.select(*NS, *BATCH, "pos", "id", "rev", "deleted", body.alias("record"))


def acknowledge(bulk_docs: DataFrame) -> DataFrame:
    """One acknowledgement per distinct replicated push row; invalid documents are not ok."""
    p = parse_pushed(distinct_pushes(bulk_docs).where(~F.col("new_edits")))
    return p.select(
        *NS, *BATCH, "pos", "id", "rev",
        F.col("valid").alias("ok"),
        F.when(~F.col("valid"), F.lit("invalid")).alias("error"),
    )


def reject_reason() -> F.Column:
    """The first rule that an invalid parsed push breaks."""
    return (
        F.when(~F.col("is_object"), "not_json").when(F.col("id").isNull(), "missing_id")
        .when(F.col("rev").isNull(), "missing_rev").when(F.col("generation").isNull(), "malformed_rev").otherwise("invalid")
    )


def validate_pushed_docs(bulk_docs: DataFrame, app_dbs: DataFrame) -> DataFrame:
    """One row per distinct pushed row and failed check."""
    p = with_registered_flag(parse_pushed(distinct_pushes(bulk_docs)), app_dbs)
    local = F.coalesce(F.col("id").startswith(LOCAL_PREFIX), F.lit(False))
    checks = F.array(
        F.when(~F.col("is_object"), F.lit("not_json")),
        F.when(F.col("id").isNull(), F.lit("missing_id")),
        F.when(~local & F.col("rev").isNull(), F.lit("missing_rev")),
        F.when(~local & F.col("rev").isNotNull() & F.col("generation").isNull(), F.lit("malformed_rev")),
        F.when(~F.col("registered"), F.lit("unregistered")),
    )
    return p.select(
        *NS, *BATCH, "pos", "id", F.explode(F.filter(checks, lambda c: c.isNotNull())).alias("reason")
    )


def admit_bulk_docs(bulk_docs: DataFrame, app_dbs: DataFrame) -> DataFrame:
    """Route of every distinct pushed row of a registered namespace."""
    p = parse_pushed(only_registered(distinct_pushes(bulk_docs), app_dbs))
    local = F.col("id").startswith(LOCAL_PREFIX)
    route = (
        F.when(F.col("id").isNull(), "rejected")
        .when(F.col("new_edits") & local, "local")
        .when(F.col("new_edits"), "rejected")
        .otherwise("replicate")
    )
    error = (
        F.when(F.col("id").isNull(), "invalid")
        .when(F.col("new_edits") & ~local, "unauthorized")
    )
    return p.select(*NS, *BATCH, "pos", "id", route.alias("route"), error.alias("error"))


def batch_winners(writes: DataFrame) -> DataFrame:
    """Winner of each (batch, KEY): greatest (generation, rev), later pos on ties."""
    g = writes.groupBy(*BATCH, *KEY).agg(
        F.max(F.struct("generation", "rev", "pos")).alias("w"),
        F.count(F.lit(1)).alias("candidates"),
        F.max("rev").alias("_text_max"),
    )
    return g.select(
        *BATCH, *KEY,
        F.col("w.rev").alias("rev"),
        F.col("w.generation").alias("generation"),
        F.col("w.pos").alias("pos"),
        "candidates",
        (F.col("_text_max") != F.col("w.rev")).alias("text_order_differs"),
    )


def stored_generations(keys: DataFrame, log: DataFrame) -> DataFrame:
    """Greatest well-formed logged generation (0 when none) and revision count per KEY."""
    k = keys.select(*KEY).distinct()
    g = generation("rev")
    stored = narrow_to(log, k, list(KEY)).groupBy(*KEY).agg(
        F.max(g).alias("_g"), F.count(F.lit(1)).alias("_n")
    )
    return k.join(stored, list(KEY), "left").select(
        *KEY,
        F.coalesce("_g", F.lit(0)).cast("bigint").alias("stored_generation"),
        F.coalesce("_n", F.lit(0)).cast("bigint").alias("revisions"),
    )


def gate_stale(winners: DataFrame, log: DataFrame) -> DataFrame:
    """Batch winners with the generation the log holds; a winner below it is not accepted (ties pass)."""
    s = stored_generations(winners, log).select(*KEY, "stored_generation")
    j = winners.join(s, list(KEY))
    return j.select(
        *BATCH, *KEY, "rev", "generation", "stored_generation",
        (F.col("stored_generation") <= F.col("generation")).alias("accepted"),
    )


def stale_push_report(gated: DataFrame) -> DataFrame:
    """Per namespace: winners, stale ones, ties and documents new to the log."""
    def n(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    r = gated.groupBy(*NS).agg(
        F.count(F.lit(1)).alias("winners"),
        n(~F.col("accepted")).alias("stale"),
        n(F.col("accepted") & (F.col("stored_generation") == F.col("generation"))).alias("ties"),
        n(F.col("stored_generation") == 0).alias("new_keys"),
    )
    return r.withColumn("stale_ratio", (F.col("stale") / F.col("winners")).cast("double"))


def split_by_keys(rows: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows of other documents, rows of the documents in ``keys``).

    A key set that passes the size check is broadcast, so ``rows`` is split
    while it is scanned; otherwise both joins shuffle on KEY.
    """
    k = small_distinct(keys, list(KEY))
    if k is None:
        k = keys.select(*KEY).distinct()
    return rows.join(k, list(KEY), "left_anti"), rows.join(k, list(KEY), "left_semi")


def stripped_body(doc="doc") -> F.Column:
    """The pushed body without members whose names start with '_'."""
    return R.to_json_text(R.without_members(R.as_member_map(doc), prefix="_"))


def default_collection(id_col="id") -> F.Column:
    """Collection of a new document: its id before the first '/'."""
    return F.substring_index(F.col(id_col), "/", 1)


def apply_changes(app_rows: DataFrame, writes: DataFrame) -> DataFrame:
    """The application table after the last write of each KEY.

    The last write is the greatest (received_at, session_id, request_no,
    pos). A delete removes the KEY; any other write leaves one row with the
    stripped body, stamped with received_at.
    """
    last = writes.groupBy(*KEY).agg(
        F.max(F.struct("received_at", "session_id", "request_no", "pos", "deleted", "doc")).alias("w")
    ).select(*KEY, "w.received_at", "w.deleted", "w.doc")
    kept, replaced = split_by_keys(app_rows, last.select(*KEY))
    prior = replaced.groupBy(*KEY).agg(
        F.max(F.struct("last_update", "collection")).alias("p")
    ).select(*KEY, F.col("p.collection").alias("_old_collection"))
    upserts = last.where(~F.col("deleted")).join(prior, list(KEY), "left").select(
        *NS,
        F.coalesce("_old_collection", default_collection()).alias("collection"),
        "id",
        F.col("received_at").alias("last_update"),
        stripped_body().alias("doc"),
    )
    return kept.select(*NS, "collection", "id", "last_update", "doc").unionByName(upserts)


def write_route() -> F.Column:
    """What the application is asked to do with a pushed revision."""
    return F.when(F.col("deleted"), "delete").when(F.col("generation") == 1, "create").otherwise("update")


def batch_revisions(writes: DataFrame, some: DataFrame | None = None) -> DataFrame:
    """One row per (batch, KEY, rev) of ``writes``, or of ``some`` of them, with
    the time and the order of its batch. Of several rows the greatest (pos,
    received_at, doc) counts."""
    batches = writes.groupBy(*BATCH).agg(F.max("received_at").alias("batch_ts"))
    # One batch can hold most of the rows, so they should not meet by batch.
    if fits(batches):
        batches = F.broadcast(batches)
    w = (writes if some is None else some).join(batches, BATCH)
    w = w.withColumn("_order", F.struct("batch_ts", "session_id", "request_no"))
    return w.groupBy(*BATCH, "_order", "batch_ts", *KEY, "rev").agg(
        F.max(F.struct("pos", "received_at", "doc", "deleted", "generation")).alias("r")
    ).select(*BATCH, "_order", "batch_ts", *KEY, "rev", "r.pos", "r.deleted", "r.doc", "r.generation")


def reconcile_batches(writes: DataFrame, log: DataFrame, refused: DataFrame | None = None) -> DataFrame:
    """Run every push batch in (batch_ts, session_id, request_no) order, where
    batch_ts is the time the batch's last row was received.

    Each batch sees the log as earlier batches left it. This is computed for
    all batches at once instead of one batch after another:

    * a (KEY, rev) is 'known' when the log holds it or an earlier batch
      pushed it (its first batch logs it);
    * among a batch's other revisions of a KEY the greatest (generation,
      rev), later pos on ties, wins and the rest are 'lost';
    * the generation the log holds before a batch is the greatest of the
      log's and of every revision earlier batches logged, a running maximum
      over the KEY's batches;
    * a winner below that is 'stale', otherwise 'applied'.

    Rows of a batch with equal KEY and rev are one revision, the greatest
    (pos, received_at, doc). The (batch, KEY, rev) in ``refused`` are winners
    that the application doesn't take: they are 'refused' instead of 'applied'
    and leave no trace in the log that later batches see.

    Returns one row per (batch, KEY, rev) with its ``outcome``, ``route``,
    batch order ``_order``, ``batch_ts``, ``pos``, ``deleted`` and ``doc``;
    ``push_outcomes``, ``logged_revisions`` and ``applied_writes`` take it
    apart.
    """
    from revtide.operators.lookup import known_pairs
    from revtide.operators.numbering import prior_max

    per_rev = batch_revisions(writes)
    in_log = known_pairs(per_rev, log).withColumn("_in_log", F.lit(True))
    first = Window.partitionBy(*KEY, "rev")
    if refused is None:
        per_rev = per_rev.withColumn("_logs", F.lit(True))
    else:
        gone = refused.select(*BATCH, *KEY, "rev", F.lit(False).alias("_logs"))
        per_rev = per_rev.join(gone, [*BATCH, *KEY, "rev"], "left").withColumn("_logs", F.coalesce("_logs", F.lit(True)))
    d = per_rev.join(in_log, [*KEY, "rev"], "left").withColumn(
        "_first", F.min(F.when(F.col("_logs"), F.col("_order"))).over(first)
    )
    d = d.withColumn("_known", F.col("_in_log").isNotNull() | F.coalesce(F.col("_order") > F.col("_first"), F.lit(False)))

    fresh = d.where(~F.col("_known"))
    win = fresh.groupBy(*BATCH, *KEY).agg(
        F.max(F.struct("generation", "rev", "pos")).alias("_w"),
        F.max(F.when(F.col("_logs"), F.col("generation"))).alias("_bmax"),
        F.first("_order").alias("_order"),
        F.first("batch_ts").alias("batch_ts"),
    )
    win = prior_max(
        win, list(KEY), ["_order"], "_bmax",
        F.shiftright(F.unix_micros("batch_ts"), 36), name="_earlier",
    )
    stored = stored_generations(win, log).select(*KEY, F.col("stored_generation").alias("_log_gen"))
    win = win.join(stored, list(KEY)).withColumn(
        "_before", F.greatest("_log_gen", F.coalesce("_earlier", F.lit(0)))
    ).select(*BATCH, *KEY, F.col("_w.rev").alias("_win_rev"), "_before")

    o = d.join(win, [*BATCH, *KEY], "left")
    is_win = F.col("rev") == F.col("_win_rev")
    outcome = (
        F.when(F.col("_known"), "known")
        .when(~is_win, "lost")
        .when(F.col("_before") > F.col("generation"), "stale")
        .when(F.col("_logs"), "applied")
        .otherwise("refused")
    )
    o = o.withColumn("outcome", outcome)
    route = F.when(F.col("outcome").isin("applied", "refused"), write_route())
    return o.withColumn("route", route).select(
        *BATCH, *KEY, "rev", "generation", "outcome", "route", "_order", "batch_ts", "pos", "deleted", "doc",
        F.col("_win_rev").alias("winner_rev"), F.col("_before").alias("generation_before"),
    )


def reconcile_answered(writes: DataFrame, log: DataFrame, answers: DataFrame, save) -> DataFrame:
    """Like ``reconcile_batches``, for an application that may refuse writes.

    ``answers`` holds the application's answer to a write: KEY, rev, route and
    ``accepted``; a write without an answer is accepted. A winner that would
    be applied but is refused gets the outcome 'refused'. It is not logged, so
    a later batch judges the same revision afresh.

    ``save(name, df)`` writes a table and reads it back.
    """
    from revtide.operators.refusals import refused_writes

    refused = save("refused", refused_writes(writes, log, answers, save))
    return save("outcomes", reconcile_batches(writes, log, refused))


def acknowledge_outcomes(writes: DataFrame, reconciled: DataFrame) -> DataFrame:
    """One acknowledgement per valid pushed row; only a write that the
    application refused is not ok."""
    event = [*BATCH, *KEY, "rev"]
    refused = reconciled.where(F.col("outcome") == "refused").select(*event, F.lit(False).alias("ok"))
    return writes.join(refused, event, "left").select(
        *NS, *BATCH, "pos", "id", "rev", F.coalesce("ok", F.lit(True)).alias("ok")
    )


def push_outcomes(reconciled: DataFrame) -> DataFrame:
    """One outcome per (batch, KEY, rev) of a reconciliation."""
    return reconciled.select(*BATCH, *KEY, "rev", "generation", "outcome", "route")


def push_conflicts(reconciled: DataFrame) -> DataFrame:
    """Pushed revisions that lost their batch, with the batch winner, or
    were refused as stale, with the generation the log already held."""
    c = reconciled.where(F.col("outcome").isin("lost", "stale"))
    return c.select(
        *BATCH, *KEY, "rev", "generation", "outcome",
        F.when(F.col("outcome") == "lost", F.col("winner_rev")).alias("winner_rev"),
        F.when(F.col("outcome") == "stale", F.col("generation_before")).cast("bigint").alias("stored_generation"),
        "batch_ts",
    )


def logged_revisions(reconciled: DataFrame, max_global_seq: int, bucket: F.Column | None = None) -> DataFrame:
    """Lost, stale and applied revisions as new log rows, numbered after
    ``max_global_seq`` in batch order, then pos.

    ``bucket`` cuts that order into parts that are numbered in parallel; by
    default about a minute of pushes."""
    from revtide.operators.numbering import positions

    logged = reconciled.where(~F.col("outcome").isin("known", "refused"))
    numbered = positions(
        logged, [], ["_order", "pos", "id", "rev"],
        F.shiftright(F.unix_micros("batch_ts"), 26) if bucket is None else bucket, name="_n",
    )
    return numbered.select(
        *KEY, "rev",
        (F.lit(max_global_seq) + F.col("_n")).cast("bigint").alias("global_seq"),
        F.col("batch_ts").alias("last_update"),
    )


def applied_writes(reconciled: DataFrame) -> DataFrame:
    """The applied winners of a reconciliation, with their batch order."""
    return reconciled.where(F.col("outcome") == "applied").select(
        *KEY, "_order", "batch_ts", "deleted", "doc", "rev"
    )


def apply_winners(app_rows: DataFrame, applied: DataFrame) -> DataFrame:
    """The application table after every applied winner, in batch order.

    The last applied write of a KEY decides: a delete leaves no row, any
    other write one row stamped with its batch time. The collection of the
    replaced row is kept; a KEY that was deleted before its last write, or
    that the application never had, takes the id before its first '/'.
    """
    last = applied.groupBy(*KEY).agg(
        F.max(F.struct("_order", "deleted", "doc", "batch_ts")).alias("w"),
        F.max(F.when(F.col("deleted"), F.col("_order"))).alias("_last_delete"),
    )
    kept, replaced = split_by_keys(app_rows, last.select(*KEY))
    prior = replaced.groupBy(*KEY).agg(
        F.max(F.struct("last_update", "collection")).alias("p")
    ).select(*KEY, F.col("p.collection").alias("_old_collection"))
    final = last.where(~F.col("w.deleted")).join(prior, list(KEY), "left")
    collection = F.when(F.col("_last_delete").isNotNull(), default_collection()).otherwise(
        F.coalesce("_old_collection", default_collection())
    )
    upserts = final.select(
        *NS, collection.alias("collection"), "id",
        F.col("w.batch_ts").alias("last_update"),
        stripped_body("w.doc").alias("doc"),
    )
    return kept.select(*NS, "collection", "id", "last_update", "doc").unionByName(upserts)
