"""Capture: from the application's polled records to new revisions.

A poll answer is a JSON record with an ``id`` and a ``last_update``. Valid
records are reduced to one per document (the latest change), compared with
the document's head in the log, and every document whose change time differs
from its head's gets a new revision. Bodies are not compared: the change time
is the application's version stamp.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revtide.functions import records as R
from revtide.functions.revisions import generation, mint_rev
from revtide.operators.numbering import as_of, positions
from revtide.schema import KEY, NS


def parse_updates(updates: DataFrame, formats: tuple[str, ...] = ()) -> DataFrame:
    """Polled rows with their parsed id, change time and validity.

    Adds ``id``, ``kind`` (JSON type of last_update or 'missing'),
    ``last_update``, ``is_object``, ``valid`` and ``reason`` (null when
    valid): 'not_object', 'missing_id', 'id_not_string',
    'missing_last_update' (absent or null) or 'unparseable_last_update'.
    ``formats`` adds datetime patterns accepted for text change times.

    The record is parsed once, and each member is typed once, in separate
    projections, so the generated code stays small.
    """
    cols = updates.columns
    d = R.with_parsed(updates, "record")
    d = d.select(*cols, "_v", R.is_object("record", "_v").alias("is_object"))
    d = R.with_columns_once(
        d,
        _id_v=R.member("_v", "id"),
        _lu_v=R.member("_v", "last_update"),
        _id_t=R.json_type(R.member("_v", "id")),
        _lu_t=R.json_type(R.member("_v", "last_update")),
    )
    kind = F.when(F.col("_lu_t").isNull(), "missing").when(F.col("_lu_t") == "string", "text").otherwise(F.col("_lu_t"))
    d = d.select(
        *cols, "is_object", "_id_t",
        F.when(F.col("_id_t") == "string", F.variant_get("_id_v", "$", "string")).alias("id"),
        F.when(F.col("is_object"), kind).alias("kind"),
        F.when(F.col("is_object") & (F.col("_lu_t") == "number"), R.epoch_to_timestamp("_lu_v"))
        .when(F.col("is_object") & (F.col("_lu_t") == "string"), R.text_to_timestamp(F.variant_get("_lu_v", "$", "string"), formats))
        .alias("last_update"),
    )
    reason = (
        F.when(~F.col("is_object"), "not_object")
        .when(F.col("_id_t").isNull(), "missing_id")
        .when(F.col("_id_t") != "string", "id_not_string")
        .when(F.col("kind").isin("missing", "null"), "missing_last_update")
        .when(F.col("last_update").isNull(), "unparseable_last_update")
    )
    return d.select(
        *cols, "is_object", "id", "kind", "last_update",
        reason.alias("reason"), reason.isNull().alias("valid"),
    )


def valid_updates(updates: DataFrame) -> DataFrame:
    """Polled rows with a valid record."""
    return parse_updates(updates).where("valid")


def normalize_timestamps(updates: DataFrame, formats: tuple[str, ...] = ()) -> DataFrame:
    """The kind and parsed value of last_update for every polled JSON object."""
    p = parse_updates(updates, formats).where("is_object")
    return p.select(
        *NS, "polled_at", "record", "kind", "last_update",
        F.col("last_update").isNotNull().alias("ok"),
    )


def dedupe_source(valid: DataFrame) -> DataFrame:
    """One record per KEY: the latest last_update, then the latest poll.

    Remaining ties are broken by a 64-bit hash of the record text, so the
    choice is stable without shuffling whole records.
    """
    best = F.max(F.struct("last_update", "polled_at", F.xxhash64("record").alias("h")))
    return valid.groupBy(*KEY).agg(best.alias("b"), F.count(F.lit(1)).alias("polls")).select(
        *KEY, "b.last_update", "b.polled_at", "polls"
    )


def classify(latest: DataFrame, heads: DataFrame) -> DataFrame:
    """Compare each document's latest change with its head.

    ``change`` is 'new' without a head, 'unchanged' when the change times are
    equal and 'changed' otherwise (also when the source is older).
    ``generation`` is the next generation: 1 without a head, else the
    head's generation plus one (a malformed head counts as 0). It is null when
    the head has the greatest generation that a revision can have.
    """
    h = heads.select(
        *KEY,
        F.col("rev").alias("head_rev"),
        F.col("last_update").alias("head_last_update"),
    )
    j = latest.join(h, list(KEY), "left")
    change = (
        F.when(F.col("head_rev").isNull(), "new")
        .when(F.col("last_update").eqNullSafe(F.col("head_last_update")), "unchanged")
        .otherwise("changed")
    )
    nxt = F.try_add(F.coalesce(generation("head_rev"), F.lit(0)), F.lit(1))
    return j.withColumn("change", change).withColumn(
        "generation", F.when(F.col("head_rev").isNull(), F.lit(1)).otherwise(nxt).cast("bigint")
    )


def detect_changes(app_rows: DataFrame, heads: DataFrame) -> DataFrame:
    """Every application row (repeats kept) labelled new, changed or unchanged."""
    c = classify(app_rows.select(*KEY, "last_update"), heads)
    status = F.when(F.col("change") == "new", "new").when(
        F.col("change") == "unchanged", "unchanged"
    ).otherwise("changed")
    return c.select(*KEY, "last_update", "head_rev", "head_last_update", status.alias("status"))


def mint_revisions(app_rows: DataFrame, heads: DataFrame) -> DataFrame:
    """Next revision of every KEY with a new or changed application row; none
    where no further generation exists."""
    c = classify(app_rows.select(*KEY, "last_update"), heads).where("change != 'unchanged' and generation is not null")
    per_key = c.groupBy(*KEY).agg(
        F.first("head_rev").alias("parent_rev"),
        F.first("generation").alias("generation"),
        F.max(F.unix_micros("last_update")).alias("_t"),
    )
    return per_key.select(
        *KEY, "parent_rev", "generation",
        mint_rev("generation", "appid", "dbname", "id", "parent_rev", "_t").alias("rev"),
    )


def namespace_cursors(checkpoints: DataFrame) -> DataFrame:
    """Cursor of each namespace: the time of its checkpoint with the greatest seq."""
    return checkpoints.groupBy(*NS).agg(
        F.max(F.struct("seq", "checkpoint_ts")).alias("c")
    ).select(*NS, F.col("c.checkpoint_ts").alias("cursor"))


def updated_since(rows: DataFrame, checkpoints: DataFrame, time_col: str = "last_update", lookback_seconds: int = 0) -> DataFrame:
    """Rows changed strictly after their namespace's cursor (less a lookback).

    A namespace without a checkpoint has no cursor and all its rows qualify,
    null times included. The cursor table has one row per namespace; the
    adaptive planner broadcasts it once its size is known.
    """
    cur = namespace_cursors(checkpoints)
    if lookback_seconds:
        cur = cur.withColumn("cursor", F.col("cursor") - F.make_dt_interval(secs=F.lit(lookback_seconds)))
    j = rows.join(cur, list(NS), "left")
    return j.where(F.col("cursor").isNull() | (F.col(time_col) > F.col("cursor")))


def checkpoint_as_of(requests: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Nearest checkpoint at or before each request's ``since`` (null counts as 0)."""
    req = requests.withColumn("since", F.coalesce("since", F.lit(0)).cast("bigint"))
    hit = as_of(req, checkpoints, list(NS), "since", "seq", "checkpoint_ts", "_hit", bits=16)
    return hit.select(
        "session_id", "requested_at", *NS, "since",
        F.col("_hit.pos").alias("checkpoint_seq"),
        F.col("_hit.value").alias("checkpoint_ts"),
    )


def late_updates(valid: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Valid polled rows at or before the checkpoint time in force when polled."""
    v = valid.select(*KEY, "polled_at", "last_update").withColumn("_t", F.unix_micros("polled_at"))
    ck = checkpoints.select(*NS, "checkpoint_ts").withColumn("_t", F.unix_micros("checkpoint_ts"))
    hit = as_of(v, ck, list(NS), "_t", "_t", "checkpoint_ts", "_hit", bits=32)
    out = hit.withColumn("cursor", F.col("_hit.value")).where(
        F.col("cursor").isNotNull() & (F.col("last_update") <= F.col("cursor"))
    )
    return out.select(
        *KEY, "polled_at", "last_update", "cursor",
        ((F.unix_micros("cursor") - F.unix_micros("last_update")) / F.lit(1e6)).alias("lateness_seconds"),
    )


def capture_candidates(valid: DataFrame, heads: DataFrame) -> DataFrame:
    """The per-KEY latest records classified against the heads; unchanged
    documents are kept with change 'unchanged'."""
    return classify(dedupe_source(valid), heads)


def number_new_revisions(new: DataFrame, lengths: DataFrame, max_global_seq: int, round_col: str | None = None) -> DataFrame:
    """Feed positions and global_seq values for new revisions.

    Within a namespace new rows follow (round, last_update, id) and continue
    after its last_seq. Each (round, namespace) block of new rows takes the
    next range of global_seq values above ``max_global_seq``, blocks in
    (round, appid, dbname) order, so ordering a namespace by global_seq gives
    the same order as its feed positions. Only the small table of block
    sizes is scanned in order as a whole.
    """
    from pyspark.sql import Window

    pre = [round_col] if round_col else []
    time_bucket = F.shiftright(F.unix_micros("last_update"), 32)
    ranked = positions(
        new, list(NS), [*pre, "last_update", "id"],
        F.struct(*[F.col(c) for c in pre], time_bucket), name="_rank",
    )
    blocks = new.groupBy(*pre, *NS).agg(F.count(F.lit(1)).alias("_n"))
    blocks = blocks.select(
        *pre, *NS,
        F.coalesce(F.sum("_n").over(Window.orderBy(*pre, *NS).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_block"),
        F.coalesce(F.sum("_n").over(Window.partitionBy(*NS).orderBy(*pre).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_ns_before")
        if pre else F.lit(0).cast("bigint").alias("_ns_before"),
    )
    j = ranked.join(blocks, [*pre, *NS]).join(lengths, list(NS), "left")
    in_block = F.col("_rank") - F.col("_ns_before")
    return j.withColumn("seq", (F.coalesce("last_seq", F.lit(0)) + F.col("_rank")).cast("bigint")).withColumn(
        "global_seq", (F.lit(max_global_seq) + F.col("_block") + in_block).cast("bigint")
    ).drop("_rank", "_block", "_ns_before", "last_seq")


def numberable(minted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(documents with a next revision, documents whose last revision has the
    greatest generation there is): the latter can't be captured until someone
    repairs them, and must not stop the others."""
    return minted.where("rev is not null"), minted.where("rev is null").select(
        *KEY, "last_update", F.lit("no_next_generation").alias("reason")
    )


def capture_minted(valid: DataFrame, log: DataFrame, by: str = "arrival") -> DataFrame:
    """Documents whose latest valid record differs from their head, with
    change, next generation and minted revision (not yet numbered). Both are
    null for a document without a further generation (see ``numberable``).

    When the round's documents are few, as in an incremental round, only
    their log rows are aggregated. ``valid`` should be materialized, since
    the size check reads it. ``by`` chooses the revision that new ones build
    on: with ``'winner'`` a new revision exceeds all logged ones, so replicas
    accept it even where the log has conflicts.
    """
    from revtide.operators.joins import narrow_to
    from revtide.operators.log import heads

    h = heads(narrow_to(log, valid, list(KEY)), by)
    cand = capture_candidates(valid, h).where(F.col("change") != "unchanged")
    return cand.withColumn(
        "rev",
        mint_rev("generation", "appid", "dbname", "id", "head_rev", F.unix_micros("last_update")),
    ).select(*KEY, "change", "generation", "rev", "last_update")


def capture_round(valid: DataFrame, log: DataFrame, max_global_seq: int, by: str = "arrival") -> DataFrame:
    """New revisions of one capture round over already-valid, registered records.

    Returns appid, dbname, id, change, generation, rev, last_update, seq and
    global_seq for every document whose latest change differs from its head.
    """
    from revtide.operators.log import feed_lengths

    minted, _ = numberable(capture_minted(valid, log, by))
    numbered = number_new_revisions(minted, feed_lengths(log), max_global_seq)
    return numbered.select(*KEY, "change", "generation", "rev", "last_update", "seq", "global_seq")


def capture_rounds(valid: DataFrame, heads_now: DataFrame, round_col: str = "round") -> DataFrame:
    """Several capture rounds at once, one per value of ``round_col``, in
    ascending order, each against the log as the earlier rounds left it.

    After a round in which a document had records, its head's change time is
    that round's latest change time (a new revision was minted if it
    differed, and it was equal otherwise). So each round only compares with
    the previous round that had records for the document, or with the head
    before the first round, and the generation grows by one per change.
    ``heads_now`` holds the head (rev, last_update) of each KEY before the
    first round, as ``revtide.operators.log.heads`` returns it. Returns KEY,
    round, change, generation, rev (not yet numbered) and last_update.
    """
    from pyspark.sql import Window

    best = valid.groupBy(*KEY, round_col).agg(
        F.max(F.struct("last_update", "polled_at")).alias("b")
    ).select(*KEY, round_col, F.col("b.last_update").alias("last_update"))
    h = heads_now.select(
        *KEY, F.col("rev").alias("head_rev"), F.col("last_update").alias("head_last_update")
    )
    j = best.join(h, list(KEY), "left")
    w = Window.partitionBy(*KEY).orderBy(round_col)
    prev = F.lag("last_update").over(w)
    first = F.row_number().over(w) == 1
    j = j.withColumn("_prev", F.when(first, F.col("head_last_update")).otherwise(prev)).withColumn(
        "_first", first
    )
    changed = F.when(F.col("_first") & F.col("head_rev").isNull(), True).otherwise(
        ~F.col("last_update").eqNullSafe(F.col("_prev"))
    )
    j = j.withColumn("_changed", changed)
    base = F.when(F.col("head_rev").isNull(), F.lit(0)).otherwise(F.coalesce(generation("head_rev"), F.lit(0)))
    upto = F.sum(F.when(F.col("_changed"), 1).otherwise(0)).over(
        w.rowsBetween(Window.unboundedPreceding, 0)
    )
    j = j.withColumn("generation", F.try_add(base, upto).cast("bigint"))
    out = j.where("_changed").withColumn(
        "change",
        F.when(F.col("head_rev").isNull() & (F.col("generation") == 1), "new").otherwise("changed"),
    )
    return out.select(
        *KEY, round_col, "change", "generation",
        mint_rev("generation", "appid", "dbname", "id", "head_rev", F.unix_micros("last_update")).alias("rev"),
        "last_update",
    )



def iso_utc(col) -> F.Column:
    """ISO-8601 text of a UTC instant, with microseconds and 'Z'."""
    return F.date_format(F.col(col), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")


def union_collections(app_rows: DataFrame, since) -> DataFrame:
    """One change set over all collections: rows changed strictly after
    ``since`` as JSON records tagged with their collection."""
    rows = app_rows.where(F.col("last_update") > since)
    record = R.to_json_text(
        R.with_members(R.as_member_map("doc"), id=F.col("id"), last_update=iso_utc("last_update"))
    )
    return rows.select(
        *NS, F.col("collection").alias("table_name"), "id", "last_update", record.alias("record")
    )


def union_tables(tables: dict[str, tuple[DataFrame, str]], since) -> DataFrame:
    """One change set from differently shaped tables.

    ``tables`` maps a table name to (rows, name of its change-time column).
    Rows changed strictly after ``since`` become (table_name, last_update,
    record) with the whole row as a JSON object, null members kept, so an
    application with typed tables per collection can feed a capture round.
    """
    parts = []
    for name, (rows, time_col) in tables.items():
        changed = rows.where(F.col(time_col) > since)
        parts.append(changed.select(
            F.lit(name).alias("table_name"),
            F.col(time_col).cast("timestamp").alias("last_update"),
            F.to_json(F.struct(*[F.col(c) for c in rows.columns]), {"ignoreNullFields": "false"}).alias("record"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
