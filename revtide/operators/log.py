"""The revision log: heads, winners, feed positions and summaries.

The log has one row per (KEY, rev) with ``global_seq`` giving arrival order.
The head of a document is its most recently logged row; its winner is its
greatest well-formed revision in revision order. Both come from one grouped
aggregation per KEY, which is combined map-side so that a document with a
very long history does not land in one task whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revtide.functions.revisions import generation, rev_prefix
from revtide.operators.joins import registered, registry
from revtide.operators.numbering import positions, seq_bucket
from revtide.schema import KEY, NS


def parse_revisions(log: DataFrame) -> DataFrame:
    """Each logged revision with its prefix, generation and malformed flag."""
    g = generation("rev")
    return log.select(
        "global_seq", *NS, "id", "rev",
        rev_prefix("rev").alias("prefix"),
        g.alias("generation"),
        g.isNull().alias("malformed"),
    )


def document_summary(log: DataFrame) -> DataFrame:
    """Per KEY: head row, winner row, greatest generation and row count.

    ``head`` and ``winner`` are structs (global_seq, rev, last_update) and
    (generation, rev, global_seq, last_update); ``winner`` is null when the
    KEY has no well-formed revision.
    """
    g = generation("rev")
    return log.groupBy(*KEY).agg(
        F.max(F.struct("global_seq", "rev", "last_update")).alias("head"),
        F.max(F.when(g.isNotNull(), F.struct(g.alias("generation"), "rev", "global_seq", "last_update"))).alias("winner"),
        F.max(g).alias("max_generation"),
        F.count(F.lit(1)).alias("revisions"),
    )


def heads(log: DataFrame, by: str = "arrival") -> DataFrame:
    """Head of every KEY: rev, global_seq and last_update of one row.

    ``by='arrival'`` takes the most recently logged row (greatest
    global_seq); ``by='winner'`` takes the greatest well-formed revision in
    revision order, the choice on which replicas converge.
    """
    if by == "arrival":
        h = log.groupBy(*KEY).agg(F.max(F.struct("global_seq", "rev", "last_update")).alias("h"))
    elif by == "winner":
        g = generation("rev")
        best = F.max(F.when(g.isNotNull(), F.struct(g.alias("g"), "rev", "global_seq", "last_update")))
        h = log.groupBy(*KEY).agg(best.alias("h")).where(F.col("h").isNotNull())
    else:
        raise ValueError(f"by must be 'arrival' or 'winner', not {by!r}")
    return h.select(*KEY, "h.rev", "h.global_seq", "h.last_update")


def head_revisions(log: DataFrame) -> DataFrame:
    """Head of every KEY with its generation and whether it is below the KEY's highest one."""
    s = document_summary(log)
    hg = generation(F.col("head.rev"))
    return s.select(
        *KEY,
        F.col("head.rev").alias("rev"),
        hg.alias("generation"),
        F.col("head.global_seq").alias("global_seq"),
        F.col("head.last_update").alias("last_update"),
        "max_generation",
        (hg.isNull() | (hg < F.col("max_generation"))).alias("below_max"),
    )


def winning_revisions(log: DataFrame) -> DataFrame:
    """Winner of every KEY with a well-formed revision, and whether it is the head."""
    s = document_summary(log).where(F.col("winner").isNotNull())
    return s.select(
        *KEY,
        F.col("winner.rev").alias("rev"),
        F.col("winner.generation").alias("generation"),
        F.col("winner.global_seq").alias("global_seq"),
        F.col("winner.last_update").alias("last_update"),
        ((F.col("winner.global_seq") == F.col("head.global_seq")) & (F.col("winner.rev") == F.col("head.rev"))).alias("is_head"),
    )


def conflicted_documents(log: DataFrame) -> DataFrame:
    """Documents whose head is not their winner."""
    s = document_summary(log).where(F.col("winner").isNotNull())
    same = (F.col("winner.global_seq") == F.col("head.global_seq")) & (F.col("winner.rev") == F.col("head.rev"))
    return s.where(~same).select(
        *KEY,
        F.col("head.rev").alias("head_rev"),
        generation(F.col("head.rev")).alias("head_generation"),
        F.col("winner.rev").alias("winner_rev"),
        F.col("winner.generation").alias("winner_generation"),
        "revisions",
    )


def sequence_log(log: DataFrame) -> DataFrame:
    """Every log row with ``seq``: its dense 1-based rank by global_seq within
    its namespace. Ties on global_seq are broken by id and rev."""
    out = positions(log, list(NS), ["global_seq", "id", "rev"], seq_bucket("global_seq"), name="seq")
    return out.select(*NS, "id", "rev", "global_seq", "last_update", "seq")


def continue_feed(numbered: DataFrame, new: DataFrame) -> DataFrame:
    """``numbered`` (log rows with ``seq``) followed by the later log rows
    ``new``, whose positions go on after the greatest of their namespace."""
    ends = numbered.groupBy(*NS).agg(F.max("seq").alias("_end"))
    later = sequence_log(new).join(ends, list(NS), "left")
    later = later.withColumn("seq", F.coalesce("_end", F.lit(0)) + F.col("seq")).drop("_end")
    return numbered.unionByName(later)


def mark_superseded(numbered: DataFrame) -> DataFrame:
    """Add ``superseded``: false for the head and the winner of each KEY.

    Without superseded rows every KEY still has its head, winner and greatest
    generation, and the entries after any position name the same documents.
    """
    s = document_summary(numbered)
    stays = s.select(*KEY, F.explode(F.array_distinct(F.array("head.rev", "winner.rev"))).alias("rev"), F.lit(False).alias("_out"))
    # Joined on rev too, so a document with many revisions is spread.
    j = numbered.join(stays, [*KEY, "rev"], "left")
    return j.withColumn("superseded", F.coalesce("_out", F.lit(True))).drop("_out")


def feed_range(log: DataFrame, lo: int, hi: int) -> DataFrame:
    """Log rows at feed positions lo..hi of their namespace, with ``seq``;
    only the position buckets that meet the range are numbered."""
    from revtide.operators.numbering import positions_between

    out = positions_between(log, list(NS), ["global_seq", "id", "rev"], seq_bucket("global_seq"), lo, hi, name="seq")
    return out.select(*NS, "id", "rev", "global_seq", "last_update", "seq")


def feed_ranges(log: DataFrame, bounds: DataFrame) -> DataFrame:
    """Log rows with ``seq`` for every namespace position range in
    ``bounds`` (appid, dbname, lo, hi), numbering only the position buckets
    those ranges meet. Rows just outside the ranges may be included."""
    from revtide.operators.numbering import positions_within

    out = positions_within(log, list(NS), ["global_seq", "id", "rev"], seq_bucket("global_seq"), bounds, name="seq")
    return out.select(*NS, "id", "rev", "global_seq", "last_update", "seq")


def feed_lengths(log: DataFrame) -> DataFrame:
    """last_seq of every namespace that has revisions."""
    return log.groupBy(*NS).agg(F.count(F.lit(1)).alias("last_seq"))


def last_seq(app_dbs: DataFrame, log: DataFrame) -> DataFrame:
    """End of the feed of every registered namespace (0 when empty)."""
    reg = app_dbs.select(*NS).distinct()
    return reg.join(feed_lengths(log), list(NS), "left").select(
        *NS, F.coalesce("last_seq", F.lit(0)).cast("bigint").alias("last_seq")
    )


def db_info(app_dbs: DataFrame, log: DataFrame) -> DataFrame:
    """Feed length and number of logged documents of every registered namespace."""
    stats = log.groupBy(*NS).agg(
        F.count(F.lit(1)).alias("update_seq"), F.count_distinct("id").alias("doc_count")
    )
    return app_dbs.select(*NS, "endpoint").join(stats, list(NS), "left").select(
        *NS,
        "endpoint",
        F.coalesce("update_seq", F.lit(0)).cast("bigint").alias("update_seq"),
        F.coalesce("doc_count", F.lit(0)).cast("bigint").alias("doc_count"),
    )


def busiest_namespace(log: DataFrame):
    """(appid, dbname) with the most rows; ties go to the smallest names."""
    top = (
        feed_lengths(log)
        .orderBy(F.desc("last_seq"), F.asc("appid"), F.asc("dbname"))
        .limit(1)
        .collect()
    )
    return (top[0]["appid"], top[0]["dbname"]) if top else None


def scan_namespace(log: DataFrame, appid: str, dbname: str) -> DataFrame:
    """All log rows of one namespace; the literal filter reaches the scan."""
    return log.where((F.col("appid") == appid) & (F.col("dbname") == dbname))


def revision_history(log: DataFrame) -> DataFrame:
    """Every revision with its feed position, its number within the document
    and the revision logged just before it."""
    numbered = positions(log, list(NS), ["global_seq", "id", "rev"], seq_bucket("global_seq"), name="seq")
    per_doc = positions(
        numbered, list(KEY), ["global_seq", "rev"], seq_bucket("global_seq", 24),
        name="revision_number", carry=("rev",),
    )
    # Joined on global_seq too, so a document with many revisions is spread.
    last = [*KEY, "global_seq", "rev"]
    j = per_doc.join(heads(log).select(*last, F.lit(True).alias("_last")), last, "left")
    return j.select(
        *KEY, "rev", "global_seq", "seq", "revision_number",
        F.col("prev_rev"),
        generation("rev").alias("generation"),
        F.coalesce("_last", F.lit(False)).alias("is_head"),
    )


def heads_as_of(log: DataFrame, as_of) -> DataFrame:
    """Head of each KEY among rows with last_update at or before ``as_of``."""
    past = log.where(F.col("last_update") <= as_of)
    return past.groupBy(*KEY).agg(
        F.max(F.struct("global_seq", "rev", "last_update")).alias("h"),
        F.count(F.lit(1)).alias("revisions"),
    ).select(*KEY, "h.rev", "h.global_seq", "h.last_update", "revisions")


def namespace_daily_activity(log: DataFrame) -> DataFrame:
    """Per namespace and UTC day: revisions, documents and documents first seen."""
    day = F.to_date("last_update").alias("day")
    daily = log.groupBy(*NS, day).agg(
        F.count(F.lit(1)).alias("revisions"), F.count_distinct("id").alias("documents")
    )
    first = (
        log.groupBy(*KEY)
        .agg(F.min(F.struct("global_seq", "last_update")).alias("f"))
        .groupBy(*NS, F.to_date("f.last_update").alias("day"))
        .agg(F.count(F.lit(1)).alias("first_seen"))
    )
    return daily.join(first, [*NS, "day"], "left").select(
        *NS, "day", "revisions", "documents",
        F.coalesce("first_seen", F.lit(0)).cast("bigint").alias("first_seen"),
    )


def hot_documents(log: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most revised documents per namespace (ties by id)."""
    counts = log.groupBy(*KEY).agg(F.count(F.lit(1)).alias("revisions"))
    w = Window.partitionBy(*NS).orderBy(F.desc("revisions"), F.asc("id"))
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        *NS, "rank", "id", "revisions"
    )


def shared_ids(log: DataFrame) -> DataFrame:
    """Ids logged under more than one namespace."""
    per_ns = log.groupBy("id", *NS).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_ns.groupBy("id")
        .agg(F.count(F.lit(1)).alias("namespaces"), F.sum("n").alias("revisions"))
        .where(F.col("namespaces") >= 2)
        .select("id", "namespaces", F.col("revisions").cast("bigint").alias("revisions"))
    )


def generation_gaps(log: DataFrame) -> DataFrame:
    """Documents whose well-formed generations (>= 1) are not exactly 1..max."""
    g = generation("rev")
    per_key = log.where(g >= 1).groupBy(*KEY).agg(
        F.max(g).alias("max_generation"), F.count_distinct(g).alias("distinct_generations")
    )
    return per_key.where(F.col("distinct_generations") != F.col("max_generation")).select(
        *KEY, "max_generation", "distinct_generations",
        (F.col("max_generation") - F.col("distinct_generations")).alias("missing"),
    )


def approx_distinct_docs(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct ids per namespace, with the exact row count."""
    return log.groupBy(*NS).agg(
        F.approx_count_distinct("id", rsd).cast("bigint").alias("docs_estimate"),
        F.count(F.lit(1)).alias("revisions"),
    )


# Rows of the log stamped after this instant are reported as 'future_time'.
AUDIT_HORIZON = "2025-04-01T00:00:00Z"


def validate_revstore(log: DataFrame, app_dbs: DataFrame, horizon=AUDIT_HORIZON) -> DataFrame:
    """One row per (log row, broken rule)."""
    reg = registered(app_dbs).withColumn("_reg", F.lit(True))
    dup = log.groupBy("global_seq").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    j = log.join(reg, list(NS), "left").join(dup, ["global_seq"], "left")
    g = generation("rev")
    rules = F.array(
        F.when(g.isNull(), F.lit("malformed_rev")),
        F.when(g == 0, F.lit("generation_zero")),
        F.when(F.col("_reg").isNull(), F.lit("unregistered")),
        F.when(F.col("last_update") > F.lit(horizon).cast("timestamp"), F.lit("future_time")),
        F.when(F.col("_n").isNotNull(), F.lit("repeated_seq")),
    )
    return j.select(
        *KEY, "rev", "global_seq", F.explode(F.filter(rules, lambda r: r.isNotNull())).alias("rule")
    )


def checkpoint_audit(checkpoints: DataFrame, log: DataFrame, app_dbs: DataFrame) -> DataFrame:
    """Per namespace in the checkpoints or the registry: checkpoints past the feed end and running backwards."""
    from revtide.operators.numbering import prior_max

    ck = prior_max(
        checkpoints, list(NS), ["seq"], "checkpoint_ts",
        F.shiftright(F.col("seq"), 16), name="_earlier_max",
    )
    lengths = feed_lengths(log)
    ck = ck.join(lengths, list(NS), "left").withColumn("last_seq", F.coalesce("last_seq", F.lit(0)))
    per_ns = ck.groupBy(*NS).agg(
        F.count(F.lit(1)).alias("checkpoints"),
        F.max("seq").alias("max_seq"),
        F.sum(F.when(F.col("seq") > F.col("last_seq"), 1).otherwise(0)).alias("beyond_end"),
        F.sum(F.when(F.col("checkpoint_ts") < F.col("_earlier_max"), 1).otherwise(0)).alias("backwards"),
    )
    reg = registry(app_dbs).select(*NS).withColumn("registered", F.lit(True))
    names = per_ns.select(*NS).unionByName(reg.select(*NS)).distinct()
    return (
        names.join(per_ns, list(NS), "left")
        .join(lengths, list(NS), "left")
        .join(reg, list(NS), "left")
        .select(
            *NS,
            F.coalesce("checkpoints", F.lit(0)).cast("bigint").alias("checkpoints"),
            "max_seq",
            F.coalesce("last_seq", F.lit(0)).cast("bigint").alias("last_seq"),
            F.coalesce("beyond_end", F.lit(0)).cast("bigint").alias("beyond_end"),
            F.coalesce("backwards", F.lit(0)).cast("bigint").alias("backwards"),
            F.coalesce("registered", F.lit(False)).alias("registered"),
        )
    )
