"""One-way replication between two (log, table) pairs.

A replica keeps its position in the source's feed as a local document. A
round reads the source feed after that position, asks which revisions the
replica's log lacks, fetches those that are still the source's heads with a
body, pushes them into the replica as one batch and saves the new position.
A second round with nothing new in the source changes nothing. Old
revisions have no body and stay unserved; the log has no tombstones, so a
document the source dropped is not deleted in the replica.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revtide.functions import records as R
from revtide.functions.revisions import generation, mint_rev
from revtide.operators.joins import only_registered
from revtide.operators.local import current_local_docs
from revtide.operators.log import heads, sequence_log
from revtide.operators.lookup import known_pairs, latest_rows
from revtide.schema import KEY, NS


def saved_positions(localdocs: DataFrame, replica_id: str) -> DataFrame:
    """Feed position saved by the replica in each namespace (from last_seq)."""
    cur = current_local_docs(localdocs.where(F.col("id") == replica_id))
    v = R.member(R.parse("doc"), "last_seq")
    t = F.schema_of_variant(v)
    saved = F.when(t.isin("TINYINT", "SMALLINT", "INT", "BIGINT"), F.variant_get(v, "$", "bigint"))
    return cur.select(*NS, saved.alias("since"), F.col("rev").alias("position_rev"), F.col("generation").alias("position_generation"))


def replication_round(src_log: DataFrame, src_rows: DataFrame, dst_log: DataFrame, dst_local: DataFrame,
                      app_dbs: DataFrame, replica_id: str, batch_ts) -> tuple[DataFrame, DataFrame]:
    """Entries to replicate and the pushes for the replica.

    Returns (entries, writes): every source feed entry after the saved
    position with ``status`` 'present' (the replica's log has it), 'fetch'
    (the document's greatest revision) or 'unserved' (a lesser one, or no body),
    and the fetched documents as one push batch in the shape of
    ``replicated_writes``.
    """
    pos = saved_positions(dst_local, replica_id)
    numbered = sequence_log(only_registered(src_log, app_dbs))
    entries = numbered.join(pos, list(NS), "left").withColumn("since", F.coalesce("since", F.lit(0)))
    entries = entries.where(F.col("seq") > F.col("since"))
    present = known_pairs(entries, dst_log).withColumn("_present", F.lit(True))
    h = heads(src_log, "winner").select(*KEY, F.col("rev").alias("_head_rev"))
    rows = latest_rows(src_rows).select(*KEY, "doc", F.lit(True).alias("_has_row"))
    e = entries.join(present, [*KEY, "rev"], "left").join(h, list(KEY), "left").join(rows, list(KEY), "left")
    status = (
        F.when(F.col("_present").isNotNull(), "present")
        .when((F.col("rev") == F.col("_head_rev")) & F.col("_has_row").isNotNull(), "fetch")
        .otherwise("unserved")
    )
    e = e.withColumn("status", status)
    writes = e.where(F.col("status") == "fetch").select(
        *NS,
        F.lit(0).cast("bigint").alias("session_id"),
        F.lit(1).alias("request_no"),
        F.col("seq").alias("pos"),
        F.lit(False).alias("new_edits"),
        batch_ts.alias("received_at"),
        F.coalesce("doc", F.lit("{}")).alias("doc"),
        "id", "rev",
        generation("rev").alias("generation"),
        F.lit(False).alias("deleted"),
    )
    return e.select(*NS, "id", "rev", "seq", "since", "status", "position_rev", "position_generation"), writes


def new_positions(entries: DataFrame, replica_id: str) -> DataFrame:
    """The replica's new local position document per namespace with entries.
    A position that can't be saved, for lack of a next generation, only makes
    the next round read more."""
    per_ns = entries.groupBy(*NS).agg(
        F.max("seq").alias("last_seq"),
        F.first("position_rev").alias("parent"),
        F.first("position_generation").alias("_g"),
    )
    gen = F.try_add(F.coalesce("_g", F.lit(0)), F.lit(1)).cast("bigint")
    doc = F.to_json(F.struct(F.col("last_seq").alias("last_seq")))
    return per_ns.where(gen.isNotNull()).select(
        *NS, F.lit(replica_id).alias("id"),
        mint_rev(gen, "appid", "dbname", F.lit(replica_id), "parent", "last_seq").alias("rev"),
        doc.alias("doc"),
    )


def replication_report(entries: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per namespace: the position before and after, and what happened."""

    def n(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    e = entries.groupBy(*NS).agg(
        F.first("since").cast("bigint").alias("since"),
        F.max("seq").alias("end_seq"),
        F.count(F.lit(1)).alias("entries"),
        n(F.col("status") == "present").alias("present"),
        n(F.col("status") == "fetch").alias("fetched"),
        n(F.col("status") == "unserved").alias("unserved"),
    )
    o = outcomes.groupBy(*NS).agg(
        n(F.col("outcome") == "applied").alias("applied"),
        n(F.col("outcome") == "stale").alias("stale"),
    )
    return e.join(o, list(NS), "left").select(
        *NS, "since", "end_seq", "entries", "present", "fetched", "unserved",
        F.coalesce("applied", F.lit(0)).cast("bigint").alias("applied"),
        F.coalesce("stale", F.lit(0)).cast("bigint").alias("stale"),
    )
