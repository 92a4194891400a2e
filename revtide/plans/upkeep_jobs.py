"""Jobs that keep the revision log short and true to the application."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revtide.operators import archive as AR
from revtide.operators import log as L
from revtide.operators.apply import replicated_writes
from revtide.plans.archive_jobs import append_to_log
from revtide.plans.common import BATCH_TS, Tables, max_global_seq, store, ts
from revtide.schema import KEY, NS, REVSTORE_COLUMNS
from revtide.sources.store import TableStore


def known_revisions(st: TableStore) -> DataFrame:
    """Every (KEY, rev) of a compacted log, superseded ones included: what
    ``revs_diff`` compares with, so that replicas don't send them again."""
    on = [*KEY, "rev"]
    return st.read("compacted_log").select(*on).unionByName(st.read_segments("superseded_revisions").select(*on))


def compact_log(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The log without superseded revisions; those left keep their feed positions.

    Each document keeps its latest and its winning revision. The others
    go to ``superseded_revisions`` under ``out`` before the new log
    takes effect, so an interrupted run loses none. A later run takes up only
    the revisions logged since, numbered after the greatest position.
    """
    st = store(spark, folder, "compact_log", out)
    log = st.read("revstore")
    label = f"upto-{max_global_seq(log)}"
    before = st.snapshots("compacted_log")
    if not before or not before[-1].endswith(f"-{label}"):
        if before:
            old = spark.read.parquet(before[-1])
            numbered = L.continue_feed(old, log.where(F.col("global_seq") > max_global_seq(old)))
        else:
            numbered = L.sequence_log(log)
        marked = st.write(f"numbered_log/{label}", L.mark_superseded(numbered), ("superseded",))
        columns = [*REVSTORE_COLUMNS, "seq"]
        st.append("superseded_revisions", marked.where("superseded").select(*columns), label)
        st.replace("compacted_log", marked.where("not superseded").select(*columns), label)
    return st.read("compacted_log")


def capture_deletions(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """A deletion in the feed for every logged document that the application no longer has.

    The new revisions are logged under ``out`` and listed in ``deletions`` there.
    Documents that can't get a next generation go to ``documents_rejects``. A
    rerun finds nothing more to delete; an interrupted run is done again
    with the same revisions. Any later poll of a document captures it again, so
    polls from before the deletion should have been captured first.
    """
    t = Tables(spark, folder)
    st = store(spark, folder, "capture_deletions", out)
    log = st.read("revstore")
    label = f"after-{max_global_seq(log)}"
    deletions = AR.pushed_bodies(replicated_writes(t.bulk_docs)).where("deleted").select(*KEY, "rev")
    captured = st.read_segments("deletions", exclude=(label,))
    if captured is not None:
        deletions = deletions.unionByName(captured.select(*KEY, "rev"))
    gone = st.write(f"vanished/{label}", AR.vanished_documents(log, t.app_rows, t.app_dbs, deletions))
    st.append("documents_rejects", gone.where("generation is null").select(*KEY, "parent_rev"), label)
    new = st.append("deletions", gone.where("generation is not null"), label)
    logged = append_to_log(st, log, new.withColumn("last_update", ts(BATCH_TS)), label)
    # Within a namespace the new rows are logged one after another, by id.
    first = logged.groupBy(*NS).agg(F.min("global_seq").alias("first")).join(L.feed_lengths(log), list(NS))
    seq = F.col("last_seq") + F.col("global_seq") - F.col("first") + 1
    return new.join(logged.select(*KEY, "global_seq"), list(KEY)).join(first, list(NS)).select(
        *KEY, "parent_rev", "generation", "rev", seq.alias("seq")
    )
