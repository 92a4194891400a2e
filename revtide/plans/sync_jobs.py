"""Two-way sync of the gateway with the replicas' offline edits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revtide.operators import sync as SY
from revtide.operators.apply import replicated_writes, stripped_body
from revtide.operators.archive import put_documents
from revtide.operators.joins import only_registered
from revtide.operators.log import feed_lengths
from revtide.operators.lookup import latest_rows
from revtide.plans.archive_jobs import append_to_log
from revtide.plans.common import BATCH_TS, Tables, max_global_seq, store, ts
from revtide.schema import APP_ROW_COLUMNS, KEY, NS
from revtide.sources.store import TableStore

POSITION_ID = "revtide-sync"

_EMPTY = {
    "revstore": "appid string, dbname string, id string, rev string, global_seq bigint, last_update timestamp",
    "localdocs": "appid string, dbname string, id string, rev string, doc string",
    "bodies": "appid string, dbname string, id string, rev string, round int, deleted boolean, doc string",
}


def _segments(st: TableStore, name: str, *exclude: str) -> DataFrame:
    """What was appended to a table of the replica, apart from the steps ``exclude``."""
    found = st.read_segments(name, exclude)
    return found if found is not None else st.spark.createDataFrame([], _EMPTY[name])


def replica_store(st: TableStore) -> TableStore:
    """The replica's own tables: ``revstore``, ``localdocs`` and ``bodies``, the
    documents it has, by revision. The body of the latest round counts."""
    return TableStore(st.spark, None, f"{st.out}/replica")


def replica_bodies(replica: TableStore, *exclude: str) -> DataFrame:
    """The replica's body of each (KEY, rev); null for a deletion."""
    latest = F.max(F.struct("round", "deleted", "doc")).alias("b")
    return _segments(replica, "bodies", *exclude).groupBy(*KEY, "rev").agg(latest).select(*KEY, "rev", "b.doc")


def take_edits(replica: TableStore, bulk_docs: DataFrame, number: int, label: str) -> None:
    """Log the revisions that replicas offer in their pushes, with their bodies,
    unless the replica's log has them."""
    writes = replicated_writes(bulk_docs)
    newest = F.max(F.struct("received_at", "session_id", "request_no", "pos", "doc", "deleted")).alias("p")
    log = _segments(replica, "revstore", label)
    edits = SY.lacking(writes.groupBy(*KEY, "rev").agg(newest), log)
    doc = F.when(~F.col("p.deleted"), stripped_body("p.doc"))
    edits = edits.select(*KEY, "rev", F.lit(number).alias("round"), "p.deleted", doc.alias("doc"), F.col("p.received_at").alias("last_update"))
    edits = replica.write(f"edits/{label}", edits)
    replica.append("bodies", edits.drop("last_update"), label)
    append_to_log(replica, log, edits, label)


def sync_replicas(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Exchange the application's changes with the replicas' edits, until both
    sides have the same revisions and documents.

    First the application's changed rows get revisions that follow their
    documents' winners. Then each side's log gets what it lacks, and the side
    that lost a document gets the other's body. Both logs, the application
    table and the positions reached are kept under ``out``, so the next call
    compares only what came later. A call that was interrupted is done again
    from the same tables, over its own output.

    Returns one row per document with a well-formed revision: rev, generation,
    origin ('captured', 'hub' or 'replica') and doc.
    """
    t = Tables(spark, folder)
    hub = store(spark, folder, "sync_replicas", out)
    replica = replica_store(hub)
    number = len([s for s in hub.segments("sync_rounds") if hub.exists(f"{s}/_SUCCESS")])
    label, edits_label, now = f"sync-{number:06d}", f"edits-{number:06d}", ts(BATCH_TS)
    take_edits(replica, only_registered(t.bulk_docs, t.app_dbs), number, edits_label)

    hub_log, replica_log = hub.read("revstore", exclude=(label,)), _segments(replica, "revstore", label)
    table = hub.read("app_rows", exclude=(label,))
    known = only_registered(hub_log, t.app_dbs)
    rows = hub.write(f"latest_rows/{label}", latest_rows(only_registered(table, t.app_dbs)))
    won = hub.write(f"winners/{label}", SY.winners(known))
    captured = hub.write(f"captured/{label}", SY.capture_on_winners(rows, won))
    bodies = replica_bodies(replica, label)
    agreed = hub.write(f"agreed/{label}", SY.agree(won, captured, SY.winners(replica_log), rows, bodies))

    saved = SY.sync_positions(hub.read("localdocs", exclude=(label,)), POSITION_ID)
    to_hub = SY.lacking(SY.entries_after(replica_log, saved, "replica_end"), hub_log).withColumn("last_update", now)
    to_hub = to_hub.select(*KEY, "rev", "last_update").unionByName(captured.select(*KEY, "rev", "last_update"))
    new_here = append_to_log(hub, hub_log, to_hub, label)
    to_replica = SY.lacking(SY.entries_after(known, saved, "hub_end").unionByName(new_here), replica_log)
    new_there = append_to_log(replica, replica_log, to_replica, label)

    # The application's new rows carry the time logged for their revisions, so
    # the next capture doesn't take them for changes.
    edited = agreed.where("origin = 'replica'").withColumn("last_update", now)
    hub.update("app_rows", edited, lambda rows: put_documents(rows, edited).select(*APP_ROW_COLUMNS), label)
    theirs = bodies.withColumnRenamed("doc", "_theirs")
    news = agreed.join(theirs, [*KEY, "rev"], "left").where(~SY.same_json("doc", "_theirs"))
    replica.append("bodies", news.select(*KEY, "rev", F.lit(number + 1).alias("round"), F.col("doc").isNull().alias("deleted"), "doc"), label)

    ends = [max(max_global_seq(a), max_global_seq(b)) for a, b in ((hub_log, new_here), (replica_log, new_there))]
    lengths = feed_lengths(known.select(*NS).unionByName(new_here.select(*NS)))
    reached = hub.append("localdocs", SY.position_documents(lengths, saved, POSITION_ID, *ends), label)
    replica.append("localdocs", reached, label)
    moved = spark.createDataFrame([(number, new_here.count(), new_there.count())], "round int, to_hub bigint, to_replica bigint")
    hub.append("sync_rounds", moved, label)
    return agreed.select(*KEY, "rev", "generation", "origin", "doc")
