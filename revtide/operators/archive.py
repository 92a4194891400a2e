"""Bodies of logged revisions, and the way back to them.

The log holds no bodies. Those of old revisions are found in what passed
through the gateway: the push that brought a revision, a poll that saw the
application's row as it was at the revision's time, or the row itself while it
has not changed since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revtide.functions import records as R
from revtide.functions.revisions import generation, mint_rev
from revtide.operators.apply import BATCH, default_collection, replicated_writes, split_by_keys, stripped_body
from revtide.operators.capture import valid_updates
from revtide.operators.joins import only_registered
from revtide.operators.log import document_summary
from revtide.schema import KEY, NS

BODY_COLUMNS = (*KEY, "rev", "source", "deleted", "doc")


def pushed_bodies(writes: DataFrame) -> DataFrame:
    """The first pushed body of every (KEY, rev) among ``writes``.

    Batches count in the order in which they are applied. Of a revision that
    a batch repeats, the row with the greatest (pos, received_at, doc) counts.
    """
    batches = writes.groupBy(*BATCH).agg(F.max("received_at").alias("batch_ts"))
    per_batch = writes.join(batches, BATCH).groupBy("batch_ts", *BATCH, *KEY, "rev").agg(
        F.max(F.struct("pos", "received_at", "doc", "deleted")).alias("r")
    )
    first = per_batch.groupBy(*KEY, "rev").agg(F.min(F.struct("batch_ts", *BATCH, "r.deleted", "r.doc")).alias("p"))
    return first.select(*KEY, "rev", F.col("p.deleted").alias("deleted"), F.col("p.doc").alias("doc"))


def row_versions(updates: DataFrame, app_rows: DataFrame) -> DataFrame:
    """What is known of the application's row of each KEY at each change time:
    ``polled``, its record in the latest poll, and ``present``, its current body."""
    polls = valid_updates(updates).select(*KEY, "last_update", F.struct("polled_at", "record").alias("polled"), F.lit(None).cast("string").alias("present"))
    now = app_rows.where("last_update is not null and doc is not null").select(
        *KEY, "last_update", F.lit(None).cast(polls.schema["polled"].dataType).alias("polled"), F.col("doc").alias("present")
    )
    return polls.unionByName(now).groupBy(*KEY, "last_update").agg(
        F.max("polled").alias("polled"), F.max("present").alias("present")
    ).select(*KEY, "last_update", F.col("polled.record").alias("polled"), "present")


def revision_bodies(revisions: DataFrame, bulk_docs: DataFrame, updates: DataFrame, app_rows: DataFrame) -> DataFrame:
    """The body of every row of ``revisions`` (KEY, rev, last_update).

    ``source`` is 'push', 'poll' or 'app', the first that has the body, or null
    if none has. ``doc`` is null without a source and for pushed deletions,
    which ``deleted`` marks.
    """
    pushed = pushed_bodies(replicated_writes(bulk_docs))
    found = (
        revisions.select(*KEY, "rev", "last_update")
        .join(pushed.select(*KEY, "rev", "deleted", F.col("doc").alias("pushed")), [*KEY, "rev"], "left")
        .join(row_versions(updates, app_rows), [*KEY, "last_update"], "left")
    )
    source = F.when(F.col("pushed").isNotNull(), "push").when(F.col("polled").isNotNull(), "poll").when(F.col("present").isNotNull(), "app")
    record = R.to_json_text(R.without_members(R.as_member_map("polled"), names=("id", "last_update")))
    deleted = F.coalesce("deleted", F.lit(False))
    doc = (
        F.when(deleted, F.lit(None).cast("string"))
        .when(F.col("source") == "push", stripped_body("pushed"))
        .when(F.col("source") == "poll", record)
        .otherwise(F.col("present"))
    )
    return found.withColumn("source", source).select(*KEY, "rev", "source", deleted.alias("deleted"), doc.alias("doc"))


def vanished_documents(log: DataFrame, app_rows: DataFrame, app_dbs: DataFrame, deletions: DataFrame) -> DataFrame:
    """Logged documents that the application no longer has, each with a new
    revision that deletes it.

    Left out are documents whose winner is among ``deletions`` (KEY, rev), and
    namespaces without any application row: a failing application looks the
    same as an empty one. Returns KEY, ``parent_rev`` (the winner), ``generation``
    and ``rev``; the last two are null where no further generation exists.
    """
    gone = (
        document_summary(only_registered(log, app_dbs))
        .join(app_rows.select(*NS).distinct(), list(NS), "left_semi")
        .join(app_rows.select(*KEY), list(KEY), "left_anti")
    )
    nxt = F.when(F.col("winner").isNull(), F.lit(1)).otherwise(F.try_add("winner.generation", F.lit(1)))
    gone = gone.select(*KEY, F.col("winner.rev").alias("parent_rev"), nxt.cast("bigint").alias("generation"))
    done = deletions.select(*KEY, F.col("rev").alias("parent_rev"))
    return gone.join(done, [*KEY, "parent_rev"], "left_anti").select(
        *KEY, "parent_rev", "generation", mint_rev("generation", *KEY, "parent_rev", F.lit("deleted")).alias("rev")
    )


def changed_since(log: DataFrame, app_dbs: DataFrame, as_of) -> DataFrame:
    """Documents of registered namespaces whose winner is later than ``as_of``.

    Returns KEY, ``winner_rev``, the ``generation`` of its successor (null if
    there can be none), and ``target_rev`` and ``last_update`` of the greatest
    revision up to ``as_of`` (null if there was none).
    """
    g = generation("rev")
    revision = F.struct(g.alias("generation"), "rev", "last_update")
    best = only_registered(log, app_dbs).where(g.isNotNull()).groupBy(*KEY).agg(
        F.max(revision).alias("winner"), F.max(F.when(F.col("last_update") <= as_of, revision)).alias("target")
    )
    return best.where(F.col("winner.last_update") > as_of).select(
        *KEY, F.col("winner.rev").alias("winner_rev"), F.try_add("winner.generation", F.lit(1)).alias("generation"),
        F.col("target.rev").alias("target_rev"), F.col("target.last_update").alias("last_update"),
    )


def roll_back(changed: DataFrame, bodies: DataFrame, as_of) -> DataFrame:
    """How each document of ``changed_since`` gets back to its state at ``as_of``.

    ``action`` is 'restore', 'delete' or 'lost'. The first two come with a new
    revision that exceeds the winner, so that replicas follow; a document is
    lost when no source has its body or no further generation exists.
    """
    j = changed.withColumnRenamed("target_rev", "rev").join(bodies.select(*BODY_COLUMNS), [*KEY, "rev"], "left")
    action = (
        F.when(F.col("generation").isNull(), "lost")
        .when(F.col("rev").isNull() | F.coalesce("deleted", F.lit(False)), "delete")
        .when(F.col("source").isNotNull(), "restore")
        .otherwise("lost")
    )
    j = j.withColumn("action", action)
    kept = lambda c: F.when(F.col("action") != "lost", F.col(c))
    new_rev = mint_rev("generation", *KEY, "winner_rev", F.lit(as_of).cast("string"), F.lit("rollback"))
    return j.select(
        *KEY, F.col("rev").alias("target_rev"), "action", kept("generation").alias("generation"),
        F.when(F.col("action") != "lost", new_rev).alias("rev"),
        F.when(F.col("action") == "restore", F.col("doc")).alias("doc"),
    )


def put_documents(app_rows: DataFrame, writes: DataFrame) -> DataFrame:
    """The application table after ``writes``, one per KEY: ``doc`` replaces the
    document's rows, or only removes them where it is null.

    ``writes`` has KEY, doc and last_update. The collection is kept; that of a
    new document is its id before the first '/'.
    """
    kept, replaced = split_by_keys(app_rows, writes)
    old = replaced.groupBy(*KEY).agg(F.max(F.struct("last_update", "collection")).alias("old")).select(*KEY, "old.collection")
    new = writes.where(F.col("doc").isNotNull()).join(old, list(KEY), "left").select(
        *NS, F.coalesce("collection", default_collection()).alias("collection"), "id", "last_update", "doc"
    )
    return kept.select(*new.columns).unionByName(new)
