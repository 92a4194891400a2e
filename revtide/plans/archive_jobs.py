"""Jobs that recover old revisions and return documents to them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revtide.operators import archive as AR
from revtide.operators.numbering import positions, with_sorted_part
from revtide.plans.common import BATCH_TS, Tables, max_global_seq, store, ts
from revtide.schema import APP_ROW_COLUMNS, KEY, REVSTORE_COLUMNS
from revtide.sources.store import TableStore

# The time to which documents are returned.
ROLLBACK_TO = "2025-02-15T00:00:00Z"


def append_to_log(st: TableStore, log: DataFrame, new: DataFrame, label: str) -> DataFrame:
    """Log ``new`` (KEY, rev, last_update) after all revisions of ``log``, in
    (KEY, rev) order, as segment ``label``."""
    order = [*KEY, "rev"]
    new = st.write(f"new_revisions/{label}", with_sorted_part(new.select(*order, "last_update"), order))
    numbered = positions(new, [], order, F.col("part"), name="_n")
    global_seq = F.lit(max_global_seq(log)) + F.col("_n")
    return st.append("revstore", numbered.withColumn("global_seq", global_seq).select(*REVSTORE_COLUMNS), label)


def find_bodies(st: TableStore, t: Tables, revisions: DataFrame) -> DataFrame:
    """What is known of each of ``revisions`` (KEY, rev, last_update).

    Bodies that the archive under the store's folder lacks are looked for and
    added to it."""
    wanted = revisions.select(*KEY, "rev", "last_update")
    known = st.read_segments("revision_bodies")
    missing = wanted if known is None else wanted.join(known, [*KEY, "rev"], "left_anti")
    found = AR.revision_bodies(missing, t.bulk_docs, t.app_updates, t.app_rows).where("source is not null")
    st.append("revision_bodies", found, f"{len(st.segments('revision_bodies')):06d}")
    return wanted.join(st.read_segments("revision_bodies"), [*KEY, "rev"], "left").select(
        *KEY, "rev", "source", F.coalesce("deleted", F.lit(False)).alias("deleted"), "doc"
    )


def archive_revision_bodies(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The body of every logged revision that a push, a poll or the application still has.

    The bodies are kept under ``out``. A rerun with new pushes and polls looks
    only for those still missing.
    """
    t = Tables(spark, folder)
    st = store(spark, folder, "archive_revision_bodies", out)
    return find_bodies(st, t, st.read("revstore"))


def roll_back_documents(spark: SparkSession, folder: str, out: str | None = None, as_of: str = ROLLBACK_TO) -> DataFrame:
    """Return every document changed after ``as_of`` to its state then.

    Each gets a new revision, logged under ``out`` beside the new application
    table, so that replicas follow. Documents whose old body nobody has stay as
    they are and are listed in ``lost_documents``. What is done to which
    document is decided once per ``as_of`` and kept: an interrupted rollback
    goes on with the same revisions, and a finished one is not repeated.
    """
    t = Tables(spark, folder)
    st = store(spark, folder, "roll_back_documents", out)
    label = "rollback-" + "".join(c for c in as_of if c.isalnum())
    if not st.exists(f"{st.out}/rollbacks/{label}/_SUCCESS"):
        changed = st.write(f"changed/{label}", AR.changed_since(st.read("revstore"), t.app_dbs, ts(as_of)))
        wanted = changed.where("target_rev is not null").select(*KEY, F.col("target_rev").alias("rev"), "last_update")
        st.write(f"rollbacks/{label}", AR.roll_back(changed, find_bodies(st, t, wanted), as_of))
    steps = spark.read.parquet(f"{st.out}/rollbacks/{label}")
    if not st.exists(f"{st.out}/lost_documents/{label}/_SUCCESS"):
        new = steps.where("action != 'lost'").withColumn("last_update", ts(BATCH_TS))
        st.update("app_rows", new, lambda rows: AR.put_documents(rows, new).select(*APP_ROW_COLUMNS), label)
        append_to_log(st, st.read("revstore", exclude=(label,)), new, label)
        st.write(f"lost_documents/{label}", steps.where("action = 'lost'").select(*KEY, "target_rev"))
    return steps.select(*KEY, "target_rev", "action", "generation", "doc")
