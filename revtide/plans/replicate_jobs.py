"""Replication of the gateway's namespaces into a replica store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revtide.operators import apply as P
from revtide.operators import replication as RP
from revtide.operators.numbering import seq_bucket
from revtide.plans.common import Tables, max_global_seq, ts
from revtide.schema import APP_ROW_COLUMNS, LOCALDOC_COLUMNS, REVSTORE_COLUMNS
from revtide.session import prepare, run_folder
from revtide.sources.store import TableStore

REPLICA_ID = "revtide-replica"
# Time stamped on what a replication round writes into the replica.
REPLICATION_TS = "2025-04-01T00:00:00Z"


def _read(st: TableStore, name: str, like: DataFrame, label: str) -> DataFrame:
    """A replica table without the output of round ``label`` (so a replayed
    round sees what it saw the first time); empty with the source's schema
    before the first round."""
    if [s for s in st.segments(name) if not s.endswith("/" + label)]:
        return st.read(name, exclude=(label,))
    return st.spark.createDataFrame([], like.schema)


def replicate(spark: SparkSession, folder: str, out: str | None = None, replica_id: str = REPLICA_ID) -> DataFrame:
    """One replication round of every registered namespace into the replica
    kept under ``out`` (a new, empty replica when omitted). Rerunning with
    the same ``out`` resumes from the saved positions."""
    prepare(spark)
    t = Tables(spark, folder)
    st = TableStore(spark, None, out or run_folder(spark, "replicate"))
    n = len(st.segments("replication_rounds"))
    label = f"{n:06d}-round"
    dst_log = _read(st, "revstore", t.revstore.select(*REVSTORE_COLUMNS), label)
    dst_local = _read(st, "localdocs", t.localdocs.select(*LOCALDOC_COLUMNS), label)
    entries, writes = RP.replication_round(
        t.revstore, t.app_rows, dst_log, dst_local, t.app_dbs, replica_id, ts(REPLICATION_TS)
    )
    entries = st.write(f"entries/{label}", entries)
    writes = st.write(f"writes/{label}", writes)
    reconciled = st.write(f"reconciled/{label}", P.reconcile_batches(writes, dst_log))
    applied = P.applied_writes(reconciled)
    nothing = None if st.snapshots("app_rows", (label,)) else spark.createDataFrame([], t.app_rows.select(*APP_ROW_COLUMNS).schema)
    st.update("app_rows", applied, lambda rows: P.apply_winners(rows, applied), label, start=nothing)
    # A round is one batch whose rows stand in feed order.
    new_log = P.logged_revisions(reconciled, max_global_seq(dst_log), seq_bucket("pos", 16))
    st.append("revstore", new_log, label)
    st.append("localdocs", RP.new_positions(entries, replica_id), label)
    report = RP.replication_report(entries, P.push_outcomes(reconciled))
    return st.append("replication_rounds", report, label)
