"""Jobs over the revision log alone, or the log and the registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revtide.operators import log as L
from revtide.plans.common import BATCH_TS, Tables, store, ts

# The past instant for which heads_as_of reports the log's heads.
HEADS_AS_OF = "2025-02-15T00:00:00Z"


def parse_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Every logged revision with its prefix, generation and malformed flag."""
    return L.parse_revisions(Tables(spark, folder).revstore)


def head_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """The most recently logged revision of every document, and whether it is below the document's highest generation."""
    return L.head_revisions(Tables(spark, folder).revstore)


def winning_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """The greatest revision of every document in revision order, and whether it is also the head."""
    return L.winning_revisions(Tables(spark, folder).revstore)


def conflicted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents whose head is not their winning revision."""
    return L.conflicted_documents(Tables(spark, folder).revstore)


def sequence_log(spark: SparkSession, folder: str) -> DataFrame:
    """The whole log with dense feed positions per namespace."""
    return L.sequence_log(Tables(spark, folder).revstore)


def last_seq(spark: SparkSession, folder: str) -> DataFrame:
    """Feed end of every registered namespace (0 when it has no revisions)."""
    t = Tables(spark, folder)
    return L.last_seq(t.app_dbs, t.revstore)


def db_info(spark: SparkSession, folder: str) -> DataFrame:
    """Feed length and number of logged documents of every registered namespace."""
    t = Tables(spark, folder)
    return L.db_info(t.app_dbs, t.revstore)


def scan_namespace(spark: SparkSession, folder: str) -> DataFrame:
    """All rows of the namespace with the most revisions."""
    log = Tables(spark, folder).revstore
    top = L.busiest_namespace(log)
    if top is None:
        return log.limit(0)
    return L.scan_namespace(log, *top)


def revision_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every revision with its feed position, its number within the document and the revision logged before it."""
    return L.revision_history(Tables(spark, folder).revstore)


def heads_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Heads of the log as it stood at a fixed past time, by revision time."""
    return L.heads_as_of(Tables(spark, folder).revstore, ts(HEADS_AS_OF))


def namespace_daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Revisions, documents touched and documents first seen per namespace and UTC day."""
    return L.namespace_daily_activity(Tables(spark, folder).revstore)


def hot_documents_top10(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most revised documents of each namespace."""
    return L.hot_documents(Tables(spark, folder).revstore, 10)


def shared_ids_across_namespaces(spark: SparkSession, folder: str) -> DataFrame:
    """Ids logged under more than one namespace."""
    return L.shared_ids(Tables(spark, folder).revstore)


def generation_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Documents whose logged generations skip numbers."""
    return L.generation_gaps(Tables(spark, folder).revstore)


def approx_distinct_docs(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct documents per namespace (HyperLogLog) with exact row counts."""
    return L.approx_distinct_docs(Tables(spark, folder).revstore)


def checkpoint_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per namespace: checkpoints past the feed end and checkpoint times that run backwards."""
    t = Tables(spark, folder)
    return L.checkpoint_audit(t.checkpoints, t.revstore, t.app_dbs)


def validate_revstore(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Audit the log; the failing rows are written to a quarantine table."""
    t = Tables(spark, folder)
    bad = L.validate_revstore(t.revstore, t.app_dbs, BATCH_TS)
    return store(spark, folder, "validate_revstore", out).write("revstore_quarantine", bad)
