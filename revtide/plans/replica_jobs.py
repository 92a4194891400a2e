"""Jobs answering replicas: feed pages, diffs, document reads, local documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revtide.operators import feed as FD
from revtide.operators import local as LC
from revtide.operators import lookup as LK
from revtide.operators.log import feed_lengths, feed_range, feed_ranges
from revtide.operators.split import split_local as _split_local
from revtide.plans.common import Tables, store
from revtide.schema import LOCALDOC_COLUMNS

# The fixed page of changes_page: entries after position 100, 100 of them.
PAGE_SINCE = 100
PAGE_LIMIT = 100


def changes_page(spark: SparkSession, folder: str) -> DataFrame:
    """Feed entries 101 to 200 of every registered namespace, with the page's last_seq."""
    t = Tables(spark, folder)
    page = feed_range(t.revstore, PAGE_SINCE + 1, PAGE_SINCE + PAGE_LIMIT)
    return FD.changes_page(t.app_dbs, page, PAGE_SINCE, PAGE_LIMIT)


def serve_changes_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The feed page of every _changes request of a registered namespace."""
    t = Tables(spark, folder)
    requests = t.feed_requests
    wanted = FD.requested_ranges(FD.effective_requests(requests))
    numbered = feed_ranges(t.revstore, wanted)
    return FD.serve_changes_feed(requests, numbered, t.app_dbs, feed_lengths(t.revstore))


def catch_up_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Pages and entries a client reads from each request's since to the end of the feed."""
    t = Tables(spark, folder)
    return FD.catch_up(t.feed_requests, t.revstore, t.app_dbs)


def revs_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Offered revisions the namespace's log lacks, per _revs_diff request."""
    t = Tables(spark, folder)
    return LK.revs_diff(t.revs_diff_requests, t.revstore, t.app_dbs)


def revs_diff_grouped(spark: SparkSession, folder: str) -> DataFrame:
    """Per offered document, the sorted revisions the log lacks (empty when none)."""
    t = Tables(spark, folder)
    return LK.revs_diff_grouped(t.revs_diff_requests, t.revstore, t.app_dbs)


def diff_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per namespace: offered, known and missing revisions."""
    t = Tables(spark, folder)
    return LK.diff_summary(t.revs_diff_requests, t.revstore, t.app_dbs)


def all_docs(spark: SparkSession, folder: str) -> DataFrame:
    """Current body and head revision of every requested key."""
    t = Tables(spark, folder)
    return LK.all_docs(t.all_docs_requests, t.app_rows, t.revstore, t.app_dbs)


def bulk_get(spark: SparkSession, folder: str) -> DataFrame:
    """Per requested (id, rev): the document when rev is the head, else a not-found reason."""
    t = Tables(spark, folder)
    return LK.bulk_get(t.bulk_get_requests, t.revstore, t.app_rows, t.app_dbs)


def bulk_get_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per namespace: served and unserved _bulk_get pairs by reason."""
    t = Tables(spark, folder)
    return LK.bulk_get_summary(t.bulk_get_requests, t.revstore, t.app_rows, t.app_dbs)


def current_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Requested (id, rev) pairs that are their document's head."""
    t = Tables(spark, folder)
    return LK.current_requests(t.bulk_get_requests, t.revstore)


def unserved_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Requested (id, rev) pairs a _bulk_get cannot serve."""
    t = Tables(spark, folder)
    return LK.unserved_requests(t.bulk_get_requests, t.revstore, t.app_rows)


def fetch_docs(spark: SparkSession, folder: str) -> DataFrame:
    """Application rows of the keys clients asked for."""
    t = Tables(spark, folder)
    return LK.fetch_docs(t.all_docs_requests, t.app_rows)


def to_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Application rows as documents carrying _id and their head _rev."""
    t = Tables(spark, folder)
    return LK.to_documents(t.app_rows, t.revstore)


def untracked_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Application rows whose document has no revision in the log."""
    t = Tables(spark, folder)
    return LK.untracked_rows(t.app_rows, t.revstore)


def orphan_heads(spark: SparkSession, folder: str) -> DataFrame:
    """Logged documents the application no longer holds."""
    t = Tables(spark, folder)
    return LK.orphan_heads(t.revstore, t.app_rows)


def initial_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """What an empty replica receives first: every logged document's body under its head revision."""
    t = Tables(spark, folder)
    return LK.initial_snapshot(t.revstore, t.app_rows, t.app_dbs)


def split_local(spark: SparkSession, folder: str) -> DataFrame:
    """Requested keys split into replica-local and replicated ones."""
    return _split_local(Tables(spark, folder).all_docs_requests)


def get_local_docs(spark: SparkSession, folder: str) -> DataFrame:
    """The current version of every replica-local document."""
    return LC.get_local_docs(Tables(spark, folder).localdocs)


def lookup_local_docs(spark: SparkSession, folder: str) -> DataFrame:
    """The saved checkpoint document behind every local key that replicas read."""
    t = Tables(spark, folder)
    return LC.lookup_local_docs(t.all_docs_requests, t.bulk_docs, t.localdocs, t.app_dbs)


def replica_progress(spark: SparkSession, folder: str) -> DataFrame:
    """How far each replica's saved position lags the feed end."""
    t = Tables(spark, folder)
    return LC.replica_progress(t.localdocs, t.revstore)


def put_local_docs(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Store local checkpoint puts as new versions; append them to localdocs."""
    t = Tables(spark, folder)
    st = store(spark, folder, "put_local_docs", out)
    puts = st.write("local_puts", LC.put_local_docs(t.bulk_docs, t.app_dbs))
    version = ["appid", "dbname", "id", "rev"]
    new = puts.select(*LOCALDOC_COLUMNS).join(st.read("localdocs").select(*version).distinct(), version, "left_anti")
    st.append("localdocs", new, f"{len(st.segments('localdocs')):06d}-puts")
    st.write("local_put_replies", puts.selectExpr("true AS ok", "local_id AS id", "rev"))
    return puts
