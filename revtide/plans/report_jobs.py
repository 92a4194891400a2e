"""Cross-table reports: traffic per namespace and per session."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revtide.operators import audit as A
from revtide.plans.common import Tables

# Tables whose rows name a namespace, reported when it is unregistered.
NAMESPACED_TABLES = (
    "app_updates", "revstore", "checkpoints", "localdocs", "app_rows", "bulk_docs",
    "revs_diff_requests", "bulk_get_requests", "all_docs_requests", "feed_requests",
)
# Request tables by the route that receives them.
ROUTES = {
    "changes": "feed_requests",
    "revs_diff": "revs_diff_requests",
    "bulk_get": "bulk_get_requests",
    "all_docs": "all_docs_requests",
    "bulk_docs": "bulk_docs",
}


def collection_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, documents and dirty rows per collection of the application table."""
    return A.collection_counts(Tables(spark, folder).app_rows)


def unregistered_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per table that name a namespace missing from the registry."""
    t = Tables(spark, folder)
    return A.unregistered_traffic({n: getattr(t, n) for n in NAMESPACED_TABLES}, t.app_dbs)


def session_summary(spark: SparkSession, folder: str) -> DataFrame:
    """What every replication session asked for and pushed."""
    t = Tables(spark, folder)
    return A.session_summary(
        t.feed_requests, t.revs_diff_requests, t.bulk_get_requests, t.all_docs_requests, t.bulk_docs
    )


def resolve_namespaces(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per route, session and namespace with the registered endpoint."""
    t = Tables(spark, folder)
    return A.resolve_namespaces({r: getattr(t, n) for r, n in ROUTES.items()}, t.app_dbs)
