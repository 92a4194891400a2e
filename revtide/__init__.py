"""revtide: change capture and revision reconciliation as Spark DataFrame jobs.

An application's ordinary tables are made to look like a replication peer:
changed rows are captured into an append-only revision log, the log is served
as a numbered change feed per namespace, replicas ask which revisions they
lack and fetch current documents, and pushed edits are reconciled (one winner
per document, stale winners refused) and applied back to the application.

Every operator is a DataFrame-to-DataFrame function over all namespaces at
once. Jobs that read a folder of tables live in ``revtide.plans``; the
continuous forms live in ``revtide.streaming``.
"""

from revtide.schema import KEY, NS

__all__ = ["KEY", "NS"]
