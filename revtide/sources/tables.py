"""Readers for the gateway's Parquet tables.

Each table is one Parquet dataset named ``<name>.parquet`` in a folder, or a
directory of Parquet files. Readers return plain DataFrames so that column
pruning and filters reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The gateway's own tables: registry, revision log, checkpoints, local
# documents, the application's polls and current rows, and the five request
# tables.
TABLE_NAMES = (
    "app_dbs",
    "revstore",
    "checkpoints",
    "localdocs",
    "app_updates",
    "app_rows",
    "bulk_docs",
    "revs_diff_requests",
    "bulk_get_requests",
    "all_docs_requests",
    "feed_requests",
)


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` in ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``."""
    return spark.read.parquet(table_path(folder, name))
