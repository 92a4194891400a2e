"""Shared plumbing of the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revtide.session import prepare, run_folder
from revtide.sources.store import TableStore
from revtide.sources.tables import read_table

# Time stamped on everything a round writes (new revisions of a push carry
# their batch's time instead).
BATCH_TS = "2025-04-01T00:00:00Z"


def ts(text: str):
    """A timestamp literal from ISO text with an explicit zone."""
    return F.lit(text).cast("timestamp")


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, f).revstore``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = prepare(spark)
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)


def store(spark: SparkSession, folder: str, job: str, out: str | None) -> TableStore:
    """The store a writing job uses: base tables from ``folder``, output under ``out`` or a new run folder."""
    prepare(spark)
    return TableStore(spark, folder, out or run_folder(spark, job))


def input_label(prefix: str, *inputs: DataFrame) -> str:
    """A step name derived from the step's inputs: the same rows give the same
    name, so a replay rewrites its own output, and other rows add theirs."""
    for rows in inputs:
        n, total = rows.agg(F.count("*"), F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)"))).first()
        prefix += f"-{n}-{int(total or 0) % 2**64:016x}"
    return prefix


def max_global_seq(log: DataFrame) -> int:
    """Greatest global_seq of the log (0 when empty), as one scalar."""
    row = log.agg(F.max("global_seq").alias("m")).collect()[0]
    return int(row["m"] or 0)
