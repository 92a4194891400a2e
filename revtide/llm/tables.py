"""Intermediate tables and helpers the operators share."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revtide.session import run_folder


class Scratch:
    """A new folder under the shared checkpoint folder for one operator call.

    Tables written here cut the lineage and survive lost executors. They are
    left to the retention rules of the checkpoint folder, because results
    read them lazily.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = run_folder(spark, job)

    def store(self, df: DataFrame) -> DataFrame:
        path = f"{self.folder}/{uuid.uuid4().hex[:12]}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it, whatever its case."""
    while name.lower() in {c.lower() for c in df.columns}:
        name += "_"
    return name


def id_share(doc_id: str | Column, parts: int) -> Column:
    """A stable number from 0 to ``parts`` - 1 for a document: the CRC-32 of its id as text."""
    col = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(F.coalesce(col.cast("string"), F.lit("")).cast("binary")) % parts


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, eligible: Column, rows: int) -> DataFrame:
    """Texts and labels of at most about ``rows`` eligible documents.

    Documents with contradicting labels are left out. When there are more
    labelled documents than ``rows``, a share is taken by a hash of the id, so
    reruns fit the same model.
    """
    known = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
        .groupBy("doc_id")
        .agg(F.min(label).cast("int").alias("label"), F.max(label).alias("_most"))
        .where(F.col("label") == F.col("_most"))
        .drop("_most")
        .where(eligible)
    )
    there = known.count()
    if there > rows:
        cut = int(rows / there * 2**31)
        known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(2**31)) < cut)
    return docs.select("doc_id", "text").join(known, "doc_id").select("text", "label")
