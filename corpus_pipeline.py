"""From raw documents to packed training sequences.

Each stage gets the documents that its predecessor kept and returns those it
keeps, with the columns of ``documents``; the last returns packed pieces. The
stages are run by :func:`run`, which writes each result as Parquet and reads it
again, so a lost executor never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revtide.llm import decontamination, language_id, line_dedup, near_dedup, packing
from revtide.llm.tables import Scratch


# A document is cut only if at least this share of its characters stays. Edited
# copies share most of their lines, so they would lose more.
MIN_LEFT = 0.75


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in none of the languages that labelled ones are written in."""
    found = language_id.predict(docs, language_id.fit(docs, F.lit(True)))
    return found.where("lang_accepted").select(docs.columns)


def drop_site_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that many documents of a source share. A document that
    would lose much stays whole: it may be one of many edited copies, of which
    the search for near-duplicates keeps one."""
    cut = line_dedup.drop_boilerplate(docs)
    worded = lambda c: F.length(F.regexp_replace(c, r"\s+", ""))
    changed = (F.col("n_dropped") > 0) & (worded("text") >= MIN_LEFT * worded("text_before"))
    text = F.when(changed, F.col("text")).otherwise(F.col("text_before"))
    n_chars = F.when(changed, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    return cut.withColumns({"text": text, "n_chars": n_chars}).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates.
    Rows that repeat an id and its text are one document; rows without an id stay."""
    kept = near_dedup.near_duplicates(docs).where("kept and doc_id is not null").select("doc_id").distinct()
    named = docs.join(kept, "doc_id").select(docs.columns).dropDuplicates(["doc_id", "text"])
    return named.unionByName(docs.where("doc_id is null"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontamination.decontaminate(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces with their places in training sequences."""
    return packing.pack(docs)


STAGES = [
    ("language", keep_known_languages),
    ("site lines", drop_site_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder."""
    scratch = Scratch(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = scratch.store(stage(spark, docs, sf_dir))
    return docs
