"""Lines that many documents of one site share.

Copies of a text count as one document, or a text copied often would seem to
consist of shared lines only.

The table of such lines has one row per site. Its arrays are bounded: if
documents have L lines on average, at most L / ``min_share`` lines of a site
can stand in that share of its documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def line_key(line: Column) -> Column:
    """Hash of a line without case, outer blanks, and repeated blanks; null for a line without words."""
    plain = F.lower(F.trim(F.regexp_replace(line, r"[\x20\x09-\x0D]+", " ")))
    return F.when(plain != "", F.xxhash64(plain))


def shared_lines(lines: DataFrame, min_docs: int, min_share: float) -> DataFrame:
    """Lines in at least ``min_docs`` different texts and more than
    ``min_share`` of the different texts of their site.

    ``lines`` has one row per document: source and line_keys. Texts with the
    same keys are the same. Returns source and shared (array of keys).
    Documents without a source belong to no site.
    """
    keys = F.array_compact(F.array_distinct("line_keys"))
    texts = lines.where("source is not null").select("source", keys.alias("line_keys")).distinct()
    total = texts.groupBy("source").agg(F.count("*").alias("docs"))
    return (
        # The outer form adds no filter below, so both uses share one shuffle of the texts.
        texts.select("source", F.explode_outer("line_keys").alias("line_key"))
        .where("line_key is not null")
        .groupBy("source", "line_key").agg(F.count("*").alias("n"))
        .where(F.col("n") >= min_docs)
        .join(total, "source")
        .where(F.col("n") > min_share * F.col("docs"))
        .groupBy("source").agg(F.collect_list("line_key").alias("shared"))
    )
