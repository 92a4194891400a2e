"""The history of documents: every version, when it was valid and what changed.

A version is a change time of a document, seen in a poll or in the application's
table. What is kept of a version can be merged in any order, so late and
repeated polls lead to the same history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revtide.functions import records as R
from revtide.operators.numbering import positions
from revtide.schema import KEY

VERSION = (*KEY, "last_update")
# About 19 hours of a document's versions are put in order by one task.
TIME_BITS = 36


def merge_versions(versions: DataFrame) -> DataFrame:
    """One row per version: its latest poll (``polled``), its first, and its
    greatest body in the application's table (``present``)."""
    return versions.groupBy(*VERSION).agg(
        F.max("polled").alias("polled"), F.min("first_polled").alias("first_polled"), F.max("present").alias("present")
    )


def found_versions(valid: DataFrame, app_rows: DataFrame) -> DataFrame:
    """The versions in valid polled rows and in the application's table, not yet merged."""
    polls = valid.select(
        *VERSION, F.struct("polled_at", "record").alias("polled"), F.col("polled_at").alias("first_polled"),
        F.lit(None).cast("string").alias("present"),
    )
    null = lambda c: F.lit(None).cast(polls.schema[c].dataType).alias(c)
    rows = app_rows.where("last_update is not null")
    return polls.unionByName(rows.select(*VERSION, null("polled"), null("first_polled"), F.col("doc").alias("present")))


def comparable(value: Column) -> Column:
    """Text that is equal for equal JSON values. Only numbers with an exponent
    inside lists and objects differ from the same number without one."""
    number, exact = F.try_variant_get(value, "$", "double"), F.try_variant_get(value, "$", "decimal(38,12)")
    plain = F.when(exact.cast("double") == number, F.regexp_replace(exact.cast("string"), r"\.?0+$", ""))
    return F.when(F.schema_of_variant(value) == "DOUBLE", F.coalesce(plain, F.to_json(value))).otherwise(F.to_json(value))


def document_history(versions: DataFrame, app_rows: DataFrame) -> DataFrame:
    """Merged versions with their period of validity and their changed members.

    ``doc`` is the version's body without id and last_update, null if it is no JSON
    object. ``current`` marks the last version of documents that ``app_rows`` has.
    """
    body = F.when(F.col("polled").isNotNull(), F.col("polled.record")).otherwise(F.col("present"))
    docs = R.with_columns_once(
        versions.select(*VERSION, "first_polled", body.alias("_text")),
        _members=R.without_members(R.as_member_map("_text"), names=("id", "last_update")),
    )
    values = F.transform(F.map_entries("_members"), lambda e: F.struct(e["key"].alias("name"), comparable(e["value"]).alias("value")))
    docs = docs.select(
        *VERSION, "first_polled", R.to_json_text(F.col("_members")).alias("doc"),
        F.coalesce(values, F.array().cast("array<struct<name:string,value:string>>")).alias("values"),
        F.unix_micros("last_update").alias("_at"), (-F.unix_micros("last_update")).alias("_back"),
    )
    linked = positions(docs, list(KEY), ["_at"], F.shiftright("_at", TIME_BITS), "_n", carry=("values",))
    linked = positions(linked, list(KEY), ["_back"], F.shiftright("_back", TIME_BITS), "_m", carry=("last_update",))
    before = F.coalesce("prev_values", F.array().cast("array<struct<name:string,value:string>>"))
    differing = F.concat(F.array_except("values", before), F.array_except(before, "values"))
    there = app_rows.select(*KEY).distinct().withColumn("_there", F.lit(True))
    return linked.join(there, list(KEY), "left").select(
        *KEY, F.col("last_update").alias("valid_from"), F.col("prev_last_update").alias("valid_to"), "first_polled",
        (F.col("_there").isNotNull() & F.col("prev_last_update").isNull()).alias("current"),
        F.array_sort(F.array_distinct(F.transform(differing, lambda d: d["name"]))).alias("changed"), "doc",
    )
