"""The change feed: pages of (seq, id, rev) entries per namespace.

Feed positions are dense, so a page is a range of positions. Serving many
requests at once is a range join; it is done as an equi-join on
(namespace, position bucket): each request lists the buckets its range
covers and meets only the log rows of those buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revtide.operators.joins import fits, only_registered
from revtide.operators.log import feed_lengths
from revtide.schema import DEFAULT_PAGE_LIMIT, NS

# 2**10 feed positions per bucket of the page join.
PAGE_BUCKET_BITS = 10


def effective_requests(requests: DataFrame) -> DataFrame:
    """since: null or negative counts as 0; page_limit: null counts as the default."""
    return requests.withColumn(
        "since", F.greatest(F.coalesce("since", F.lit(0)), F.lit(0)).cast("bigint")
    ).withColumn("page_limit", F.coalesce("page_limit", F.lit(DEFAULT_PAGE_LIMIT)).cast("int"))


def serve_pages(requests: DataFrame, numbered: DataFrame, lengths: DataFrame, bits: int = PAGE_BUCKET_BITS) -> DataFrame:
    """Entries seq in [since+1, since+page_limit] for every request row.

    ``requests`` must carry effective since and page_limit. A request whose
    page is empty gives one row with null seq, id and rev. last_seq is the
    greatest seq on the page, or since when it is empty.
    """
    r = requests.join(lengths, list(NS), "left").withColumn("_end", F.coalesce("last_seq", F.lit(0))).drop("last_seq")
    hi = F.least(F.try_add(F.col("since"), F.col("page_limit")), F.col("_end"))
    r = r.withColumn("_hi", hi)
    nonempty = (F.col("page_limit") > 0) & (F.col("since") < F.col("_end"))
    req_cols = [c for c in requests.columns]
    empty = r.where(~nonempty).select(
        *req_cols,
        F.lit(None).cast("bigint").alias("seq"),
        F.lit(None).cast("string").alias("id"),
        F.lit(None).cast("string").alias("rev"),
        F.col("since").alias("last_seq"),
    )
    full = r.where(nonempty)
    lo_b = F.shiftright(F.col("since"), bits)
    hi_b = F.shiftright(F.col("_hi") - 1, bits)
    exploded = full.withColumn("_bucket", F.explode(F.sequence(lo_b, hi_b)))
    log = numbered.select(*NS, "seq", "id", "rev").withColumn("_bucket", F.shiftright(F.col("seq") - 1, bits))
    if fits(exploded):
        exploded = F.broadcast(exploded)
    j = log.join(exploded, [*NS, "_bucket"])
    page = j.where((F.col("seq") > F.col("since")) & (F.col("seq") <= F.col("_hi"))).select(
        *req_cols, "seq", "id", "rev", F.col("_hi").alias("last_seq")
    )
    return page.unionByName(empty)


def serve_changes_feed(requests: DataFrame, numbered: DataFrame, app_dbs: DataFrame, lengths: DataFrame | None = None) -> DataFrame:
    """Every request's page. ``lengths`` (last_seq per namespace) defaults to
    the greatest position of ``numbered``; passing counts of the raw log
    avoids numbering it twice."""
    req = effective_requests(only_registered(requests, app_dbs))
    if lengths is None:
        lengths = numbered.groupBy(*NS).agg(F.max("seq").alias("last_seq"))
    out = serve_pages(req, numbered, lengths)
    return out.select(
        "session_id", "requested_at", *NS, "since", "page_limit", "seq", "id", "rev", "last_seq"
    )


def requested_ranges(requests: DataFrame) -> DataFrame:
    """Per namespace, the span of feed positions the (effective) requests
    ask for: (appid, dbname, lo, hi)."""
    return requests.where(F.col("page_limit") > 0).groupBy(*NS).agg(
        F.min(F.col("since") + 1).alias("lo"),
        F.max(F.try_add(F.col("since"), F.col("page_limit"))).alias("hi"),
    )


def changes_page(app_dbs: DataFrame, numbered: DataFrame, since: int = 100, limit: int = 100) -> DataFrame:
    """One page after ``since`` for every registered namespace."""
    reg = app_dbs.select(*NS).distinct()
    page = numbered.where((F.col("seq") > since) & (F.col("seq") <= since + limit)).select(*NS, "seq", "id", "rev")
    j = reg.join(page, list(NS), "left")
    from pyspark.sql import Window

    w = Window.partitionBy(*NS)
    return j.select(
        *NS, "seq", "id", "rev",
        F.coalesce(F.max("seq").over(w), F.lit(since)).cast("bigint").alias("last_seq"),
    )


def catch_up(requests: DataFrame, log: DataFrame, app_dbs: DataFrame) -> DataFrame:
    """Paging from since to the end of the log, per request row.

    Positions are dense 1..last_seq, so the pages a client reads follow from
    its start, its page size and the namespace's last_seq.
    """
    req = effective_requests(only_registered(requests, app_dbs))
    j = req.join(feed_lengths(log), list(NS), "left").withColumn("_end", F.coalesce("last_seq", F.lit(0)))
    size = F.col("page_limit")
    entries = F.when(size > 0, F.greatest(F.col("_end") - F.col("since"), F.lit(0))).otherwise(F.lit(0))
    j = j.withColumn("entries", entries.cast("bigint"))
    pages = F.when(size > 0, F.ceil(F.col("entries") / size)).otherwise(F.lit(0))
    return j.select(
        "session_id", "requested_at", *NS,
        F.col("since").alias("start_seq"), "page_limit",
        pages.cast("bigint").alias("pages"), "entries",
        (F.col("since") + F.col("entries")).cast("bigint").alias("end_seq"),
    )
