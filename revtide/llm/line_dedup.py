"""Boilerplate lines by their frequency on a site.

A line's ratio is the share of the site's different pages that contain it. Lines above
the limit (menus, notices, footers) are dropped from every page of that site
and stay on sites where they are rare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revtide.llm.site_lines import line_key, shared_lines
from revtide.llm.tables import Scratch, free_name

MAX_RATIO = 0.01
MIN_PAGES = 5

# Most shared lines of all sites that are broadcast, at 8 bytes each; and parts
# into which a site's pages are dealt beyond that.
BROADCAST_LINES = 2_000_000
SITE_SHARES = 64


def drop_boilerplate(docs: DataFrame, max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES) -> DataFrame:
    """``docs`` with boilerplate lines cut out of ``text``, and three more
    columns: n_lines, n_dropped and text_before.

    ``source`` names a document's site. Lines are separated by \\n and compared
    without case and extra blanks. A line is boilerplate if at least
    ``min_pages`` pages and more than ``max_ratio`` of the site's pages have
    it; several copies on one page count once, and so do copies of a page.
    Lines without words stay. Documents with a null source or text are returned
    as they are; null text has no lines.
    """
    lines = F.split("text", "\n")
    found = Scratch(docs.sparkSession, "line-dedup").store(shared_lines(
        docs.select("source", F.transform(lines, line_key).alias("line_keys")), min_pages, max_ratio
    ))
    site, share, shared = (free_name(docs, name) for name in ("site", "site_share", "shared_lines"))
    # Few lines are shared, so they usually fit a broadcast. Else each site is
    # split, because one may have a large part of all pages.
    small = (found.agg(F.sum(F.size("shared"))).first()[0] or 0) <= BROADCAST_LINES
    shares = 1 if small else SITE_SHARES
    found = found.select(
        F.col("source").alias(site), F.explode(F.sequence(F.lit(0), F.lit(shares - 1))).alias(share), F.col("shared").alias(shared)
    )
    pages = docs.withColumn(share, F.pmod(F.xxhash64("text"), F.lit(shares)).cast("int"))
    same = (pages["source"] == found[site]) & (pages[share] == found[share])
    joined = pages.join(F.broadcast(found) if small else found, same, "left")
    kept = F.filter(lines, lambda x: ~F.coalesce(F.array_contains(found[shared], line_key(x)), F.lit(False)))
    left = free_name(joined, "kept_lines")
    out = joined.withColumn(left, F.when(found[shared].isNotNull(), kept))
    cut = F.coalesce(F.size(lines) - F.size(left), F.lit(0))
    return out.select(
        *[F.col(c) for c in docs.columns if c not in ("text", "n_lines", "n_dropped", "text_before")],
        F.when(cut > 0, F.array_join(left, "\n")).otherwise(F.col("text")).alias("text"),
        F.when(F.col("text").isNull(), 0).otherwise(F.size(lines)).alias("n_lines"),
        F.when(F.col("text").isNull(), 0).otherwise(cut).alias("n_dropped"),
        F.col("text").alias("text_before"),
    )
