"""Revisions are text ``<generation>-<suffix>``.

The generation is the text before the first '-' when it is ASCII digits only
and fits a signed 64-bit integer; leading zeros are allowed. Any other
revision is malformed. Revisions are ordered by (generation, rev), with rev
compared as binary text, so '10-a' is greater than '9-z'.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def rev_prefix(rev="rev") -> Column:
    """The text before the first '-', or the whole revision without one."""
    return F.substring_index(_c(rev), "-", 1)


def generation(rev="rev") -> Column:
    """Numeric generation of a revision; null when malformed."""
    p = rev_prefix(rev)
    return F.when(p.rlike("^[0-9]+$"), p.try_cast("bigint"))


def mint_rev(gen, *parts) -> Column:
    """A new revision of generation ``gen`` with a deterministic suffix.

    The suffix is the MD5 of the given parts (the document key, its parent
    revision and a time or body), so a rerun of the same step mints the same
    revision, and different parents or times give different revisions.
    """
    text = F.concat_ws("|", *[F.coalesce(_c(p).cast("string"), F.lit("")) for p in parts])
    return F.concat(_c(gen).cast("string"), F.lit("-"), F.md5(text))
