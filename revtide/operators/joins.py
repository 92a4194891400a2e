"""Join helpers: size-checked broadcasts and semi-join reduction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revtide.schema import NS

# Most rows, and most bytes of text in them, that a join side may have to be
# broadcast explicitly.
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 128 << 20


def fits(df: DataFrame, max_rows: int | None = None, max_bytes: int | None = None) -> bool:
    """True when ``df`` is small enough to broadcast, by its rows and by the
    length of its text columns."""
    text = [F.coalesce(F.octet_length(c), F.lit(0)).cast("bigint") for c, kind in df.dtypes if kind == "string"]
    rows, size = df.agg(F.count("*"), F.sum(sum(text, F.lit(0).cast("bigint")))).first()
    return rows <= (BROADCAST_MAX_ROWS if max_rows is None else max_rows) and (size or 0) <= (
        BROADCAST_MAX_BYTES if max_bytes is None else max_bytes
    )


def small_distinct(df: DataFrame, cols: list[str], max_rows: int | None = None) -> DataFrame | None:
    """``df``'s distinct ``cols`` marked for broadcast, or None when too many.

    The check measures ``df`` before the distinct, which needs no shuffle and
    bounds the distinct rows from above.
    """
    if fits(df.select(*cols), max_rows):
        return F.broadcast(df.select(*cols).distinct())
    return None


def registry(app_dbs: DataFrame) -> DataFrame:
    """One row per registered namespace with its endpoint."""
    return app_dbs.groupBy(*NS).agg(F.max("endpoint").alias("endpoint"))


def registered(app_dbs: DataFrame) -> DataFrame:
    """Distinct registered namespaces, marked for broadcast when the registry
    passes the size check."""
    reg = small_distinct(app_dbs, list(NS))
    return reg if reg is not None else app_dbs.select(*NS).distinct()


def only_registered(df: DataFrame, app_dbs: DataFrame) -> DataFrame:
    """Rows of registered namespaces."""
    return df.join(registered(app_dbs), list(NS), "left_semi")


def with_registered_flag(df: DataFrame, app_dbs: DataFrame, name: str = "registered") -> DataFrame:
    """``df`` with a boolean column telling whether its namespace is registered."""
    reg = registered(app_dbs).withColumn(name, F.lit(True))
    return df.join(reg, list(NS), "left").withColumn(name, F.coalesce(F.col(name), F.lit(False)))


def restrict_to(big: DataFrame, keys: DataFrame, on: list[str]) -> DataFrame:
    """Rows of ``big`` whose ``on`` columns occur in ``keys``.

    When the distinct keys fit in a broadcast, ``big`` is filtered while it
    is scanned, with no shuffle; otherwise the semi join shuffles both sides.
    """
    k = small_distinct(keys, on)
    if k is not None:
        return big.join(k, on, "left_semi")
    return big.join(keys.select(*on).distinct(), on, "left_semi")


def narrow_to(big: DataFrame, keys: DataFrame, on: list[str]) -> DataFrame:
    """``big`` narrowed to the ``on`` values of ``keys`` when those fit in a
    broadcast, else ``big`` unchanged.

    For tables that are combined per key and then joined with the keys:
    narrowing first only saves work. Beyond the size limit rows are combined
    before they are shuffled, so that a document with a large share of them
    doesn't land in one task.
    """
    k = small_distinct(keys, on)
    return big.join(k, on, "left_semi") if k is not None else big
