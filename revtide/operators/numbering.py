"""Dense 1-based positions within large groups without one task per group.

``row_number`` over a window partitioned by namespace would send a whole
namespace to one task, and one namespace can hold a large share of the log.
Instead rows are cut into buckets by a coarse key that follows the sort
order (for example the high bits of ``global_seq``). Rows are counted per
(group, bucket); a running sum over that small counts table gives each
bucket its offset; ``row_number`` then runs per (group, bucket) and the
offset is added. The last row of each bucket also links the first row of the
next bucket to its predecessor, so ``lag`` works across buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# 2**20 consecutive global_seq values per bucket: at most about a million
# rows per window task, whatever the size of the namespace.
SEQ_BUCKET_BITS = 20


def seq_bucket(col="global_seq", bits: int = SEQ_BUCKET_BITS) -> Column:
    """Bucket of a global_seq value: its high bits."""
    c = F.col(col) if isinstance(col, str) else col
    return F.shiftright(c, bits)


def with_sorted_part(df: DataFrame, order: list[str]) -> DataFrame:
    """Sort ``df`` into one part per shuffle partition and add its number,
    ``part``, which follows ``order``: a bucket for ``positions`` where no
    column gives a bounded number of them. Write the result before using it,
    since another run may cut the parts elsewhere."""
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(parts, *order).withColumn("part", F.spark_partition_id())


def positions(
    df: DataFrame,
    group: list[str],
    order: list[str],
    bucket: Column,
    name: str = "pos",
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Add ``name``: the 1-based rank of each row within ``group`` by ``order``.

    ``bucket`` must not decrease along ``order`` within a group. ``order``
    should make rows unique so that positions do not depend on partitioning.
    For every column in ``carry``, ``prev_<column>`` holds the value of the
    row just before within the group (null for the first).
    """
    b = "_bucket"
    d = df.withColumn(b, bucket)
    last = F.max(
        F.struct(
            *[F.col(o).alias(f"o{i}") for i, o in enumerate(order)],
            *[F.col(c).alias(f"c_{c}") for c in carry],
        )
    )
    counts = d.groupBy(*group, b).agg(F.count(F.lit(1)).alias("_n"), last.alias("_last"))
    wc = Window.partitionBy(*group).orderBy(b)
    offsets = counts.select(
        *group,
        b,
        F.coalesce(
            F.sum("_n").over(wc.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
        F.lag("_last").over(wc).alias("_prev_last"),
    )
    j = d.join(offsets, [*group, b])
    wb = Window.partitionBy(*group, b).orderBy(*order)
    rn = F.row_number().over(wb)
    out = j.withColumn("_rn", rn).withColumn(name, (F.col("_rn") + F.col("_offset")).cast("bigint"))
    for c in carry:
        out = out.withColumn(
            f"prev_{c}",
            F.when(F.col("_rn") == 1, F.col("_prev_last")[f"c_{c}"]).otherwise(F.lag(c).over(wb)),
        )
    return out.drop(b, "_offset", "_prev_last", "_rn")


def prior_max(
    df: DataFrame,
    group: list[str],
    order: list[str],
    value: str,
    bucket: Column,
    name: str,
) -> DataFrame:
    """Add ``name``: the greatest ``value`` among rows strictly before each row
    within ``group`` by ``order`` (null for the first row).

    Uses the same bucketing as ``positions``: a running maximum inside each
    (group, bucket) window, and the maximum of all earlier buckets from a
    small per-bucket table.
    """
    b = "_bucket"
    d = df.withColumn(b, bucket)
    per_bucket = d.groupBy(*group, b).agg(F.max(value).alias("_bmax"))
    wc = Window.partitionBy(*group).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    before = per_bucket.select(*group, b, F.max("_bmax").over(wc).alias("_before"))
    wb = Window.partitionBy(*group, b).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    j = d.join(before, [*group, b])
    inside = F.max(value).over(wb)
    best = F.when(inside.isNull(), F.col("_before")).when(
        F.col("_before").isNull(), inside
    ).otherwise(F.greatest(inside, F.col("_before")))
    return j.withColumn(name, best).drop(b, "_before")


def as_of(
    left: DataFrame,
    right: DataFrame,
    group: list[str],
    left_pos: str,
    right_pos: str,
    value: str,
    name: str,
    bits: int,
) -> DataFrame:
    """For each left row, ``struct(pos, value)`` of the right row of the same
    group with the greatest position at or before the left row's position;
    null when there is none. Left rows are kept as they are, repeats included.

    Both sides are cut into buckets by ``position >> bits``. Left and right
    rows of one bucket are merged and scanned in position order; a left row
    whose bucket holds no earlier right row takes the last right row of the
    nearest earlier bucket from a small per-bucket table. No pairs are formed.
    """
    lcols = left.columns
    b = "_bucket"
    r = right.select(
        *group,
        F.shiftright(F.col(right_pos), bits).alias(b),
        F.col(right_pos).alias("_p"),
        F.lit(0).alias("_side"),
        F.struct(F.col(right_pos).alias("pos"), F.col(value).alias("value")).alias("_hit"),
        F.lit(None).cast(T.StructType([T.StructField(c, left.schema[c].dataType) for c in lcols])).alias("_row"),
    ).where(F.col("_p").isNotNull())
    lp = F.col(left_pos)
    lft = left.select(
        *group,
        F.shiftright(lp, bits).alias(b),
        lp.alias("_p"),
        F.lit(1).alias("_side"),
        F.lit(None).cast(r.schema["_hit"].dataType).alias("_hit"),
        F.struct(*[F.col(c) for c in lcols]).alias("_row"),
    )
    buckets = (
        r.groupBy(*group, b).agg(F.max("_hit").alias("_last"))
        .unionByName(lft.select(*group, b).distinct().withColumn("_last", F.lit(None).cast(r.schema["_hit"].dataType)))
        .groupBy(*group, b).agg(F.max("_last").alias("_last"))
    )
    wc = Window.partitionBy(*group).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    before = buckets.select(*group, b, F.max("_last").over(wc).alias("_before"))
    merged = r.unionByName(lft)
    wb = Window.partitionBy(*group, b).orderBy("_p", "_side").rowsBetween(Window.unboundedPreceding, 0)
    scanned = merged.withColumn("_inside", F.max("_hit").over(wb)).where(F.col("_side") == 1)
    out = scanned.join(before, [*group, b], "left").select(
        "_row.*", F.coalesce("_inside", "_before").alias(name)
    )
    return out


def positions_between(
    df: DataFrame,
    group: list[str],
    order: list[str],
    bucket: Column,
    lo: int,
    hi: int,
    name: str = "pos",
) -> DataFrame:
    """Rows whose position (as ``positions`` gives it) lies in [lo, hi],
    with that position.

    Only the buckets whose range of positions meets [lo, hi] are ranked;
    the others are filtered out while the input is scanned, using the small
    table of per-bucket counts.
    """
    from revtide.operators.joins import fits

    b = "_bucket"
    d = df.withColumn(b, bucket)
    counts = d.groupBy(*group, b).agg(F.count(F.lit(1)).alias("_n"))
    wc = Window.partitionBy(*group).orderBy(b)
    offsets = counts.select(
        *group, b,
        F.coalesce(F.sum("_n").over(wc.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
        "_n",
    )
    wanted = offsets.where((F.col("_offset") < hi) & (F.col("_offset") + F.col("_n") >= lo)).drop("_n")
    if fits(wanted):
        wanted = F.broadcast(wanted)
    j = d.join(wanted, [*group, b])
    wb = Window.partitionBy(*group, b).orderBy(*order)
    out = j.withColumn(name, (F.row_number().over(wb) + F.col("_offset")).cast("bigint"))
    return out.where(F.col(name).between(lo, hi)).drop(b, "_offset")


def positions_within(
    df: DataFrame,
    group: list[str],
    order: list[str],
    bucket: Column,
    bounds: DataFrame,
    name: str = "pos",
) -> DataFrame:
    """Rows of the buckets that meet a wanted range of positions, with their
    positions (as ``positions`` gives them).

    ``bounds`` holds ``group`` columns with ``lo`` and ``hi`` (several
    ranges per group are allowed). Buckets outside every range are filtered
    out while ``df`` is scanned; rows of kept buckets may lie outside the
    ranges, so callers still filter by position.
    """
    from revtide.operators.joins import fits

    b = "_bucket"
    d = df.withColumn(b, bucket)
    counts = d.groupBy(*group, b).agg(F.count(F.lit(1)).alias("_n"))
    wc = Window.partitionBy(*group).orderBy(b)
    offsets = counts.select(
        *group, b, "_n",
        F.coalesce(F.sum("_n").over(wc.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
    )
    meets = (F.col("_offset") < F.col("hi")) & (F.col("_offset") + F.col("_n") >= F.col("lo"))
    wanted = offsets.join(bounds, group).where(meets).select(*group, b, "_offset").distinct()
    if fits(wanted):
        wanted = F.broadcast(wanted)
    j = d.join(wanted, [*group, b])
    wb = Window.partitionBy(*group, b).orderBy(*order)
    out = j.withColumn(name, (F.row_number().over(wb) + F.col("_offset")).cast("bigint"))
    return out.drop(b, "_offset")
