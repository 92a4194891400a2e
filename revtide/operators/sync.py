"""Two-way sync between the gateway and a replica that was edited offline.

Both sides have a revision log. A document's winner is its greatest revision
in either log, so both sides agree on it without asking each other again, and
a stale revision that happens to be logged last changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revtide.functions import records as R
from revtide.functions.revisions import generation, mint_rev
from revtide.operators.apply import stripped_body
from revtide.operators.local import current_local_docs
from revtide.operators.lookup import known_pairs
from revtide.schema import KEY, NS


def winners(log: DataFrame) -> DataFrame:
    """Greatest well-formed revision of each KEY: generation, rev and last_update."""
    g = generation("rev")
    best = F.max(F.struct(g.alias("generation"), "rev", "last_update")).alias("w")
    return log.where(g.isNotNull()).groupBy(*KEY).agg(best).select(*KEY, "w.*")


def capture_on_winners(rows: DataFrame, won: DataFrame) -> DataFrame:
    """New revisions for application rows (one per KEY) that their winner doesn't know.

    These are rows without a winner, and rows with a change time other than
    the winner's. A document whose winner has the greatest generation there is
    gives none.
    """
    w = won.select(*KEY, F.col("generation").alias("_g"), F.col("rev").alias("_rev"), F.col("last_update").alias("_t"))
    changed = F.col("_rev").isNull() | (F.col("last_update").isNotNull() & ~F.col("last_update").eqNullSafe(F.col("_t")))
    new = rows.join(w, list(KEY), "left").where(changed)
    new = new.withColumn("generation", F.try_add(F.coalesce("_g", F.lit(0)), F.lit(1))).where("generation is not null")
    return new.select(
        *KEY, "generation", mint_rev("generation", *KEY, "_rev", F.unix_micros("last_update")).alias("rev"), "last_update"
    )


def agree(hub: DataFrame, captured: DataFrame, replica: DataFrame, rows: DataFrame, bodies: DataFrame) -> DataFrame:
    """The revision and body on which both sides settle for each KEY.

    ``hub`` and ``replica`` are the winners of the two logs, ``captured`` the
    hub's new revisions, ``rows`` its application rows (one per KEY) and
    ``bodies`` the replica's (one per KEY and rev). ``origin`` is 'captured',
    'hub' or 'replica'. ``doc`` is null for a deleted document, and for a
    revision of the hub whose application row is gone.
    """
    of = lambda side, rank, name: side.select(*KEY, F.struct("generation", "rev", F.lit(rank).alias("rank"), F.lit(name).alias("origin")).alias("v"))
    # A revision that both sides have counts as the hub's.
    all_three = of(captured, 2, "captured").unionByName(of(hub, 1, "hub")).unionByName(of(replica, 0, "replica"))
    best = all_three.groupBy(*KEY).agg(F.max("v").alias("v")).select(*KEY, "v.rev", "v.generation", "v.origin")
    j = best.join(rows.select(*KEY, F.col("doc").alias("_row")), list(KEY), "left").join(
        bodies.select(*KEY, "rev", F.col("doc").alias("_body")), [*KEY, "rev"], "left"
    )
    doc = F.when(F.col("origin") == "replica", F.col("_body")).otherwise(stripped_body("_row"))
    return j.select(*KEY, "rev", "generation", "origin", doc.alias("doc"))


def lacking(entries: DataFrame, log: DataFrame) -> DataFrame:
    """``entries`` whose (KEY, rev) is not in ``log``."""
    return entries.join(known_pairs(entries, log), [*KEY, "rev"], "left_anti")


def same_json(a: str, b: str) -> F.Column:
    """True when two JSON texts have equal values, or both are null."""
    plain = lambda c: F.coalesce(F.to_json(F.try_parse_json(c)), F.col(c))
    return plain(a).eqNullSafe(plain(b))


def sync_positions(localdocs: DataFrame, name: str) -> DataFrame:
    """Per namespace, how far the last sync came: ``last_seq`` in the feed, and
    the greatest global_seq of either log, ``hub_end`` and ``replica_end``."""
    saved = current_local_docs(localdocs.where(F.col("id") == name)).withColumn("_v", R.parse("doc"))
    return saved.select(
        *NS, F.col("rev").alias("position_rev"), F.col("generation").alias("position_generation"),
        *[F.try_variant_get("_v", f"$.{k}", "bigint").alias(k) for k in ("last_seq", "hub_end", "replica_end")],
    )


def entries_after(log: DataFrame, positions: DataFrame, end: str) -> DataFrame:
    """Log rows that came after the last sync."""
    p = positions.select(*NS, F.col(end).alias("_end"))
    return log.join(p, list(NS), "left").where("_end is null or global_seq > _end").drop("_end")


def position_documents(lengths: DataFrame, positions: DataFrame, name: str, hub_end: int, replica_end: int) -> DataFrame:
    """New local documents for the namespaces (appid, dbname, last_seq) whose
    feed grew since ``positions``."""
    j = lengths.join(positions.withColumnRenamed("last_seq", "_old"), list(NS), "left").where("_old is null or _old != last_seq")
    j = j.withColumn("generation", F.try_add(F.coalesce("position_generation", F.lit(0)), F.lit(1))).where("generation is not null")
    doc = F.to_json(F.struct("last_seq", F.lit(hub_end).alias("hub_end"), F.lit(replica_end).alias("replica_end")))
    return j.select(
        *NS, F.lit(name).alias("id"), mint_rev("generation", *NS, F.lit(name), "position_rev", "last_seq").alias("rev"), doc.alias("doc")
    )
