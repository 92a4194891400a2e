"""Which pushed writes an application refuses, over all batches at once.

A refused revision stays out of the log, so it can be pushed and refused again,
and what a batch finds in the log depends on earlier refusals. Still, most of it
follows from the pushes alone. A revision below the greatest generation that its
batch has of the document is always logged: it is lost or stale. The greatest
generation is reached too, unless its only revision is refused. So the generation
that the log holds before a batch is a running maximum. Only revisions of one
generation that compete in one batch must be taken in turn.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revtide.operators.apply import BATCH, batch_revisions, stored_generations, write_route
from revtide.operators.joins import restrict_to
from revtide.operators.lookup import known_pairs
from revtide.operators.numbering import prior_max
from revtide.schema import KEY


@F.udf("array<struct<rev: string, at: struct<micros: bigint, session_id: bigint, request_no: int>>>")
def _logged_in_turn(rivals):
    """When each of a document's revisions of one generation is logged, if it
    competes with others: in each batch all but the greatest new one are, and
    that one unless it is refused."""
    logged, won = {}, None
    for r in sorted(sorted(rivals, key=lambda r: r.rev.encode(), reverse=True), key=lambda r: tuple(r.at)):
        if r.rev in logged or (r.surely is not None and tuple(r.surely) < tuple(r.at)):
            continue
        if won == tuple(r.at) or not r.refusable:
            logged[r.rev] = r.at
        won = tuple(r.at)
    return list(logged.items())


def refused_writes(writes: DataFrame, log: DataFrame, answers: DataFrame, save) -> DataFrame:
    """The (batch, KEY, rev) of ``writes`` that would be applied, but are refused.

    ``answers`` and ``save`` are those of ``reconcile_answered``. Only documents
    with a refusal among their answers are looked at.
    """
    on = [*KEY, "rev"]
    no = save("refusals", answers.where(~F.col("accepted")).select(*on, "route").distinct())
    at = F.struct(F.unix_micros("batch_ts").alias("micros"), "session_id", "request_no")
    asked = batch_revisions(writes, restrict_to(writes, no, list(KEY))).select(
        *BATCH, *on, "generation", "batch_ts", at.alias("at"), write_route().alias("route")
    )
    asked = save("asked", asked.join(no.withColumn("_no", F.lit(True)), [*on, "route"], "left"))
    new = asked.join(known_pairs(asked, log), on, "left_anti")
    together = Window.partitionBy(*BATCH, *KEY)
    new = new.withColumn("_top", F.max("generation").over(together))
    new = new.withColumn("_greatest", F.col("generation") == F.col("_top")).withColumn(
        "_rivals", F.sum(F.col("_greatest").cast("int")).over(together)
    )
    alone = F.col("_greatest") & (F.col("_rivals") == 1) & F.col("_no").isNotNull()
    reached = new.groupBy(*BATCH, *KEY, "at", "batch_ts").agg(F.max(F.when(~alone, F.col("generation"))).alias("_reached"))
    reached = prior_max(reached, list(KEY), ["at"], "_reached", F.shiftright(F.unix_micros("batch_ts"), 36), name="_earlier")
    stored = stored_generations(asked, log).select(*KEY, "stored_generation")
    before = F.greatest("stored_generation", F.coalesce("_earlier", F.lit(0))).alias("_before")
    new = new.join(reached.join(stored, list(KEY)).select(*BATCH, *KEY, before), [*BATCH, *KEY])

    tops = F.col("_greatest") & (F.col("_before") <= F.col("generation"))
    new = new.withColumn("refusable", tops & F.col("_no").isNotNull())
    surely = F.min(F.when(~F.col("refusable"), F.col("at"))).over(Window.partitionBy(*on))
    new = save("judged", new.withColumn("surely", surely).where(tops))
    rivals = new.where("_rivals > 1").groupBy(*KEY, "generation").agg(
        F.collect_list(F.struct("at", "rev", "refusable", "surely")).alias("r")
    )
    in_turn = rivals.select(*KEY, F.inline(_logged_in_turn("r"))).withColumnRenamed("at", "_in_turn")
    first = F.least("surely", "_in_turn")
    open_ones = new.where("refusable").join(in_turn, on, "left")
    return open_ones.where(first.isNull() | (F.col("at") < first)).select(*BATCH, *on)
