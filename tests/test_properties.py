"""Laws the feed and the push keep on the test tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from revtide.operators import feed as FD
from revtide.operators.log import feed_lengths, sequence_log
from revtide.plans import replica_jobs


def test_pages_concatenate_to_the_log(spark, data_root):
    folder = f"{data_root}/sf0.01"
    log = spark.read.parquet(f"{folder}/revstore.parquet")
    numbered = sequence_log(log)
    lengths = feed_lengths(log)
    size = 37
    # One request per page a client reads from position 0 to the end.
    requests = lengths.select(
        "appid", "dbname",
        F.explode(F.sequence(F.lit(0), F.col("last_seq") - 1, F.lit(size))).alias("since"),
    ).select(
        F.lit(1).cast("bigint").alias("session_id"), F.current_timestamp().alias("requested_at"),
        "appid", "dbname", F.col("since").cast("bigint").alias("since"), F.lit(size).alias("page_limit"),
    )
    pages = FD.serve_pages(requests, numbered, lengths)
    got = sorted((r.appid, r.dbname, r.seq, r.id, r.rev) for r in pages.collect())
    want = sorted((r.appid, r.dbname, r.seq, r.id, r.rev) for r in numbered.collect())
    assert got == want


def test_catch_up_reads_to_the_end(spark, data_root):
    folder = f"{data_root}/sf0.01"
    rows = replica_jobs.catch_up_feed(spark, folder).collect()
    ends = {(r.appid, r.dbname): r.last_seq for r in feed_lengths(spark.read.parquet(f"{folder}/revstore.parquet")).collect()}
    for r in rows:
        end = ends.get((r.appid, r.dbname), 0)
        if r.page_limit > 0:
            assert r.entries == max(0, end - r.start_seq)
            assert r.end_seq == max(end, r.start_seq)
        else:
            assert (r.pages, r.entries, r.end_seq) == (0, 0, r.start_seq)
