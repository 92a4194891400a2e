"""Plans and results of the paths taken when key sets don't fit a broadcast."""

from __future__ import annotations

import pytest

from revtide.operators import joins


def test_long_texts_do_not_fit(spark):
    df = spark.createDataFrame([("x" * 1000,), (None,)], "id string")
    assert joins.fits(df) and not joins.fits(df, max_bytes=999) and not joins.fits(df, max_rows=1)


def test_a_large_batch_is_dealt_over_tasks(spark):
    """A replication round is one batch with every document."""
    from revtide.operators import apply as P

    rows = spark.range(5000).selectExpr(
        "'a' AS appid", "'d' AS dbname", "id div 1000000 AS session_id", "cast(id div 1000000 AS int) AS request_no", "id AS pos", "timestamp'2025-01-01' AS received_at",
        "concat('m/', id) AS id", "'1-a' AS rev", "1L AS generation", "false AS deleted", "'{}' AS doc",
    )
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        got = P.batch_revisions(rows).selectExpr("spark_partition_id() AS p").groupBy("p").count().collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sum(r["count"] for r in got) == 5000 and max(r["count"] for r in got) < 2500
