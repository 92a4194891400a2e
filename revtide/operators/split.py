"""Separating replica-local keys from replicated document ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revtide.schema import LOCAL_PREFIX, NS


def split_local(requests: DataFrame, key: str = "key") -> DataFrame:
    """Requested keys marked local (with the id without its prefix) or replicated."""
    local = F.col(key).startswith(LOCAL_PREFIX)
    return requests.select(
        *NS, "session_id", key,
        F.when(local, "local").otherwise("replicated").alias("kind"),
        F.when(local, F.substring(F.col(key), len(LOCAL_PREFIX) + 1, 1 << 30)).alias("local_id"),
    )
