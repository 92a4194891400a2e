"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import json
import math

import datetime

import duckdb
import numpy as np
import pandas as pd

TABLES = (
    "app_dbs", "revstore", "checkpoints", "localdocs", "app_updates", "app_rows", "bulk_docs",
    "revs_diff_requests", "bulk_get_requests", "all_docs_requests", "feed_requests",
)


def duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).df()


def _norm_value(v, json_cols=False):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        v = pd.Timestamp(v)
    if isinstance(v, datetime.datetime) and not isinstance(v, pd.Timestamp):
        v = pd.Timestamp(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        return tuple(_norm_value(x) for x in list(v))
    if json_cols and isinstance(v, str):
        return json.dumps(json.loads(v), sort_keys=True)
    if isinstance(v, bool):
        return bool(v)
    if hasattr(v, "item"):
        return v.item()
    return v


def normalize(df: pd.DataFrame, json_columns=()) -> list[tuple]:
    rows = []
    for rec in df.itertuples(index=False):
        rows.append(tuple(
            _norm_value(v, c in json_columns) if not (isinstance(v, float) and math.isnan(v)) and v is not pd.NaT else None
            for c, v in zip(df.columns, rec)
        ))
    return sorted(rows, key=lambda r: tuple("" if x is None else str(x) for x in r))


def spark_pandas(df) -> pd.DataFrame:
    rows = df.collect()
    return pd.DataFrame([r.asDict(recursive=True) for r in rows], columns=df.columns)


def assert_same(spark_df, folder: str, sql: str, json_columns=()):
    got = spark_pandas(spark_df)
    want = duck(folder, sql)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g, w = normalize(got, json_columns), normalize(want, json_columns)
    assert len(g) == len(w), f"{len(g)} rows, expected {len(w)}"
    for a, b in zip(g, w):
        assert a == b, f"\n got {a}\nwant {b}"
