"""Multiset comparison of Spark results with rows from another engine."""

from __future__ import annotations

import datetime
import math
from collections import Counter

import duckdb


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) if abs(v) < 1e6 else float(f"{v:.12e}")
    if isinstance(v, datetime.datetime):
        return v.astimezone(datetime.timezone.utc)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def duckdb_rows(sql: str, data_dir: str, tables=("buildings", "reviews", "song_texts", "song_pickles")):
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def assert_same_rows(spark_df, expected_rows, expected_names=None):
    got_names = spark_df.columns
    if expected_names is not None:
        assert list(got_names) == list(expected_names), (got_names, expected_names)
    got = normalise(tuple(r) for r in spark_df.collect())
    want = normalise(expected_rows)
    missing = want - got
    extra = got - want
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
