"""Run a plan and its DuckDB statement of the expected result on the same tables and compare rows as multisets."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
TABLES = ("ad_events", "ad_impressions", "feed_lines")


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def duck_rows(sql: str, base: str) -> tuple[list[str], Counter]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, Counter(tuple(_norm(v) for v in r) for r in cur.fetchall())
