"""Compare a Spark query with DuckDB SQL over the same Parquet tables, as bags."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ("brand_pages", "fb_post_items", "ig_post_items", "fb_comment_items", "staged_fb_posts",
          "staged_fb_comments", "staged_ig_posts", "staged_ig_comments", "page_state", "seen_keys")


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def bag(rows) -> Counter:
    return Counter(tuple(norm(v) for v in r) for r in rows)


def compare(spark_df, sql: str, base_dir: str, ordered: bool = False) -> tuple[bool, str]:
    cols = spark_df.columns
    got = [tuple(r) for r in spark_df.collect()]
    con = duck(base_dir)
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    want = rel.fetchall()
    if [c.lower() for c in names] != [c.lower() for c in cols]:
        return False, f"columns differ: spark {cols} duckdb {names}"
    if ordered:
        g, w = [tuple(norm(v) for v in r) for r in got], [tuple(norm(v) for v in r) for r in want]
        if g != w:
            return False, f"order/rows differ: first spark {g[:3]} duckdb {w[:3]}"
        return True, "ok"
    bg, bw = bag(got), bag(want)
    if bg == bw:
        return True, "ok"
    only_s = list((bg - bw).elements())[:3]
    only_d = list((bw - bg).elements())[:3]
    return False, f"spark {len(got)} rows, duckdb {len(want)}; only spark {only_s}; only duckdb {only_d}"
