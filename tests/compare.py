"""Compare a Spark result with the same SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = ("categories", "products", "reviews", "shop_pages", "case_feed", "region_stats", "facility_counts",
          "dose_counts", "stopword_lists", "embeddings")


def duck_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return rel.fetchall(), cols


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def same_rows(df, rows, cols) -> tuple[bool, str]:
    got = Counter(tuple(_norm(r[c]) for c in cols) for r in df.collect())
    want = Counter(tuple(_norm(x) for x in r) for r in rows)
    if got == want:
        return True, ""
    return False, f"extra {list((got - want).items())[:3]} missing {list((want - got).items())[:3]}"
