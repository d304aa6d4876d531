"""Compare a Spark result with a DuckDB statement over the same raw tables."""

from __future__ import annotations

import datetime
import math
import os
from collections import Counter

import duckdb

FEEDS = ("od_hourly", "station_hourly", "od_fixes", "stations", "fares", "holidays", "delivery_plan")


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.9g}")
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of_spark(df) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in df.collect())


def duckdb_rows(data_dir: str, sql: str, columns: list[str]) -> Counter:
    con = duckdb.connect()
    for name in FEEDS:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    names = [c for c in rel.columns]
    picked = rel.select(*[f'"{c}"' for c in columns]) if names != columns else rel
    out = Counter(tuple(_norm(v) for v in row) for row in picked.fetchall())
    con.close()
    return out


def assert_same(df, data_dir: str, sql: str) -> None:
    columns = df.columns
    got = rows_of_spark(df)
    want = duckdb_rows(data_dir, sql, columns)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:3]}, extra e.g. {list(extra)[:3]}"
    )
