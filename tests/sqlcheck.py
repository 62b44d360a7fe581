"""Run reference SQL in DuckDB over Parquet tables and compare with a Spark result."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb


def duck(base_dir: str, tables: list[str]):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        path = os.path.join(base_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v)
    if isinstance(v, float):
        return ("f", None) if math.isnan(v) else ("f", round(v, 6))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, bytes | bytearray):
        return ("b", bytes(v))
    if v is None:
        return ("n", None)
    if isinstance(v, bool):
        return ("o", v)
    if isinstance(v, int):
        return ("i", v)
    return ("s", v)


def rows_of_duck(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return sorted(tuple(_norm(r[i]) for i in idx) for r in rel.fetchall())


def rows_of_spark(df, columns):
    return sorted(tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect())
