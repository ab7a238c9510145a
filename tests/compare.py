"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
from pyspark.sql import DataFrame

TABLES = ["film_extracts", "listing_pages", "detail_responses", "detail_backfill", "genre_list", "country_list",
          "language_list"]


def duck(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, decimal.Decimal):
        return ("f", float(v))
    if isinstance(v, float):
        return ("nan",) if math.isnan(v) else ("f", v)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if v is None:
        return ("null",)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("f", float(v)) if abs(v) < 2 ** 53 else ("i", v)
    return ("s", str(v))


def _close(a, b, rel: float) -> bool:
    if a[0] == "f" and b[0] == "f":
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=1e-12)
    if a[0] == "l" and b[0] == "l":
        return len(a[1]) == len(b[1]) and all(_close(x, y, rel) for x, y in zip(a[1], b[1]))
    return a == b


def _key(row):
    return repr(tuple((x[0], round(x[1], 6)) if x[0] == "f" else x for x in row))


def assert_same(df: DataFrame, folder: str, sql: str, rel: float = 1e-9,
                ordered: bool = False) -> None:
    cols, expected = duck(folder, sql)
    got = [tuple(r) for r in df.collect()]
    assert df.columns == cols, f"columns differ: {df.columns} != {cols}"
    assert len(got) == len(expected), f"row count {len(got)} != {len(expected)}"
    g = [tuple(_norm(v) for v in r) for r in got]
    e = [tuple(_norm(v) for v in r) for r in expected]
    if not ordered:
        g, e = sorted(g, key=_key), sorted(e, key=_key)
    for a, b in zip(g, e):
        assert all(_close(x, y, rel) for x, y in zip(a, b)), f"row differs:\n{a}\n{b}"
