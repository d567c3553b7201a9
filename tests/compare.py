"""Order-insensitive comparison of a Spark result with DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import math
import os
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

TABLES = ["questions", "answers", "post_history", "comments", "votes", "users", "badges",
          "post_links", "tag_catalog", "vote_casts"]

PLANS = Path(__file__).resolve().parents[1] / "qalens" / "plans"


def reference_sql(name: str) -> str:
    return (PLANS / f"{name}.sql").read_text()


def duckdb_rows(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return ("f", "nan")
        return ("f", round(v, 9) + 0.0)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("f", float(v)) if abs(v) < 2 ** 53 else ("i", v)
    if hasattr(v, "asDict"):
        return ("r", tuple(_norm(x) for x in v))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if v is None:
        return ("n", "")
    return ("s", str(v))


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    return df.columns, [tuple(r) for r in rows]


def assert_same(df: DataFrame, sql: str, root: str) -> None:
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(sql, root)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    a = sorted(tuple(_norm(v) for v in r) for r in s_rows)
    b = sorted(tuple(_norm(v) for v in r) for r in d_rows)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} duckdb {len(b)}"
    for x, y in zip(a, b):
        assert x == y, f"first difference:\n spark  {x}\n duckdb {y}"
