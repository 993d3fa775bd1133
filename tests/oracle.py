"""Compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as _dt
import math
import os
from pathlib import Path

import duckdb
import pandas as pd

SQL_DIR = Path(__file__).resolve().parent.parent / "reelrank" / "plans" / "sql"
TABLES = ["movies", "ratings", "movie_lines", "rating_lines", "searches", "archives", "vote_arrivals"]


def sql_text(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def duckdb_result(base_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _num(v: float):
    if math.isnan(v):
        return (0, "")
    if v.is_integer():
        return (1, int(v))
    return (1, round(v, 9))


def _norm(v):
    if v is None or v is pd.NA:
        return (0, "")
    if isinstance(v, bool):
        return (4, str(v))
    if hasattr(v, "item") and not isinstance(v, (pd.Timestamp,)):
        v = v.item()
    if isinstance(v, bool):
        return (4, str(v))
    if isinstance(v, (int, float)):
        return _num(float(v)) if isinstance(v, float) else (1, v)
    if isinstance(v, _dt.date) and not isinstance(v, _dt.datetime):
        return (2, pd.Timestamp(v).value)
    if isinstance(v, _dt.datetime) and not isinstance(v, pd.Timestamp):
        v = pd.Timestamp(v)
    if isinstance(v, pd.Timestamp):
        return (2, v.tz_convert("UTC").value if v.tzinfo else v.value)
    return (3, str(v))


def bag(df: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_norm(v) if not (v is pd.NaT) else (0, "") for v in row)
            for row in df.itertuples(index=False, name=None)]
    return sorted(rows)


def assert_same_bag(spark_df, expected: pd.DataFrame) -> None:
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    g, e = bag(got), bag(expected[list(got.columns)])
    assert len(g) == len(e), f"row count {len(g)} != {len(e)}"
    for a, b in zip(g, e):
        assert a == b, f"first difference: {a} != {b}"
