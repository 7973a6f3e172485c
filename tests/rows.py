"""Compare a Spark result with DuckDB rows as multisets."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

PROJECT_TABLES = ("carriers", "feed", "tracking_responses", "open_book", "invocations")


def data_root(sf: str) -> str:
    """Folder of one scale of the test tables, under $TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in PROJECT_TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (0, "")
        return (1, round(v, 6))
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return (1, v.isoformat())
    if isinstance(v, dt.date):
        return (1, v.isoformat())
    if isinstance(v, (list, tuple)):
        return (1, tuple(_norm(x) for x in v))
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, bool):
        return (1, int(v))
    return (1, v)


def normalised_rows(rows, columns) -> list[tuple]:
    return sorted(tuple(_norm(r[c]) for c in columns) for r in rows)


def spark_rows(df) -> list[dict]:
    return [r.asDict() for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[dict], list[str]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()], cols


def diff(spark_df, con, sql: str, limit: int = 5) -> str | None:
    """None when the rows agree, else a short description of the difference."""
    srows = spark_rows(spark_df)
    drows, dcols = duck_rows(con, sql)
    scols = spark_df.columns
    if scols != dcols:
        return f"columns differ: spark {scols} vs sql {dcols}"
    a = normalised_rows(srows, scols)
    b = normalised_rows(drows, dcols)
    if a == b:
        return None
    from collections import Counter

    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return (
        f"{len(a)} spark rows vs {len(b)} sql rows; "
        f"only in spark: {only_a}; only in sql: {only_b}"
    )
