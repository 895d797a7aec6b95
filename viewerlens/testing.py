"""Compare a Spark result with reference SQL run in DuckDB over the same Parquet tables.

Used by the test suite; DuckDB is imported lazily so the library needs it only here.
"""

from __future__ import annotations

import datetime as dt
import math
import os

import pandas as pd
from pyspark.sql import DataFrame

TABLES = ("stream_peeks", "channels", "games", "game_genres", "title_sets")


def duckdb_frame(base_dir: str, sql: str) -> pd.DataFrame:
    import duckdb
    con = duckdb.connect()
    # One thread fixes the order of floating-point sums, so a subquery the SQL
    # evaluates twice (scores and their tier edges) yields identical doubles and
    # a score tied with an edge falls on the same side every run.
    con.execute("SET threads = 1")
    for name in TABLES:
        path = os.path.join(base_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if v is pd.NaT:
        return None
    return v


def _key(row):
    out = []
    for x in row:
        if x is None:
            out.append((2, 0.0, ""))
        elif isinstance(x, (int, float)):
            out.append((0, round(float(x), 6), ""))
        else:
            out.append((1, 0.0, str(x)))
    return tuple(out)


def rows_of_spark(df: DataFrame, columns: list[str]) -> list[tuple]:
    return [tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def rows_of_pandas(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (not isinstance(x, (list, tuple)) and pd.isna(x)) else x) for x in rec))
    return out


def _close(a, b, rel=1e-9, abs_tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            fa, fb = float(a), float(b)
        except (TypeError, ValueError):
            return False
        if math.isinf(fa) or math.isinf(fb):
            return fa == fb
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=abs_tol)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        da = a if isinstance(a, dt.datetime) else dt.datetime(a.year, a.month, a.day)
        db = b if isinstance(b, dt.datetime) else dt.datetime(b.year, b.month, b.day)
        return da == db
    return a == b


def assert_same_rows(spark_df: DataFrame, expected: pd.DataFrame, columns: list[str] | None = None) -> None:
    """Multiset equality of rows, doubles compared to a relative 1e-9."""
    cols = columns or spark_df.columns
    missing = [c for c in cols if c not in expected.columns]
    assert not missing, f"reference lacks columns {missing}"
    got = sorted(rows_of_spark(spark_df, cols), key=_key)
    exp = sorted(rows_of_pandas(expected, cols), key=_key)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    for g, e in zip(got, exp):
        for c, a, b in zip(cols, g, e):
            assert _close(a, b), f"column {c}: {a!r} != {b!r}\n got row {g}\n want row {e}"
