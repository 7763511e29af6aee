"""Helpers to compare a Spark result with a DuckDB reference query."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ("bars", "bars_wide", "trades", "instruments", "venues", "signal_feed", "stores",
          "sales_orders")


def duckdb_frame(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    """Plain Python value: NULL-like to None, dates and timestamps to ISO text."""
    import datetime as dt

    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        if v.time() == dt.time(0):
            v = v.date()
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if type(v).__name__ == "Decimal":
        return float(v)
    if hasattr(v, "item"):
        return v.item()
    return v


def _close(a, b, rel: float, money: float) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return abs(a - b) <= max(rel * max(abs(a), abs(b)), money)
    return str(a) == str(b)


def mismatches(spark_df, expected: pd.DataFrame, keys: list[str], rel: float = 1e-6,
               money: float = 1e-9, limit: int = 5) -> list[str]:
    """Differences between a Spark DataFrame and the expected pandas frame, keyed by ``keys``."""
    got = spark_df.toPandas()
    cols = list(got.columns)
    problems = []
    if sorted(cols) != sorted(expected.columns):
        return [f"columns differ: {cols} vs {list(expected.columns)}"]
    key = lambda df: [tuple(str(_norm(x)) for x in row) for row in df[keys].itertuples(index=False)]
    g = dict(zip(key(got), got[cols].itertuples(index=False)))
    e = dict(zip(key(expected), expected[cols].itertuples(index=False)))
    if len(g) != len(got):
        problems.append(f"duplicate keys in result: {len(got) - len(g)}")
    missing, extra = set(e) - set(g), set(g) - set(e)
    if missing:
        problems.append(f"{len(missing)} expected keys missing, e.g. {sorted(missing)[:3]}")
    if extra:
        problems.append(f"{len(extra)} unexpected keys, e.g. {sorted(extra)[:3]}")
    bad = 0
    for k in set(g) & set(e):
        for c, a, b in zip(cols, g[k], e[k]):
            if not _close(a, b, rel, money):
                bad += 1
                if bad <= limit:
                    problems.append(f"{k} {c}: got {a!r}, expected {b!r}")
    if bad > limit:
        problems.append(f"... {bad} value differences in total")
    return problems
