"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = ("stop_log", "route_summary", "note_lines", "word_pairs", "zone_pairs")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().isoformat()
    if isinstance(v, int) and not isinstance(v, bool):
        return float(v) if abs(v) < 2**53 else v
    return v


def _exact_part(row):
    return tuple("<num>" if isinstance(x, float) else x for x in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b, strict=True))
    return a == b


def normalised(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: (repr(_exact_part(r)), repr(r)))


def diff(spark_df, folder: str, sql: str, limit: int = 5) -> str | None:
    """None when both results hold the same rows, up to order and a relative
    difference of 1e-6 in numbers."""
    cols, expected = duckdb_rows(folder, sql)
    got_cols = spark_df.columns
    if [c.lower() for c in cols] != [c.lower() for c in got_cols]:
        return f"columns differ: spark {got_cols} vs sql {cols}"
    got = normalised([tuple(r) for r in spark_df.collect()])
    exp = normalised(expected)
    if len(got) == len(exp) and all(_close(a, b) for a, b in zip(got, exp, strict=True)):
        return None
    gs, es = set(got), set(exp)
    only_spark = [r for r in got if r not in es][:limit]
    only_sql = [r for r in exp if r not in gs][:limit]
    return (
        f"rows differ: spark {len(got)} vs sql {len(exp)}; "
        f"only spark {only_spark}; only sql {only_sql}"
    )
