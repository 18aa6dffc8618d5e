"""Compare a Spark result with a DuckDB reference result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

SOURCE_TABLES = ("case_series", "series_updates", "report_files", "country_facts")


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6) if abs(v) < 1e6 else float(f"{v:.9g}")
    if isinstance(v, bool):
        return v
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__), x if x is not None else 0) for x in row)


def rows_of(records) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in records), key=_key)


def close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            fa, fb = float(a), float(b)
        except (TypeError, ValueError):
            return False
        return math.isclose(fa, fb, rel_tol=1e-6, abs_tol=1e-6)
    return a == b


def compare(spark_df, con, sql: str) -> tuple[bool, str]:
    """True when both sides hold the same rows (column order as in Spark)."""
    cols = spark_df.columns
    got = rows_of(spark_df.collect())
    ref_df = con.execute(sql).df()
    missing = [c for c in cols if c not in ref_df.columns]
    if missing:
        return False, f"reference lacks columns {missing}"
    ref = rows_of(ref_df[cols].itertuples(index=False, name=None))
    if len(got) != len(ref):
        return False, f"row counts differ: spark {len(got)} vs reference {len(ref)}"
    for g, r in zip(got, ref):
        if len(g) != len(r) or not all(close(x, y) for x, y in zip(g, r)):
            return False, f"first difference: spark {g} vs reference {r}"
    return True, f"{len(got)} rows agree"
