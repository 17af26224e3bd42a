"""Row-for-row comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb
import pandas as pd

TABLES = ("telemetry", "errors", "maint", "failures", "machines", "predictions", "scoring_requests")


def duck_result(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        p = Path(data_dir) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6) + 0.0
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows(df: pd.DataFrame) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in df.itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def diff(spark_df, data_dir: str, sql: str, limit: int = 5) -> str | None:
    """None when equal; else a short description of the first differences."""
    s = spark_df.toPandas()
    d = duck_result(data_dir, sql)
    if list(s.columns) != list(d.columns):
        return f"columns differ: {list(s.columns)} vs {list(d.columns)}"
    rs, rd = rows(s), rows(d)
    if len(rs) != len(rd):
        return f"row counts differ: spark {len(rs)} vs duckdb {len(rd)}"
    bad = [(a, b) for a, b in zip(rs, rd) if a != b]
    if bad:
        return f"{len(bad)} rows differ, e.g. {bad[:limit]}"
    return None
