"""Helpers to compare a Spark result with a DuckDB statement."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["trips", "participants", "profiles", "entry_survey", "manual_inputs", "processing_state",
          "device_entries", "label_options", "intensities", "survey_forms", "daily_metrics"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = f"{data_dir}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, datetime.datetime) and v.time() == datetime.time(0) and v.tzinfo is None:
        return v.date()
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, np.ndarray):
        return [_norm(x) for x in v.tolist()]
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if isinstance(v, dict):
        return {k: _norm(x) for k, x in v.items()}
    if hasattr(v, "item") and not isinstance(v, (list, dict, str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        return _norm(v.to_pydatetime())
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return [tuple(_norm(r[c]) for c in columns) for _, r in df.iterrows()]


def _key(row):
    return tuple((x is None, f"{x:.6g}" if isinstance(x, float) else str(x)) for x in row)


def same_rows(got: list[tuple], want: list[tuple], rel: float = 1e-9, abs_: float = 1e-6) -> str | None:
    """None when both lists hold the same rows (in any order), else a message."""
    if len(got) != len(want):
        return f"row count {len(got)} != {len(want)}"
    g = sorted(got, key=_key)
    w = sorted(want, key=_key)
    for a, b in zip(g, w):
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    if x is not y:
                        return f"{a} != {b}"
                elif not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_):
                    return f"{a} != {b}"
            elif x != y:
                return f"{a} != {b}"
    return None


def compare(spark_df, sql: str, data_dir: str, keys: list[str] | None = None) -> str | None:
    """Compare a Spark DataFrame with a DuckDB statement on its columns."""
    columns = spark_df.columns
    got = rows_of(spark_df.toPandas(), columns)
    want_df = duck(data_dir).sql(sql).df()
    missing = [c for c in columns if c not in want_df.columns]
    if missing:
        return f"statement lacks columns {missing}"
    want = rows_of(want_df, columns)
    return same_rows(got, want)
