"""Order-insensitive comparison of Spark results with DuckDB or pandas frames."""

import duckdb
import numpy as np
import pandas as pd


def duck(root, sql, tables=("click_events",)):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in tables:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.sql(sql).df()


def _scalar(v):
    if isinstance(v, (float, np.floating)) and np.isfinite(v) and float(v).is_integer() and abs(v) < 2**53:
        return str(int(v))
    if isinstance(v, (int, np.integer)) and not isinstance(v, bool):
        return str(int(v))
    return str(v)


def _norm(df):
    df = df.copy()
    for c in df.columns:
        if pd.api.types.is_datetime64_any_dtype(df[c]):
            s = df[c]
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            df[c] = s.astype("datetime64[us]").astype(str)
        elif df[c].dtype == object:
            df[c] = df[c].map(lambda v: repr(sorted(_scalar(x) for x in v)) if isinstance(v, (list, np.ndarray)) else v)
    df = df.astype(object).where(df.notna(), None).map(_scalar)
    return df.sort_values(list(df.columns)).reset_index(drop=True)


def assert_same(actual, expected):
    a, b = _norm(actual), _norm(expected)
    assert list(a.columns) == list(b.columns)
    assert len(a) == len(b), f"{len(a)} rows vs {len(b)}"
    bad = (a != b).any(axis=1)
    assert not bad.any(), f"{bad.sum()} rows differ:\n{a[bad].head()}\n{b[bad].head()}"
