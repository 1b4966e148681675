"""Compare a Spark result with the same result from DuckDB SQL."""

import math

import duckdb
import numpy as np
import pandas as pd

from occulake.sources.tables import INPUT_TABLES


def duckdb_result(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        con.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')"
        )
    return con.execute(sql).fetchdf()


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(v.tolist())
    if isinstance(v, list):
        return tuple(v)
    return v


def _rows(df: pd.DataFrame, columns):
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm_value(x) for x in rec))
    return out


def _sort_key(row):
    return tuple((x is None, str(round(x, 6)) if isinstance(x, float) else str(x)) for x in row)


def _close(a, b, rel=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
        except (TypeError, ValueError):
            return False
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def frames_match(spark_df, expected: pd.DataFrame, rel=1e-9):
    """Return (ok, message). Column names and row multisets must agree."""
    got_cols = list(spark_df.columns)
    exp_cols = list(expected.columns)
    if got_cols != exp_cols:
        return False, f"columns differ: {got_cols} vs {exp_cols}"
    got = spark_df.toPandas()
    g = sorted(_rows(got, got_cols), key=_sort_key)
    e = sorted(_rows(expected, exp_cols), key=_sort_key)
    if len(g) != len(e):
        return False, f"row counts differ: {len(g)} vs {len(e)}"
    for i, (rg, re_) in enumerate(zip(g, e)):
        for c, a, b in zip(got_cols, rg, re_):
            if not _close(a, b, rel):
                return False, f"row {i} column {c}: {a!r} vs {b!r}\n got {rg}\n exp {re_}"
    return True, "ok"
