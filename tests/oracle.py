"""Compare a Spark result with DuckDB SQL over the same parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, places) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, places)) for k, x in v.items()))
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-6, abs_tol=2e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def rows_of(df_rows, columns, places):
    return sorted((tuple(_norm(r[c], places) for c in columns) for r in df_rows), key=repr)


def compare(spark_df, sql: str, folder: str, places: int = 6):
    """Assert that the Spark DataFrame and the SQL give the same rows."""
    columns = spark_df.columns
    got = rows_of([r.asDict() for r in spark_df.collect()], columns, places)
    con = duck(folder)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    exp_rows = [dict(zip(names, r)) for r in res.fetchall()]
    missing = [c for c in columns if c not in names]
    assert not missing, f"SQL lacks columns {missing}"
    want = rows_of(exp_rows, columns, places)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    bad = [(g, w) for g, w in zip(got, want) if not _close(g, w)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
