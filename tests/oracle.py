"""Compare a Spark job with DuckDB SQL over the same Parquet tables.

Rows are compared as sorted multisets; doubles to a relative tolerance,
arrays element by element.
"""

from __future__ import annotations

import glob
import math
import os

import duckdb


def duckdb_rows(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[:-8]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def _key(row):
    return tuple((x is None, str(_norm(x))) for x in row)


def close(a, b, rel=1e-6, abs_tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, (int, float)) and isinstance(b, (int, float)):
            if math.isnan(a) and math.isnan(b):
                return True
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
        return False
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(close(x, y, rel, abs_tol) for x, y in zip(a, b))
    if isinstance(a, (bytes, bytearray, memoryview)) or isinstance(b, (bytes, bytearray, memoryview)):
        return bytes(a) == bytes(b)
    return a == b


def compare(spark_df, sql: str, root: str, rel: float = 1e-6) -> None:
    cols = spark_df.columns
    got = [tuple(r[c] for c in cols) for r in spark_df.collect()]
    dcols, want = duckdb_rows(sql, root)
    assert len(dcols) == len(cols), f"columns {cols} vs {dcols}"
    want = [tuple(r[dcols.index(c)] if c in dcols else r[i] for i, c in enumerate(cols)) for r in want]
    assert len(got) == len(want), f"row count {len(got)} vs {len(want)}"
    got.sort(key=_key)
    want.sort(key=_key)
    for g, w in zip(got, want):
        assert all(close(a, b, rel) for a, b in zip(g, w)), f"row mismatch:\n spark  {g}\n duckdb {w}"
