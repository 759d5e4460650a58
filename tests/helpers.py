"""Comparison helpers shared by the tests."""

from __future__ import annotations

import math

import duckdb


def duck(data_dir: str, tables: list[str]) -> duckdb.DuckDBPyConnection:
    """DuckDB with the named Parquet tables registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    # Parquet statistics leave NaN out, so DuckDB would otherwise fold isnan() to false.
    con.execute("SET disabled_optimizers = 'statistics_propagation'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    return v


def _sort_key(row):
    return tuple((0, "") if v is None else (1, repr(v)) for v in row)


def same_rows(got: list[tuple], want: list[tuple], rel: float = 1e-9) -> tuple[bool, str]:
    """Multiset equality of row tuples, floats compared with a relative tolerance."""
    if len(got) != len(want):
        return False, f"{len(got)} rows vs {len(want)}"
    g = sorted(([_norm(v) for v in r] for r in got), key=_sort_key)
    w = sorted(([_norm(v) for v in r] for r in want), key=_sort_key)
    for a, b in zip(g, w):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                if not math.isclose(x, y, rel_tol=rel, abs_tol=1e-12):
                    return False, f"{a} vs {b}"
            elif x != y:
                return False, f"{a} vs {b}"
    return True, "ok"


def spark_rows(df, cols: list[str] | None = None) -> list[tuple]:
    cols = cols or df.columns
    return [tuple(r[c] for c in cols) for r in df.select(*cols).collect()]


def duck_rows(con, sql: str, cols: list[str]) -> list[tuple]:
    rel = con.sql(sql)
    names = rel.columns
    return [tuple(row[names.index(c)] for c in cols) for row in rel.fetchall()]
