"""Compare a Spark result with a DuckDB statement as multisets of rows."""

from __future__ import annotations

import math

import duckdb

TABLES = ["corpus_lines", "corpus_listing", "edge_lines", "tree_lines", "station_lines"]


def duck(tables_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6)) if isinstance(v, float) else (1, str(v)) for v in _flat(row))


def _flat(row):
    for v in row:
        if isinstance(v, tuple):
            yield from _flat(v)
        else:
            yield v


def _close(a, b, rel=1e-9, abs_tol=1e-12):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def same_rows(spark_rows, duck_rows, rel=1e-9) -> tuple[bool, str]:
    """True when both row lists are equal as multisets, floats within ``rel``."""
    a = sorted((_norm(tuple(r)) for r in spark_rows), key=_key)
    b = sorted((_norm(tuple(r)) for r in duck_rows), key=_key)
    if len(a) != len(b):
        return False, f"row count {len(a)} != {len(b)}"
    for x, y in zip(a, b):
        if not _close(x, y, rel):
            return False, f"first difference: {x} != {y}"
    return True, ""
