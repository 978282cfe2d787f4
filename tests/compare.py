"""Multiset comparison of result rows with a tolerance for floating point."""

import math

import duckdb

TABLES = (
    "movies", "ratings", "tags", "movie_lines", "rating_lines", "tag_lines",
    "movie_updates", "genre_list",
)


def duckdb_rows(folder, sql):
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", round(v, 9))
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if v is None:
        return ("null",)
    return ("val", v)


def _key(row):
    return repr(_norm(row))


def same_rows(left, right, rel=1e-9):
    """True when two row lists are equal as multisets, floats within ``rel``."""
    if len(left) != len(right):
        return False, f"row counts differ: {len(left)} vs {len(right)}"
    a = sorted((_norm(tuple(r)) for r in left), key=repr)
    b = sorted((_norm(tuple(r)) for r in right), key=repr)
    for x, y in zip(a, b):
        if not _close(x, y, rel):
            return False, f"first difference: {x} vs {y}"
    return True, ""


def _close(x, y, rel):
    if isinstance(x, tuple) and isinstance(y, tuple):
        if len(x) == 2 and x[0] == "num" and y[0] == "num":
            return math.isclose(x[1], y[1], rel_tol=rel, abs_tol=1e-9)
        return len(x) == len(y) and all(_close(a, b, rel) for a, b in zip(x, y))
    return x == y
