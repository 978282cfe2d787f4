"""Reference SQL of the queries whose result plain SQL can state.

Each ``sql/<query>.sql`` file states, in DuckDB's dialect over views named
after the stored tables, what the query of the same name returns with its
default parameters.  The test suite runs both and compares the rows.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL text of query ``name``."""
    return resources.files("reelstats.plans").joinpath("sql", f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Names of all queries that have reference SQL."""
    folder = resources.files("reelstats.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
