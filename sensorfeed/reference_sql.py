"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``operators/sql/<job>.sql`` computes the named job's result from the
landed tables registered as views under their table names.  The test suite
runs them with DuckDB and compares the results with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Job name to SQL text, for every job that has reference SQL."""
    folder = resources.files("sensorfeed.operators").joinpath("sql")
    return {
        p.name[: -len(".sql")]: p.read_text()
        for p in sorted(folder.iterdir(), key=lambda x: x.name)
        if p.name.endswith(".sql")
    }
