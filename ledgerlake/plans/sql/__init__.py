"""Reference SQL (DuckDB dialect) for reports whose result SQL can state.

Each ``<report>.sql`` file continues the common table expressions of
``layers.sql``, which rebuild bronze and silver from the landed record
tables (registered as views under their table names).  The test suite runs
these statements in DuckDB and compares them with the Spark plans.
"""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of the reports that have reference SQL."""
    return sorted(
        p.name[:-4]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql") and p.name != "layers.sql"
    )


def reference_sql(name: str) -> str:
    """The full statement for report ``name``: shared layers, then the report."""
    return _read("layers") + "\n" + _read(name)
