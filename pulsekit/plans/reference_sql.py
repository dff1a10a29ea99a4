"""Reference SQL of the queries whose result plain SQL can state.

Each file in sql/ is one query written for DuckDB over the same tables,
registered as views under their table names. The test suite runs both and
compares the results; the SQL is a specification, not an execution path.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()


def available() -> dict[str, str]:
    folder = resources.files(__package__).joinpath("sql")
    return {p.name[:-4]: p.read_text() for p in folder.iterdir() if p.name.endswith(".sql")}
