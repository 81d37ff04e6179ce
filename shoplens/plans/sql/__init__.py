"""SQL statements that state, in plain SQL over the raw tables, what a job returns.

Each file is named for the job it describes and is written in the portable
subset of SQL that DuckDB runs, so tests can check every Spark job against an
independent engine over the same Parquet tables.
"""

from __future__ import annotations

from importlib import resources


def sql_text(name: str) -> str:
    """The SQL statement stored as ``<name>.sql`` in this folder."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
