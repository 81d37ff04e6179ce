"""SQL statements stating what the streaming jobs hold once their input is drained.

A drained stream equals the batch job over the whole table, so these are the
batch statements; tests run them in DuckDB over the same Parquet tables.
"""

from __future__ import annotations

from importlib import resources


def sql_text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
