"""DuckDB statements that state what some queries return, used to test them.

Each ``<query>.sql`` file reads the tables as views under their own names and
uses the default report period where the query has one.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def all_sql() -> dict[str, str]:
    return {
        p.name[: -len(".sql")]: p.read_text()
        for p in resources.files(__name__).iterdir()
        if p.name.endswith(".sql")
    }
