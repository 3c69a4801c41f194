"""DuckDB statements (SQL files) of what some jobs return.

Each ``<job>.sql`` file reads the captured tables as views named after them
and is used by the tests to check the Spark job row for row.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def load_all() -> dict[str, str]:
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text()
    return dict(sorted(out.items()))
