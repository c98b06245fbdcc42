"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``<name>.sql`` file beside this module computes the same rows as the
job of that name, over the tables registered as views under their names.
The tests compare the Spark job with it.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
