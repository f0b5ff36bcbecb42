"""Reference SQL (DuckDB dialect) stating what each query returns.

Each ``<query>.sql`` file is a standalone ``WITH ... SELECT`` over the raw
extracts registered as views under their table names.  They are slow,
single-machine restatements used to check the Spark plans on small data.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
