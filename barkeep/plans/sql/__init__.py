"""Reference SQL of the analyses, written independently for DuckDB.

Each ``<name>.sql`` states what the job of the same name returns, over the
tables registered as views under their own names; the tests run it with
DuckDB and compare the rows with the Spark job's. Parameters are inlined
with their default values.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir()
                  if p.name.endswith(".sql"))


def load(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
