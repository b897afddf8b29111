"""DuckDB statements of what the queries return, one ``<query>.sql`` file each.

They state the expected result over the project tables registered as views
under their own names, and serve as independent checks of the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir()
                  if p.name.endswith(".sql"))


def statement(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
