"""DuckDB SQL stating what a query returns, one ``<query>.sql`` file per query.

The SQL reads the input tables as views named after them.  Tests run each
statement in DuckDB and compare its rows with the Spark job's.
"""

from __future__ import annotations

import re
from importlib import resources


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    """The statement ``name``; in it, ``{{other}}`` stands for the text of another one."""
    text = resources.files(__name__).joinpath(f"{name}.sql").read_text()
    return re.sub(r"\{\{(\w+)\}\}", lambda other: load(other[1]), text)


def all_queries() -> dict[str, str]:
    return {name: load(name) for name in names()}
