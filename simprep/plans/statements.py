"""Plain SQL statements of what several queries return, for checking them with DuckDB.

Each ``sql/NAME.sql`` file states one result by brute force (no pruning), over tables
registered as views under their own names. ``{other}`` inside a file includes the
statement of ``sql/other.sql`` as a subquery.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
_INCLUDE = re.compile(r"\{([a-z_]+)\}")


def statement(name: str) -> str:
    """The statement in ``sql/<name>.sql`` with its includes expanded."""
    lines = (SQL_DIR / f"{name}.sql").read_text().splitlines()
    body = "\n".join(line for line in lines if not line.lstrip().startswith("--"))
    return _INCLUDE.sub(lambda m: statement(m.group(1)), body).strip()


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
