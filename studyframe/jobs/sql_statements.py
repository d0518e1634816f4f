"""Plain-SQL statements of what the jobs compute, for checking them with another engine.

Each ``sql/<job>.sql`` file states one job's result in portable SQL over the data folder's
tables, registered as views under their table names. A line ``-- include: <name>`` pulls in
the shared common-table definitions of ``sql/<name>.sql`` followed by a comma.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
_INCLUDE = re.compile(r"^--\s*include:\s*(\w+)\s*$", re.MULTILINE)


def _expand(text: str, seen: tuple[str, ...] = ()) -> str:
    def repl(m: re.Match) -> str:
        name = m.group(1)
        if name in seen:
            return ""
        return _expand((SQL_DIR / f"{name}.sql").read_text().strip(), seen + (name,)) + ","

    return _INCLUDE.sub(repl, text)


def expand(text: str) -> str:
    """A statement with its ``-- include:`` lines replaced by the shared definitions."""
    return _expand(text)


def statement(name: str) -> str:
    """The full SQL statement of one job, shared definitions expanded."""
    return _expand((SQL_DIR / f"{name}.sql").read_text())


def available() -> list[str]:
    """Jobs that have a statement (shared definition files start with an underscore)."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))
