"""DuckDB statements of what each query returns, used to test the Spark jobs.

Each ``sql/<query>.sql`` file is a statement over the tables ``event_rows``,
``landing_files`` and ``feature_windows`` that may use ``silver``, the typed
event log; :func:`reference_sql` puts the typing statement in front.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


@cache
def _read(name: str) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text()
    lines = [line for line in text.splitlines() if not line.lstrip().startswith("--")]
    return "\n".join(lines).strip()


def available() -> list[str]:
    """Names of the queries that have a reference statement."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != "silver")


def reference_sql(name: str) -> str:
    """The full DuckDB statement for query ``name``."""
    body = _read(name)
    silver = f"silver AS (\n{_read('silver')}\n)"
    if body[:5].upper() == "WITH ":
        return f"WITH {silver},\n{body[5:]}"
    return f"WITH {silver}\n{body}"
