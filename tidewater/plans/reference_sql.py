"""Independent DuckDB statements of what some jobs return.

Each ``sql/<job>.sql`` file reads the tables as views named after them and
is used by the tests to check the Spark job of the same name.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(job: str) -> str:
    return (_SQL_DIR / f"{job}.sql").read_text()


def jobs_with_reference_sql() -> list[str]:
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))
