"""Reference SQL of the jobs, for checking them with an independent engine.

Each ``sql/<name>.sql`` file states in plain SQL (DuckDB dialect, tables
registered as views under their names) what one job returns, at the default
run parameters.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent / "sql"


def reference_sql(name: str) -> str:
    """Text of ``sql/<name>.sql``."""
    return (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
