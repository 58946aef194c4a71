"""Expected-result SQL (DuckDB dialect) stating what several jobs return.

Each file is named for the table it computes, reads the input tables under
their own names, and uses the jobs' default parameters.  The tests run both
sides on the same tables and compare the rows.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent


def load(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
