"""Reference SQL for the ready-made jobs, one ``sql/<job>.sql`` file each.

Each file is a single DuckDB statement over the landed tables registered
as views under their own names, with the jobs' default parameters. It
states independently what the job returns, so tests can compare the two.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def load(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


REFERENCE_SQL: dict[str, str] = {p.stem: p.read_text(encoding="utf-8") for p in sorted(SQL_DIR.glob("*.sql"))}
