"""Expected-result SQL (DuckDB dialect) stating what some jobs return.

Each ``.sql`` file beside this module is named after the job it checks and
reads the landed tables as views of the same names.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def oracle_queries() -> dict[str, str]:
    """Job name -> DuckDB SQL text, for every ``sql/<name>.sql`` file."""
    if not SQL_DIR.is_dir():
        return {}
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}


def expected_sql(name: str) -> str:
    """The expected-result SQL of job ``name``."""
    return (SQL_DIR / f"{name}.sql").read_text()
