"""DuckDB statements that state what some jobs return, used to test the Spark jobs.

Each ``sql/NAME.sql`` computes the result of job NAME over tables registered as views under
their own names (``log_lines``, ``log_records``, ...). Files starting with ``_`` are shared
common table expressions, spliced in where a statement names them in braces.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def _fragments() -> dict[str, str]:
    return {p.stem.lstrip("_"): p.read_text().split("\n", 1)[1].strip() for p in SQL_DIR.glob("_*.sql")}


def statement(name: str) -> str:
    """The DuckDB statement for job ``name``, with shared fragments spliced in."""
    text = (SQL_DIR / f"{name}.sql").read_text()
    for key, body in _fragments().items():
        text = text.replace("{" + key + "}", body)
    return text


def statements() -> dict[str, str]:
    """All statements, by job name."""
    return {p.stem: statement(p.stem) for p in sorted(SQL_DIR.glob("*.sql")) if not p.stem.startswith("_")}
