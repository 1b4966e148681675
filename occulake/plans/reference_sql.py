"""Reference SQL for checking jobs with an independent engine.

Each ``sql/<name>.sql`` file is one SELECT over the landed tables or over
earlier files, which it refers to by file name. ``reference_sql`` chains the
files into one statement of common table expressions, last file last. The
statements are written for DuckDB over the landed tables registered as views
under their own names; they state what a job returns, not how Spark runs it.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def sql_text(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def _body(name: str) -> str:
    lines = [ln for ln in sql_text(name).splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).strip().rstrip(";")


def reference_sql(*names: str) -> str:
    """Chain SQL files into one statement; earlier files become named CTEs."""
    *ctes, main = names
    if not ctes:
        return _body(main)
    parts = [f"{n} AS (\n{_body(n)}\n)" for n in ctes]
    last = _body(main)
    if last.upper().startswith("WITH"):
        last = f"SELECT * FROM (\n{last}\n)"
    return "WITH " + ",\n".join(parts) + "\n" + last
