"""SQL statements of what some jobs compute, kept beside the jobs as checks.

Each ``sql/<name>.sql`` states a job's result in plain SQL over the input
tables registered as views under their table names (DuckDB dialect). The
tests run them next to the Spark jobs and compare the rows.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def load_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()
