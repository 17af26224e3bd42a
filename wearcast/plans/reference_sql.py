"""DuckDB reference SQL for the table jobs, used by the test suite.

Each file in ``sql/`` states in plain SQL what one job returns, over views named
after the raw tables. The Spark jobs are compared with them row for row.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Job name -> SQL text, for every job that has a reference query."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
