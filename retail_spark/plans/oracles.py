"""Reference SQL for the jobs whose result plain SQL can state.

Each ``sql/<job>.sql`` file restates one job's result in portable SQL over
the shop tables registered as views under their own names (DuckDB dialect),
independently of the Spark plan.  Tests run both and compare the rows.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def load_oracles() -> dict[str, str]:
    """Job name -> reference SQL text."""
    return {path.stem: path.read_text() for path in sorted(SQL_DIR.glob("*.sql"))}


ORACLES = load_oracles()
