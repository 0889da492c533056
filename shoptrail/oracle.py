"""Reference SQL that states what a query returns, for checking the Spark jobs.

Each ``<query name>.sql`` file beside the operator that implements the query is
DuckDB SQL over the tables registered as views under their own names
(``landed_events``, ``behavior_lines``, ``topic_records``, ``report_requests``).
Tests run both sides on the same tables and compare the results as bags.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def oracle_queries() -> dict[str, str]:
    """Map each query name with reference SQL to that SQL text."""
    out: dict[str, str] = {}
    for path in sorted(_ROOT.rglob("*.sql")):
        out[path.stem] = path.read_text()
    return out
