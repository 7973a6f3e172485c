"""Reference SQL for the jobs whose result plain SQL can state exactly.

Each ``<job>.sql`` file beside this module computes the job's rows over the
project's tables registered as views under their own names (``carriers``,
``feed``, ``tracking_responses``, ``invocations``).  The tests run them in DuckDB and compare
the rows with the Spark job's output.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(job: str) -> str:
    """The reference SQL of ``job``."""
    return (_HERE / f"{job}.sql").read_text()


def jobs_with_reference_sql() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
