"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``<name>.sql`` file beside the plans computes the job of the same name over the
stored tables registered as views under their table names, in the plain
join-then-group shape.  Tests run it on DuckDB and compare it with the Spark job.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def names() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def load(name: str) -> str:
    """The reference SQL of job ``name``."""
    return (_HERE / f"{name}.sql").read_text()
