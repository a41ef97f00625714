"""Named jobs over a folder of experiment tables.

Each job is a function ``(spark, root) -> DataFrame`` that reads the tables
it needs below ``root`` and runs operators from :mod:`gradeline.operators`.
Where a job's result can be stated in SQL, a ``<job>.sql`` file beside the
module states it over the same tables (as views named after them).
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The SQL statement of a job, from ``<name>.sql`` in this folder."""
    return (_HERE / f"{name}.sql").read_text()


def sql_names() -> list[str]:
    """Every job that has a SQL statement."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))
