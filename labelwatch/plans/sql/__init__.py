"""Expected-result SQL: what each job returns, stated in plain SQL over the raw tables.

Each ``<job>.sql`` reads the tables as views named after them and is an
independent statement of the job's result, used by the test suite to check the
Spark jobs on small scales with DuckDB.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(os.path.abspath(__file__))


def expected_sql(name: str) -> str:
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def available() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql"))
