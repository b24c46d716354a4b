"""End-to-end jobs. Each ``*_job(spark, tables_dir, ...)`` reads the raw tables in a folder.

Beside the job modules, ``<name>.sql`` files state in plain SQL (DuckDB
dialect, tables as views under their own names) what some jobs return; the
tests compare each job with its statement.
"""

from __future__ import annotations

from importlib import resources


def reference_sql_names() -> list[str]:
    """Names of the jobs that have a reference SQL statement."""
    return sorted(
        p.name[: -len(".sql")] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")
    )


def reference_sql(name: str) -> str:
    """The reference SQL statement of job ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()
