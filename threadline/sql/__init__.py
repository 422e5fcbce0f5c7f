"""Reference SQL (DuckDB dialect) stating what each job returns, used to test the jobs.

Each `<job>.sql` file is a standalone query over the forum tables registered
as views under their table names. It states the result directly (often by a
different route than the Spark plan, e.g. window functions instead of
partial aggregates), so agreement between the two is a real check.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    """The reference SQL of one job."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def all_sql() -> dict[str, str]:
    return {name: load(name) for name in available()}
