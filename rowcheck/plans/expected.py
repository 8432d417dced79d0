"""SQL (DuckDB dialect) stating the expected result of a job, kept
beside the job as ``<job name>.sql``. The input tables are referred to by
their names."""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    """Names of the jobs that have expected-result SQL."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))


def sql(name: str) -> str:
    """The expected-result SQL of one job."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()
