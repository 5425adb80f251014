"""SQL statements that state what some jobs compute, kept beside the jobs as ``.sql`` files.

Each statement reads the project tables as views under their own names (stations,
weather_feed, trap_catches, score_requests) and runs on DuckDB or another SQL engine, so a
job's output can be checked against an independent formulation of the same rules.
"""

from __future__ import annotations

from importlib.resources import files


def statement(name: str) -> str:
    """The text of ``<name>.sql`` in this package."""
    return files("trapcast.plans").joinpath(f"{name}.sql").read_text()
