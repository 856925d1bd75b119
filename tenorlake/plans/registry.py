"""Look up jobs by name."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from tenorlake.plans import (
    calendars,
    derivatives,
    exploration,
    forecasts,
    loads,
    maintenance,
    marts,
    quality,
    revisions,
    signals,
    streams,
)

TOPICS = (
    maintenance,
    loads,
    streams,
    marts,
    quality,
    exploration,
    calendars,
    revisions,
    signals,
    derivatives,
    forecasts,
)
_SQL_FOLDER = resources.files("tenorlake.plans") / "sql"


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs (the public functions of the topic modules), keyed by name."""
    return {
        name: member
        for module in TOPICS
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def equivalent_sql() -> dict[str, str]:
    """Return each job's DuckDB query, if any. Queries read views named after the input tables."""
    jobs_with_sql = (name for name in jobs() if (_SQL_FOLDER / f"{name}.sql").is_file())
    return {name: with_cleaned_inputs(_load_job_sql(name)) for name in jobs_with_sql}


def with_cleaned_inputs(query: str) -> str:
    """Prepend the view definitions in ``sql/cleaned_inputs.sql`` to a DuckDB query."""
    views = (_SQL_FOLDER / "cleaned_inputs.sql").read_text("utf-8")
    return f"{views}SELECT * FROM (\n{query}\n)"


def _load_job_sql(name: str) -> str:
    """Load a job's SQL, recursively expanding each ``@other_job`` reference into a subquery."""
    query = (_SQL_FOLDER / f"{name}.sql").read_text("utf-8")
    return re.sub(r"@(\w+)", lambda match: f"(\n{_load_job_sql(match[1])})", query)
