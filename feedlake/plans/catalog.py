"""Discovery of the built-in jobs and their equivalent SQL."""

import importlib
import inspect
from collections.abc import Callable
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

AREAS = (
    "ingestion",
    "lifecycle",
    "search",
    "monitoring",
    "dns",
    "papers",
    "news",
    "events",
)


def jobs_in(area: str) -> dict[str, Job]:
    return jobs_of(importlib.import_module(f"feedlake.plans.{area}.queries"))


def jobs_of(module: ModuleType) -> dict[str, Job]:
    return {
        name: job
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def all_jobs() -> dict[str, Job]:
    return {name: job for area in AREAS for name, job in jobs_in(area).items()}


def equivalent_sql(job: Job) -> str | None:
    """Return the DuckDB SQL equivalent of `job` with default parameters, or None if it has none."""
    sql_path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return sql_path.read_text(encoding="utf-8") if sql_path.is_file() else None
