"""Job registry and lookup of each job's reference SQL."""

import inspect
from collections.abc import Callable
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame

from policyframe.changes import jobs as changes
from policyframe.enrichment import jobs as enrichment
from policyframe.investigation import jobs as investigation
from policyframe.models import jobs as models
from policyframe.plans import jobs as plans
from policyframe.profiling import jobs as profiling
from policyframe.quality import jobs as quality
from policyframe.reports import jobs as reports
from policyframe.reserving import jobs as reserving
from policyframe.sources import jobs as sources
from policyframe.streaming import jobs as streaming

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    plans,
    sources,
    reports,
    quality,
    profiling,
    enrichment,
    investigation,
    changes,
    reserving,
    models,
    streaming,
)


def discover_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in a ``jobs`` module, keyed by name."""
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


JOBS: dict[str, Job] = {
    name: job for module in _JOB_MODULES for name, job in discover_jobs(module).items()
}


def get_reference_sql(job: Job) -> str | None:
    """Return the DuckDB query equivalent to ``job``, or None if its output is model-based, random or approximate.

    The query is stored next to the job's module as ``<job>.sql`` and is written for clarity rather than speed.
    """
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return path.read_text(encoding="utf-8") if path.exists() else None
