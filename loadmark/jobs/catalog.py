"""Registry of built-in jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from loadmark.jobs import (
    dimensions,
    estimates,
    facts,
    ingest,
    loads,
    monitoring,
    quality,
    reconciliation,
    reports,
    schemas,
    streams,
)

Job = Callable[..., DataFrame]

JOB_MODULES = (
    loads,
    ingest,
    dimensions,
    facts,
    reports,
    quality,
    reconciliation,
    schemas,
    monitoring,
    estimates,
    streams,
)


def discover_jobs() -> dict[str, Job]:
    """Find public functions in the job modules that take ``spark`` and ``data_dir`` first."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
