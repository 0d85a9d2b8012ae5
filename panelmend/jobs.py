"""Registry of all batch and streaming jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from panelmend.plans import (
    audits,
    estimates,
    fills,
    history,
    ingest,
    panels,
    previews,
    progress,
    releases,
    trends,
)
from panelmend.streaming import collection, publishing

_JOB_MODULES = (
    ingest,
    panels,
    audits,
    progress,
    fills,
    previews,
    releases,
    history,
    trends,
    estimates,
    collection,
    publishing,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in _JOB_MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
