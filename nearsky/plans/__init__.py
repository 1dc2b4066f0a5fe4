"""End-to-end jobs. Each takes a SparkSession and the input table directory, and returns a DataFrame.

Jobs that write files also accept ``output``, which defaults to a new directory under
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from nearsky.plans import (
    borrowing,
    history,
    ingest,
    models,
    network,
    places,
    quality,
    reports,
    steps,
    streams,
    upkeep,
)

JOB_MODULES = (
    reports,
    ingest,
    places,
    network,
    history,
    borrowing,
    quality,
    upkeep,
    streams,
    models,
    steps,
)


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: job
        for module in JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }
