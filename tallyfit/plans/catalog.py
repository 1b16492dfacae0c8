"""Registry of built-in jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyfit.plans import (
    access_log,
    archive,
    estimators,
    lists,
    models,
    songs,
    streams,
    tracks,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (
        access_log,
        archive,
        lists,
        songs,
        models,
        estimators,
        tracks,
        streams,
    )
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
