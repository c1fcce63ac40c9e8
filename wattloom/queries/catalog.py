"""Catalog of built-in jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from wattloom.queries import (
    extraction,
    features,
    hardware,
    modelling,
    reporting,
    streams,
    upkeep,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the job modules, keyed by name in definition order."""
    return {
        name: job
        for module in (
            extraction,
            hardware,
            features,
            reporting,
            modelling,
            upkeep,
            streams,
        )
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }
