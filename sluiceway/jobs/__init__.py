"""Built-in jobs for the sensor network tables.

A job is a function that takes a Spark session and the data directory and returns a DataFrame.
Streaming jobs process all available input and return the output they wrote. Jobs with exact results have a
``*_SQL`` constant with an equivalent DuckDB query, which the tests use as a reference.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return all jobs in this package, keyed by name."""
    jobs = {}
    for module_info in pkgutil.iter_modules(__path__):
        if not module_info.name.startswith("common"):
            module = importlib.import_module(f"{__name__}.{module_info.name}")
            jobs |= {
                name: member
                for name, member in vars(module).items()
                if _is_job(member, module.__name__)
            }
    return jobs


def _is_job(member: object, module_name: str) -> bool:
    return (
        inspect.isfunction(member)
        and member.__module__ == module_name
        and not member.__name__.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    )
