"""Registry of the built-in jobs and reports, keyed by name.

Queries are the public functions of the modules below. Each takes a SparkSession and a data directory,
followed by optional parameters, and returns a DataFrame.
"""

import inspect
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

QUERY_MODULES = (
    "plans.queries",
    "sources.queries",
    "models.queries",
    "kpis.queries",
    "finance.queries",
    "service.queries",
    "customers.queries",
    "incremental.queries",
    "streaming.queries",
    "predictions.queries",
    "models.traces",
)


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all queries keyed by name, in definition order."""
    return collect_queries(
        *[import_module(f"{__package__}.{name}") for name in QUERY_MODULES]
    )


def collect_queries(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
