"""Registry of predefined queries, looked up by name from the CLI."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from loanloom.plans import (
    collections,
    deliveries,
    features,
    feed,
    models,
    portfolio,
    profiles,
    scores,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (
    profiles,
    features,
    portfolio,
    scores,
    models,
    deliveries,
    feed,
    collections,
    streams,
)


def get_module_queries(module: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in one of ``MODULES``, keyed by name."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Query]:
    return {
        name: query
        for module in MODULES
        for name, query in get_module_queries(module).items()
    }
