"""Registry of the queries that run on a directory of source tables."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

# Each of these packages has a ``queries`` module, whose public functions take a SparkSession and
# the data directory. Those that depend on business rules also take ``rules``.
PACKAGES = (
    "plans",
    "marts",
    "quality",
    "profiling",
    "jobs",
    "incremental",
    "streaming",
    "analytics",
    "identity",
    "models",
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public query functions from all packages, keyed by name."""
    modules = [
        import_module(f"{__package__}.{package}.queries") for package in PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
