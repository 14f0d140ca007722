"""Registry of built-in queries. Each takes a SparkSession and a data directory path."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

PACKAGES = (
    "plans",
    "sources",
    "cleaning",
    "warehouse",
    "analyses",
    "models",
    "streaming",
)

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in each package's `queries` module, keyed by name."""
    modules = [import_module(f"tallywing.{package}.queries") for package in PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
