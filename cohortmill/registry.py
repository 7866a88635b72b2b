"""Registry of built-in queries: the public functions of each package's ``queries`` module."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "sources",
    "operators",
    "plans",
    "uploads",
    "segments",
    "quality",
    "history",
    "scores",
    "models",
    "monitoring",
    "streaming",
)


def named_queries() -> dict[str, Query]:
    """Return all queries keyed by name. Each takes a SparkSession and a data directory."""
    modules = [
        importlib.import_module(f"cohortmill.{package}.queries") for package in PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
