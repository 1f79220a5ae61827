"""Registry of the built-in queries available from the command line."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

# Each package has a ``queries`` module whose public functions take a SparkSession and a data directory.
QUERY_PACKAGES = (
    "plans",
    "sources",
    "quality",
    "cleaning",
    "marts",
    "reconciliation",
    "reporting",
    "analysis",
    "incremental",
    "learning",
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public query functions keyed by name, in package order."""
    modules = [
        import_module(f"tallyhouse.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
