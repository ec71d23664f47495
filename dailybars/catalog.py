"""Catalog of named queries, discovered from the public functions of each package's `queries` module."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

PACKAGES = (
    "sources",
    "operators",
    "plans",
    "quality",
    "analytics",
    "models",
    "streaming",
)

Query = Callable[[SparkSession, str], DataFrame]


def named_queries() -> dict[str, Query]:
    """Return all queries keyed by name. Each takes a SparkSession and a data directory."""
    modules = [import_module(f"dailybars.{package}.queries") for package in PACKAGES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_query_summary(query: Query) -> str:
    """Return the first line of a query's docstring."""
    return inspect.getdoc(query).splitlines()[0]
