"""The named queries: functions of a session and a data folder, found in each ``queries`` module."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "plans",
    "operators",
    "quality",
    "maintenance",
    "streaming",
    "costs",
    "capacity",
    "workload",
    "market",
    "dependencies",
    "models",
)


def get_package_queries(package: str) -> dict[str, Query]:
    """One package's queries by name, in the order of their definition."""
    module = importlib.import_module(f"clustercost.{package}.queries")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def get_all_queries() -> dict[str, Query]:
    """Every query by name."""
    return {
        name: query
        for package in PACKAGES
        for name, query in get_package_queries(package).items()
    }
