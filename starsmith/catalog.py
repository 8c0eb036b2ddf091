"""Registry of queries that can be run by name."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

PACKAGES = (
    "plans",
    "quality",
    "reports",
    "baskets",
    "incremental",
    "streaming",
    "estimates",
    "matching",
    "models",
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return each package's public ``queries`` functions by name. Each takes (spark, location)."""
    modules = [import_module(f"starsmith.{package}.queries") for package in PACKAGES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
