"""Discovery of named queries: the public functions in each package's ``queries`` module."""

import inspect
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]

PACKAGES = (
    "plans",
    "jobs",
    "sources",
    "reports",
    "attribution",
    "audits",
    "customers",
    "sketches",
    "models",
)


def get_module_queries(module: ModuleType) -> dict[str, Query]:
    """Return a module's queries by name. Each takes a session, data folder and optional arguments."""
    return {
        name: value
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and name[0] != "_"
    }


def get_package_queries(package: str) -> dict[str, Query]:
    """Return a package's queries by name."""
    return get_module_queries(import_module(f"adledger.{package}.queries"))


def get_all_queries() -> dict[str, Query]:
    """Return all queries by name."""
    return {
        name: query
        for package in PACKAGES
        for name, query in get_package_queries(package).items()
    }
