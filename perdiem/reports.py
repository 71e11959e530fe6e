"""Discover the standalone queries that the CLI exposes by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from perdiem.audit import queries as audit
from perdiem.incremental import queries as incremental
from perdiem.models import queries as models
from perdiem.plans import queries as layers

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (layers, audit, incremental, models)


def discover_queries(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the modules, keyed by name in definition order."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_query_description(query: Callable[..., DataFrame]) -> str:
    """Return the first line of a query's docstring."""
    return inspect.getdoc(query).partition("\n")[0]
