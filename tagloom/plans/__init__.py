"""The shop's jobs and reports, one package per domain.

A module has up to three layers: ``DataFrame -> DataFrame`` transformations, a ``start_*`` or
``write_*`` function that runs them against real sources and sinks, and a ``(spark, data_dir)``
query that runs the job end to end on a directory of tables and returns the result.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every ``(spark, data_dir)`` query function in the subpackages, keyed by name."""
    queries = {}
    for module in pkgutil.walk_packages(__path__, f"{__name__}."):
        functions = inspect.getmembers(
            importlib.import_module(module.name), inspect.isfunction
        )
        for name, function in functions:
            if list(inspect.signature(function).parameters) == ["spark", "data_dir"]:
                queries[name] = function
    return queries
