"""Catalog of built-in queries. Each takes a SparkSession and a folder of input tables."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from obole import jobs, models, plans, streaming

QUERY_PREFIX = "query_"

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return every ``query_<name>`` function in the library, keyed and sorted by ``<name>``."""
    queries = {}
    for package in (plans, jobs, streaming, models):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if name.startswith(QUERY_PREFIX):
                    queries[name.removeprefix(QUERY_PREFIX)] = function
    return dict(sorted(queries.items()))
