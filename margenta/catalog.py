"""Catalog of named queries: functions that take ``(spark, data_dir)`` and return a DataFrame."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from margenta import jobs, models, plans, quality, streaming

Query = Callable[[SparkSession, str], DataFrame]


def _is_query_function(function: Callable) -> bool:
    signature = inspect.signature(function)
    required = [p.name for p in signature.parameters.values() if p.default is p.empty]
    return (
        required == ["spark", "data_dir"] and signature.return_annotation is DataFrame
    )


def discover_queries() -> dict[str, Query]:
    """Scan each package for query functions and return them keyed by name."""
    queries = {}
    for package in (plans, quality, models, jobs, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if function.__module__ == module_info.name and _is_query_function(
                    function
                ):
                    queries[name] = function
    return queries
