"""Discover the jobs and reports that can be run by name against a directory of stored tables."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wireloom import models, plans, streaming


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return public functions whose first two parameters are ``spark`` and ``data_dir``."""
    queries = {}
    for package in (plans, models, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if function.__module__ == module_info.name and _is_query(function):
                    queries[name] = function
    return dict(sorted(queries.items()))


def _is_query(function: Callable) -> bool:
    parameters = list(inspect.signature(function).parameters)
    return parameters[:2] == ["spark", "data_dir"] and not function.__name__.startswith(
        "_"
    )
