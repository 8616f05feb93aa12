"""Predefined queries: functions of ``(spark, data_dir)`` that run operators and jobs on a data directory.

Each topic is a package whose ``queries`` module defines the functions. Queries that write results also take
``out_dir``, which defaults to a new directory in the shared workspace. The accompanying ``.sql`` files are
equivalent DuckDB queries, and the tests compare the two results.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public query functions of all topic packages, keyed by name."""
    topics = (topic.name for topic in pkgutil.iter_modules(__path__) if topic.ispkg)
    modules = (
        importlib.import_module(f"{__name__}.{topic}.queries") for topic in topics
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
