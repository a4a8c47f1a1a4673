"""Registry of the built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from threadtone.plans import (
    archive,
    cache,
    drift,
    estimates,
    features,
    ingestion,
    learning,
    messages,
    monitoring,
    reports,
    scoring,
    serving,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    ingestion,
    messages,
    archive,
    scoring,
    serving,
    cache,
    features,
    drift,
    monitoring,
    reports,
    streams,
    estimates,
    learning,
)


def _is_query(function: Callable) -> bool:
    signature = inspect.signature(function)
    required = [
        name
        for name, parameter in signature.parameters.items()
        if parameter.default is parameter.empty
    ]
    return (
        required == ["spark", "data_dir"] and signature.return_annotation is DataFrame
    )


def all_queries() -> dict[str, Query]:
    """Return the public query functions that require only ``spark`` and ``data_dir``, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and function.__module__ == module.__name__
        and _is_query(function)
    }
