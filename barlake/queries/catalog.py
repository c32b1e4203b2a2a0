"""Look up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from barlake.queries import (
    archive,
    collection,
    models,
    prices,
    quality,
    registry,
    replication,
    requests,
    streams,
)

_QUERY_MODULES = [
    collection,
    archive,
    requests,
    registry,
    replication,
    quality,
    prices,
    models,
    streams,
]


def get_all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
