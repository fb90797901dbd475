"""Registry for looking up the predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from segue.queries import (
    estimates,
    evaluation,
    events,
    experiments,
    graph,
    matrix,
    recommendations,
    streams,
    upkeep,
    uploads,
)

QUERY_MODULES = (
    uploads,
    events,
    matrix,
    recommendations,
    evaluation,
    experiments,
    upkeep,
    streams,
    graph,
    estimates,
)


def get_all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
