"""Registry of predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wardlens.queries import (
    cohorts,
    episodes,
    evaluation,
    features,
    grouping,
    loading,
    models,
    reports,
    stores,
    streams,
    studies,
)

QUERY_MODULES = (
    studies,
    loading,
    grouping,
    cohorts,
    episodes,
    features,
    models,
    evaluation,
    reports,
    stores,
    streams,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
