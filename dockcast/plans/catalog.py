"""Discovery of named queries for the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from dockcast.plans import (
    features,
    feed,
    files,
    models,
    requests,
    ridership,
    runs,
    status,
    streams,
    trip_table,
)

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    files,
    features,
    trip_table,
    status,
    feed,
    ridership,
    models,
    runs,
    requests,
    streams,
)


def discover_queries() -> dict[str, Query]:
    """Return the public DataFrame-returning functions defined in the ``TOPICS`` modules, keyed by name."""
    return {
        name: function
        for module in TOPICS
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.signature(function).return_annotation is DataFrame
    }
