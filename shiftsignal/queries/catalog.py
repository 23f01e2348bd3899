"""Discovery of the prebuilt jobs by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shiftsignal.queries import (
    absences,
    attendance,
    dashboards,
    first_generation,
    fraud,
    ingest,
    learning,
    loads,
    quality,
    second_generation,
    settings,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    absences,
    attendance,
    dashboards,
    first_generation,
    fraud,
    ingest,
    learning,
    loads,
    quality,
    second_generation,
    settings,
)


def discover_queries() -> dict[str, Query]:
    """Return the query modules' public functions that take ``(spark, data_dir)``, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
