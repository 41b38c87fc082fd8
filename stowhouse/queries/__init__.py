"""Predefined queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a read-only snapshot of the warehouse inputs (see ``workspace.DATASET_SCHEMAS``). A query
that loads, publishes or maintains a table creates it in an isolated workspace, runs the library job on it,
and returns the stored result. Each module has a companion ``<module>_sql`` with reference DuckDB SQL for
the queries that can be expressed in SQL; the tests compare their results.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stowhouse.queries import history, loads, quality, salary, staff, tables


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of this package's query modules, keyed by name."""
    return {
        name: function
        for module in (
            salary,
            staff,
            loads,
            tables,
            quality,
            history,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
