"""Named queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that can be expressed in SQL have a DuckDB equivalent in an adjacent ``<NAME>_SQL``
constant, and the tests compare the two results.
"""

import inspect
from collections.abc import Callable, Iterable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from tillwash.plans import (
    auditing,
    cleansing,
    comparison,
    csv_text,
    estimates,
    inspection,
    learning,
    profiling,
    publishing,
    recovery,
    repair_reports,
    sales,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    cleansing,
    inspection,
    profiling,
    estimates,
    auditing,
    repair_reports,
    comparison,
    recovery,
    csv_text,
    publishing,
    streams,
    sales,
    learning,
)


def collect_queries(modules: Iterable[ModuleType] = TOPICS) -> dict[str, Query]:
    """Return the public query functions defined in the given modules, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(member).parameters) == ["spark", "data_dir"]
    }
