"""Temporary views for querying DataFrames with Spark SQL."""

from pyspark.sql import DataFrame

RAW_VIEW = "data"
CLEAN_VIEW = "cleaned_data"


def query_view(
    df: DataFrame, statement: str, view: str = RAW_VIEW, **parameters
) -> DataFrame:
    """Create or replace a temporary view of ``df`` and run a SQL statement.

    ``parameters`` are bound to the statement's ``:name`` markers, so values need no quoting. The
    view remains available to later ``spark.sql`` calls.
    """
    df.createOrReplaceTempView(view)
    return df.sparkSession.sql(statement, args=parameters)
