"""Helpers for small literal DataFrames, such as the required rows of a report."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from tillwash.functions.rows import explode_rows


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping[str, object]]
) -> DataFrame:
    """Create a small DataFrame of literals. Unlike ``createDataFrame``, needs no Python worker."""
    return spark.range(1, numPartitions=1).select(explode_rows(rows))


def fill_missing_keys(
    metrics_df: DataFrame,
    expected_keys: list[Mapping[str, object]],
    zeros: Iterable[str] = (),
) -> DataFrame:
    """Return one row per expected key. Missing metrics are null, or 0 for columns in ``zeros``.

    ``metrics_df`` must have at most one row per expected key, which bounds the broadcast size.
    """
    keys_df = create_literal_df(metrics_df.sparkSession, expected_keys)
    return keys_df.join(broadcast(metrics_df), keys_df.columns, "left").fillna(
        0, list(zeros)
    )
