"""Compute exact quantiles per group without shuffling an entire group to a single task.

Spark's ``percentile`` holds all of a group's values in one buffer, and a running sum over a window
sorts them in one task. This module counts distinct values first and range-partitions the counts,
so only one subtotal per group and partition needs to be combined.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    floor,
    spark_partition_id,
    struct,
    when,
)

from tillwash.functions.numbers import finite_or_null
from tillwash.session import checkpoint


def unpivot_finite_values(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns to ``by``, ``column_name`` and ``value``, keeping finite values."""
    numeric_df = df.select(*by, *[col(name).cast("double") for name in columns])
    values_df = numeric_df.unpivot(list(by), list(columns), "column_name", "value")
    return values_df.filter(finite_or_null(col("value")).isNotNull())


def count_values(values_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``row_count`` of each distinct ``value`` per group."""
    return values_df.groupBy(*keys, "value").agg(count("*").alias("row_count"))


def rank_values(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rank the output of ``count_values`` by ascending value within each group.

    Adds ``first_rank``, the zero-based position of the value's first occurrence, and
    ``value_count``, the size of the group.
    """
    partitioned_df = counts_df.repartitionByRange(*keys, "value")
    # Range boundaries are nondeterministic, so both branches below must read the same checkpoint.
    sliced_df = checkpoint(
        partitioned_df.withColumn(
            "_slice", struct(*keys, spark_partition_id().alias("_range"))
        )
    )

    group_window = Window.partitionBy(*[col("_slice")[key] for key in keys])
    cumulative_window = group_window.orderBy("_slice._range").rowsBetween(
        Window.unboundedPreceding, 0
    )
    subtotals_df = sliced_df.groupBy("_slice").agg(
        F.sum("row_count").alias("_subtotal")
    )
    offsets_df = subtotals_df.select(
        "_slice",
        (F.sum("_subtotal").over(cumulative_window) - col("_subtotal")).alias(
            "_offset"
        ),
        F.sum("_subtotal").over(group_window).alias("value_count"),
    )

    slice_window = Window.partitionBy("_slice").orderBy("value")
    running_count = F.sum("row_count").over(
        slice_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    first_rank = col("_offset") + running_count - col("row_count")
    return sliced_df.join(offsets_df, "_slice").select(
        *counts_df.columns, first_rank.alias("first_rank"), "value_count"
    )


def value_at_rank(rank: Column) -> Column:
    """Aggregate ranked values to the value at a zero-based rank."""
    return F.max(when(col("first_rank") <= rank, col("value")))


def interpolate_at_rank(rank: Column) -> Column:
    """Aggregate ranked values by interpolating linearly at a fractional zero-based rank."""
    lower = value_at_rank(floor(rank))
    upper = value_at_rank(ceil(rank))
    return lower + F.max(rank - floor(rank)) * (upper - lower)


def interpolated_quantile(probability: float) -> Column:
    """Aggregate ranked values to the quantile at zero-based rank ``probability * (n - 1)``."""
    return interpolate_at_rank(probability * (col("value_count") - 1))


def discrete_quantile(probability: float) -> Column:
    """Aggregate ranked values to the value at one-based rank ``ceil(probability * n)``."""
    return value_at_rank(ceil(probability * col("value_count")) - 1)


def quartiles(ranked_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``value_count`` and the interpolated ``q1``, ``median`` and ``q3`` of each group."""
    return ranked_df.groupBy(*keys).agg(
        F.max("value_count").alias("value_count"),
        interpolated_quantile(0.25).alias("q1"),
        interpolated_quantile(0.5).alias("median"),
        interpolated_quantile(0.75).alias("q3"),
    )
