"""IQR outlier detection: a value is an outlier if it is over 1.5 * IQR below Q1 or above Q3."""

import math
from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import count
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, when

from tillwash.functions.numbers import iqr_fences, is_positive, total
from tillwash.functions.repairs import is_known
from tillwash.functions.rows import explode_rows, alias_columns
from tillwash.operators.filters import filter_without_pushdown
from tillwash.operators.frames import fill_missing_keys
from tillwash.operators.lookup import lookup
from tillwash.operators.quantiles import (
    count_values,
    unpivot_finite_values,
    quartiles,
    rank_values,
    interpolate_at_rank,
)
from tillwash.session import checkpoint, checkpoint_iteration

Fences = Mapping[str, tuple[float, float]]

_BY_COLUMN = ["column_name"]


def _is_below_lower_fence() -> Column:
    return col("value") < col("lower_fence")


def _is_above_upper_fence() -> Column:
    return col("value") > col("upper_fence")


def is_outside_fences() -> Column:
    """Return whether ``value`` is strictly outside ``lower_fence`` and ``upper_fence``."""
    return _is_below_lower_fence() | _is_above_upper_fence()


def _count_rows_where(condition: Column) -> Column:
    return total(when(condition, col("row_count")))


def _compute_quartiles_and_fences(
    counts_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return quartiles(rank_values(counts_df, keys), keys).withColumns(
        iqr_fences(col("q1"), col("q3"))
    )


def compute_box_plots(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute exact quartiles, fences, whiskers and outlier counts of each column's finite values."""
    counts_df = checkpoint(count_values(unpivot_finite_values(df, columns), _BY_COLUMN))
    stats_df = _compute_quartiles_and_fences(counts_df, _BY_COLUMN)
    inlier_value = when(~is_outside_fences(), col("value"))
    box_plots_df = (
        counts_df.join(broadcast(stats_df), _BY_COLUMN)
        .groupBy(*stats_df.columns)
        .agg(
            F.min(inlier_value).alias("lower_whisker"),
            F.max(inlier_value).alias("upper_whisker"),
            _count_rows_where(_is_below_lower_fence()).alias("low_outliers"),
            _count_rows_where(_is_above_upper_fence()).alias("high_outliers"),
        )
    )
    expected_keys = [{"column_name": column} for column in columns]
    return fill_missing_keys(
        box_plots_df,
        expected_keys,
        zeros=["value_count", "low_outliers", "high_outliers"],
    )


def learn_fences(df: DataFrame, columns: Sequence[str]) -> Fences:
    """Compute each column's lower and upper fence. Columns without values get infinite fences."""
    stats_df = _compute_quartiles_and_fences(
        count_values(unpivot_finite_values(df, columns), _BY_COLUMN), _BY_COLUMN
    )
    fences = {
        row.column_name: (row.lower_fence, row.upper_fence)
        for row in stats_df.collect()
    }
    return dict.fromkeys(columns, (-math.inf, math.inf)) | fences


def find_outlier_rows(df: DataFrame, column_fences: Fences) -> DataFrame:
    """Emit each row once per column whose finite value is outside its fences. Supports streaming.

    Prepends ``column_name``, ``side`` and ``raw_value``. The fences are literals, so Parquet
    predicate pushdown can skip row groups and pages without outliers.
    """
    outlier_records, conditions = [], []
    for column, (lower, upper) in column_fences.items():
        value = col(column).cast("double")
        is_low = (value < lower) & (value > -math.inf)
        is_high = (value > upper) & (value < math.inf)
        side = when(is_low, "low").when(is_high, "high")
        outlier_records.append(
            {"column_name": column, "side": side, "raw_value": value}
        )
        conditions.append((value < lower) | (value > upper))
    candidates_df = df.filter(reduce(or_, conditions))
    return candidates_df.select(explode_rows(outlier_records), "*").filter(
        col("side").isNotNull()
    )


def find_product_price_outliers(lines_df: DataFrame) -> DataFrame:
    """Return prices outside their product's fences, even if they are not global outliers."""
    priced_df = filter_without_pushdown(
        lines_df, is_known("stockcode") & is_positive(col("unitprice"))
    )
    keys = ["stockcode"]
    counts_df = checkpoint(
        count_values(priced_df.withColumnRenamed("unitprice", "value"), keys)
    )
    return (
        lookup(counts_df, _compute_quartiles_and_fences(counts_df, keys), keys)
        .filter(is_outside_fences())
        .select(
            "stockcode",
            col("value").alias("unitprice"),
            "row_count",
            col("median").alias("median_price"),
            "lower_fence",
            "upper_fence",
        )
    )


def _trim_once(ranked_df: DataFrame, ranges_df: DataFrame) -> DataFrame:
    """Apply the IQR rule to the ``value_count`` values of each column starting at rank ``start``."""
    start, size = col("start"), col("value_count")
    remaining_df = ranked_df.join(broadcast(ranges_df), _BY_COLUMN).filter(
        (col("first_rank") >= start) & (col("first_rank") < start + size)
    )
    q1, q3 = (
        interpolate_at_rank(start + quantile * (size - 1)) for quantile in (0.25, 0.75)
    )
    fences_df = remaining_df.groupBy(*_BY_COLUMN).agg(
        *alias_columns(iqr_fences(q1, q3))
    )
    return (
        remaining_df.join(broadcast(fences_df), _BY_COLUMN)
        .groupBy("column_name", "start", "value_count", "lower_fence", "upper_fence")
        .agg(
            _count_rows_where(is_outside_fences()).alias("removed_count"),
            _count_rows_where(_is_below_lower_fence()).alias("removed_below"),
        )
    )


def trim_until_stable(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Iteratively remove outliers until none remain, and report the fences of each iteration.

    The input is read and ranked once. A column's remaining values always form a contiguous rank
    range, so the state between iterations is a single row per column.
    """
    counts_df = count_values(unpivot_finite_values(df, columns), _BY_COLUMN)
    ranked_df = checkpoint(rank_values(counts_df, _BY_COLUMN))
    ranges_df = ranked_df.filter(col("first_rank") == 0).select(
        "column_name", col("first_rank").alias("start"), "value_count"
    )
    iteration_dfs = []
    for iteration in count(1):
        trimmed_df, metrics = checkpoint_iteration(
            _trim_once(ranked_df.drop("value_count"), ranges_df),
            iteration,
            removed=F.sum("removed_count"),
        )
        iteration_dfs.append(trimmed_df.withColumn("round_no", lit(iteration)))
        if not metrics["removed"]:
            break
        ranges_df = trimmed_df.filter(col("removed_count") > 0).select(
            "column_name",
            (col("start") + col("removed_below")).alias("start"),
            (col("value_count") - col("removed_count")).alias("value_count"),
        )
    return reduce(DataFrame.unionByName, iteration_dfs).select(
        "column_name",
        "round_no",
        "value_count",
        "lower_fence",
        "upper_fence",
        "removed_count",
    )
