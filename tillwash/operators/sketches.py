"""Approximate profiling. Each task emits a fixed-size sketch, so raw values are never shuffled."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    isnull,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    sequence,
    when,
    xxhash64,
)

from tillwash.functions.numbers import iqr_fences
from tillwash.functions.repairs import null_if_unknown
from tillwash.functions.rows import explode_rows
from tillwash.functions.times import utc_day
from tillwash.operators.cleanse import CLEAN_PREFIX, with_cleaned
from tillwash.operators.lookup import LookupTable
from tillwash.operators.merging import MergeableAggregate, aggregate_with_salting
from tillwash.operators.outliers import is_outside_fences
from tillwash.operators.profile import QUARTILES, build_summary_from_quartiles
from tillwash.operators.quantiles import unpivot_finite_values
from tillwash.schema import CLEAN_COLUMNS, RAW_COLUMNS

# 2^14 registers give a standard error of 0.8%, so a 5% error is six standard deviations away.
HLL_REGISTER_BITS = 14

# KLL sketch size is this factor divided by the allowed rank error, for a similar safety margin.
KLL_SIZE_FACTOR = 8


def _distinct_sketch(value: Column) -> MergeableAggregate:
    return MergeableAggregate(hll_sketch_agg(value, HLL_REGISTER_BITS), hll_union_agg)


def approximate_quartiles(
    values_df: DataFrame, keys: Sequence[str], rank_error: float
) -> DataFrame:
    """Estimate each group's quartiles as actual values within ``rank_error`` of the true ranks."""
    sketch_size = math.ceil(KLL_SIZE_FACTOR / rank_error)
    sketch = MergeableAggregate(
        kll_sketch_agg_double("value", sketch_size),
        lambda partials: kll_merge_agg_double(partials, sketch_size),
    )
    quartiles = [
        kll_sketch_get_quantile_double("sketch", lit(probability)).alias(name)
        for name, probability in QUARTILES.items()
    ]
    return aggregate_with_salting(values_df, {"sketch": sketch}, keys).select(
        *keys, *quartiles
    )


def approximate_summary(
    df: DataFrame, columns: Sequence[str], rank_error: float = 0.001
) -> DataFrame:
    """Compute ``profile.summarize`` with approximate quartiles. All other statistics are exact."""
    quartiles_df = approximate_quartiles(
        unpivot_finite_values(df, columns), ["column_name"], rank_error
    )
    return build_summary_from_quartiles(quartiles_df, df, columns)


def approximate_box_plots(
    df: DataFrame, columns: Sequence[str], by: str, rank_error: float = 0.01
) -> DataFrame:
    """Estimate quartiles per group and column, with an exact count outside their IQR fences."""
    keys = [by, "column_name"]
    quartile_columns = ["q1", "median", "q3"]
    values_df = unpivot_finite_values(df, columns, by=[by])
    quartiles_df = approximate_quartiles(values_df, keys, rank_error).toDF(
        *keys, *quartile_columns
    )
    quartile_lookup = LookupTable(
        quartiles_df.withColumns(iqr_fences(col("q1"), col("q3"))), keys
    )
    return (
        quartile_lookup.attach_to(values_df)
        .groupBy(*keys)
        .agg(
            count("*").alias("value_count"),
            *[F.max(name).alias(name) for name in quartile_columns],
            count_if(is_outside_fences()).alias("outlier_count"),
        )
    )


def cardinality_before_and_after(raw_df: DataFrame) -> DataFrame:
    """Estimate each column's raw and cleaned cardinality to show how many values cleansing merges.

    Values are hashed first so that the sketch has a single input type and counts null as a value.
    """
    with_cleaned_df = with_cleaned(raw_df.select(*RAW_COLUMNS))
    aggregates = {}
    for name in with_cleaned_df.columns:
        aggregates[f"{name}_sketch"] = _distinct_sketch(xxhash64(name))
        aggregates[f"{name}_has_null"] = MergeableAggregate(
            bool_or(isnull(name)), bool_or
        )
    stages = [("raw", "", RAW_COLUMNS), ("cleaned", CLEAN_PREFIX, CLEAN_COLUMNS)]
    return aggregate_with_salting(with_cleaned_df, aggregates).select(
        explode_rows(
            {
                "stage": stage,
                "column_name": name,
                "distinct_estimate": hll_sketch_estimate(f"{prefix}{name}_sketch"),
                "has_null": coalesce(f"{prefix}{name}_has_null", lit(False)),
            }
            for stage, prefix, columns in stages
            for name in columns
        )
    )


def rolling_cardinality(cleaned_df: DataFrame, window_days: int = 30) -> DataFrame:
    """Compute trailing-window row counts and distinct customer and product estimates per sales day.

    Each day is sketched once, and the sketches rather than the rows are replicated to later days.
    """
    aggregates = {
        "rows": MergeableAggregate(count("*")),
        "customers": _distinct_sketch(null_if_unknown("customerid")),
        "products": _distinct_sketch(null_if_unknown("stockcode")),
    }
    dated_df = cleaned_df.withColumn("sale_day", utc_day(col("timestamp")))
    day_offsets = when(isnotnull("sale_day"), sequence(lit(0), lit(window_days - 1)))
    return (
        aggregate_with_salting(dated_df, aggregates, by=["sale_day"])
        .withColumn("age", explode(day_offsets))
        .groupBy(date_add("sale_day", "age").alias("day"))
        .agg(
            F.min("age").alias("least_age"),
            F.sum("rows").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("customers")).alias("customer_estimate"),
            hll_sketch_estimate(hll_union_agg("products")).alias("product_estimate"),
        )
        .filter(col("least_age") == 0)
        .drop("least_age")
    )
