"""Two-stage salted aggregation for aggregates with large partial results.

A regular aggregation sends every task's sketch for a group to one task. With a million tasks, that
is hundreds of gigabytes. Here, tasks are assigned to salt buckets that are first merged in parallel.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    inline,
    lit,
    spark_partition_id,
)

NUM_SALT_BUCKETS = 1_000


@dataclass(frozen=True)
class MergeableAggregate:
    """A partial aggregate expression and the function that merges its results."""

    build: Column
    merge: Callable[[Column], Column] = F.sum


def aggregate_with_salting(
    df: DataFrame, aggregates: Mapping[str, MergeableAggregate], by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate in two stages, returning one row per ``by`` group and one column per aggregate."""
    salted_groups = df.withColumn(
        "_lane", spark_partition_id() % NUM_SALT_BUCKETS
    ).groupBy(*by, "_lane")
    partial_df = salted_groups.agg(
        *[agg.build.alias(name) for name, agg in aggregates.items()]
    )
    merge_exprs = [agg.merge(col(name)).alias(name) for name, agg in aggregates.items()]
    return partial_df.groupBy(*by).agg(*merge_exprs)


def estimate_frequent_values(
    df: DataFrame, column: str, min_share: float = 0.002
) -> DataFrame:
    """Return values found in at least ``min_share`` of the rows, with estimated count and share.

    Null counts as a value. The sketch error is below a quarter of ``min_share``, so there are no
    false negatives and no value with less than half of ``min_share`` is reported.
    """
    k = lit(math.ceil(2 / min_share))
    max_tracked = lit(math.ceil(16 / min_share))
    sketch = MergeableAggregate(
        call_function("approx_top_k_accumulate", col(column), max_tracked),
        lambda sketches: call_function("approx_top_k_combine", sketches, max_tracked),
    )
    aggregates = {"sketch": sketch, "total": MergeableAggregate(count("*"))}
    # Spark cannot combine zero sketches. Group by a constant so that empty input yields no groups.
    merged_df = aggregate_with_salting(
        df.withColumn("_all", lit(0)), aggregates, by=["_all"]
    )
    top_k = call_function("approx_top_k_estimate", col("sketch"), k)
    return (
        merged_df.select(inline(top_k).alias(column, "estimated_rows"), "total")
        .withColumn("estimated_share", col("estimated_rows") / col("total"))
        .filter(col("estimated_share") >= 0.75 * min_share)
        .drop("total")
    )
