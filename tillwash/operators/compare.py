"""Compare two versions of a table that has no primary key.

The versions are unioned and aggregated together, which avoids a join and lets duplicates be
combined before the shuffle.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    lit,
    shiftright,
    try_divide,
    when,
)

from tillwash.functions.numbers import line_amount, stable_sum, total
from tillwash.functions.rows import column, alias_columns, row_hash
from tillwash.functions.times import utc_day
from tillwash.operators.copies import COPIES, SHARE, count_row_occurrences
from tillwash.operators.profile import unpivot_cells, with_column_names
from tillwash.schema import UNKNOWN_ID

AMOUNT_TOLERANCE = 0.0005


def _union_versions(earlier: DataFrame, current: DataFrame) -> DataFrame:
    return earlier.withColumn("_current", lit(False)).unionByName(
        current.withColumn("_current", lit(True))
    )


def _when_earlier(value: Column) -> Column:
    return when(~col("_current"), value)


def _when_current(value: Column) -> Column:
    return when(col("_current"), value)


def _count_rows_by_version(earlier: DataFrame, current: DataFrame) -> DataFrame:
    return (
        _union_versions(earlier, current)
        .groupBy(*earlier.columns)
        .agg(
            count_if(~col("_current")).alias("earlier_copies"),
            count_if("_current").alias("current_copies"),
        )
    )


def diff_rows(earlier: DataFrame, current: DataFrame) -> DataFrame:
    """Return distinct rows whose count changed. An update appears as a removal and an addition."""
    before = col("earlier_copies")
    after = col("current_copies")
    columns = [column(name) for name in earlier.columns]
    return (
        count_row_occurrences(_union_versions(earlier, current), columns)
        .groupBy(SHARE, *columns)
        .agg(
            total(_when_earlier(col(COPIES))).alias("earlier_copies"),
            total(_when_current(col(COPIES))).alias("current_copies"),
        )
        .drop(SHARE)
        .filter(before != after)
        .withColumn("change", when(after > before, "added").otherwise("removed"))
    )


def compute_column_drift(earlier: DataFrame, current: DataFrame) -> DataFrame:
    """Measure drift in each column's null rate, cardinality and value distribution.

    ``distance`` is the total variation distance: 0 for identical distributions, 1 for disjoint.
    """
    before = col("earlier_copies")
    after = col("current_copies")
    rows_before = lit(earlier.count())
    rows_after = lit(current.count())
    is_null = isnull("text") & isnull("number")
    counts = {
        "earlier_nulls": total(when(is_null, before)),
        "current_nulls": total(when(is_null, after)),
        "earlier_distinct": count_if(before > 0),
        "current_distinct": count_if(after > 0),
        "new_values": count_if(before == 0),
        "vanished_values": count_if(after == 0),
    }
    # Decreases in relative frequency equal the increases, so only the decreases are needed.
    # Summing counts before dividing keeps the distance within [0, 1].
    has_decreased = try_divide(before, rows_before) > try_divide(after, rows_after)
    share_before = try_divide(total(when(has_decreased, before)), rows_before)
    share_after = try_divide(total(when(has_decreased, after)), rows_after)
    metrics = (
        _count_rows_by_version(
            unpivot_cells(earlier), unpivot_cells(current.select(*earlier.columns))
        )
        .groupBy("position")
        .agg(*alias_columns(counts), (share_before - share_after).alias("distance"))
    )
    return with_column_names(metrics, earlier, zeros=list(counts)).select(
        "column_name",
        try_divide("earlier_nulls", rows_before).alias("earlier_null_share"),
        try_divide("current_nulls", rows_after).alias("current_null_share"),
        *[
            "earlier_distinct",
            "current_distinct",
            "new_values",
            "vanished_values",
            "distance",
        ],
    )


def compute_control_totals(lines: DataFrame) -> DataFrame:
    """Return one row of control totals that identify a version of the cleaned table."""
    return lines.agg(
        count("*").alias("row_count"),
        total(col("quantity")).alias("total_quantity"),
        count_if(col("customerid") == UNKNOWN_ID).alias("unknown_customer_rows"),
        F.max("timestamp").alias("latest_timestamp"),
    )


def reconcile_days(loaded: DataFrame, source: DataFrame) -> DataFrame:
    """Compare the daily control totals of two cleaned tables to find stale days."""
    lines = _union_versions(loaded, source).withColumns(
        {"day": utc_day(col("timestamp")), "amount": line_amount()}
    )
    totals = lines.groupBy("day").agg(
        count_if(~col("_current")).alias("loaded_rows"),
        count_if("_current").alias("source_rows"),
        total(_when_earlier(col("quantity"))).alias("loaded_quantity"),
        total(_when_current(col("quantity"))).alias("source_quantity"),
        stable_sum(_when_earlier(col("amount"))).alias("loaded_amount"),
        stable_sum(_when_current(col("amount"))).alias("source_amount"),
    )
    is_balanced = (
        (col("loaded_rows") == col("source_rows"))
        & (col("loaded_quantity") == col("source_quantity"))
        & (F.abs(col("loaded_amount") - col("source_amount")) < AMOUNT_TOLERANCE)
    )
    status = (
        when(col("loaded_rows") == 0, "not_loaded")
        .when(col("source_rows") == 0, "not_in_source")
        .when(is_balanced, "balanced")
        .otherwise("different")
    )
    return totals.withColumn("status", status)


def diff_partitions(
    existing: DataFrame, desired: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return each partition's ``rows_before`` and the ``action`` needed to match ``desired``.

    Partitions are compared by sums of row hashes (126 bits in total), which ignore row order but
    detect duplicates. Only a few aggregates per partition are shuffled, never the rows.
    """
    hashes = {f"_hash_{seed}": row_hash(existing.columns, seed) for seed in (1, 2)}
    # 21-bit chunks can be summed over four trillion rows without overflow.
    chunks = [
        shiftright(name, shift).bitwiseAND(2**21 - 1)
        for name in hashes
        for shift in (0, 21, 42)
    ]
    sign = when(col("_current"), 1).otherwise(-1)
    checksums_match = reduce(and_, [F.sum(sign * chunk) == 0 for chunk in chunks])
    before = count_if(~col("_current"))
    after = count_if("_current")
    action = (
        when(before == 0, "added")
        .when(after == 0, "removed")
        .when((before == after) & checksums_match, "kept")
        .otherwise("replaced")
    )
    grouped = _union_versions(existing, desired).withColumns(hashes).groupBy(*keys)
    return grouped.agg(action.alias("action"), before.alias("rows_before"))
