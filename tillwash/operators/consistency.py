"""Completeness and consistency checks for raw invoice lines."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    get,
    grouping_id,
    isnotnull,
    lit,
    unix_date,
    when,
)

from tillwash.functions.checks import Check, select_checks
from tillwash.functions.repairs import null_if_unknown
from tillwash.functions.rows import explode_rows, alias_columns
from tillwash.operators.cleanse import with_cleaned
from tillwash.operators.filters import filter_without_pushdown
from tillwash.operators.frames import fill_missing_keys
from tillwash.operators.periods import aggregate_by_period
from tillwash.operators.profile import value_counts, typed_value_columns
from tillwash.schema import INVOICE_KEY, RAW_COLUMNS

DAILY_CHECKS = select_checks(
    ["customerid_null", "description_null", "quantity_negative", "unitprice_negative"]
)

# Expected functional dependencies, as (determinant, dependent) column pairs.
EXPECTED_DEPENDENCIES = (
    ("stockcode", "description"),
    ("description", "stockcode"),
    ("stockcode", "unitprice"),
    ("customerid", "country"),
    ("invoiceno", "customerid"),
    ("invoiceno", "invoicedate"),
)


def has_invoice_key() -> Column:
    """Return whether both invoice key columns of a raw line are non-null."""
    return reduce(and_, [isnotnull(name) for name in INVOICE_KEY])


def compute_daily_alerts(
    raw: DataFrame,
    checks: Mapping[str, Check] = DAILY_CHECKS,
    lookback_days: int = 7,
    factor: int = 2,
) -> DataFrame:
    """Compute daily failure rates per check and alert above ``factor`` times the trailing rate."""
    counts = {name: count_if(check.flag()) for name, check in checks.items()}
    per_day = aggregate_by_period(raw, "day", {"row_count": count("*"), **counts})
    per_check = filter_without_pushdown(per_day, isnotnull("day")).select(
        "day",
        explode_rows(
            {
                "check_name": name,
                "row_count": col("row_count"),
                "flagged_rows": col(name),
            }
            for name in checks
        ),
    )
    # Each window partition holds only one row per calendar day.
    window = (
        Window.partitionBy("check_name")
        .orderBy(unix_date("day"))
        .rangeBetween(-lookback_days, -1)
    )
    row_count = col("row_count")
    flagged_count = col("flagged_rows")
    baseline_rows = F.sum(row_count).over(window)
    baseline_flagged = F.sum(flagged_count).over(window)

    def multiply_decimal(left: Column, right: Column) -> Column:
        return left.cast("decimal(18, 0)") * right.cast("decimal(18, 0)")

    exceeds_threshold = multiply_decimal(
        flagged_count, baseline_rows
    ) > multiply_decimal(factor * baseline_flagged, row_count)
    return per_check.withColumns(
        {
            "flagged_share": flagged_count / row_count,
            "baseline_share": baseline_flagged / baseline_rows,
            "alert": coalesce(exceeds_threshold, lit(False)),
        }
    )


def build_completeness_cube(raw: DataFrame) -> DataFrame:
    """Count non-null values by country and month, with subtotals and a grand total."""
    counts = {
        "row_count": count("*"),
        "customerid_count": count("customerid"),
        "description_count": count("description"),
        "complete_rows": count_if(
            reduce(and_, [isnotnull(name) for name in RAW_COLUMNS])
        ),
    }
    # Pre-aggregate to the finest grain because the cube expands each input row into four.
    pre_aggregated = aggregate_by_period(raw, "month", counts, by=["country"])
    levels = lit(["country_month", "country", "month", "total"])
    level = get(levels, grouping_id().cast("int"))
    return (
        pre_aggregated.cube("country", "month")
        .agg(level.alias("level"), *[F.sum(name).alias(name) for name in counts])
        .select("level", "country", "month", *counts)
    )


def count_dependency_violations(
    df: DataFrame, pairs: Sequence[tuple[str, str]] = EXPECTED_DEPENDENCIES
) -> DataFrame:
    """Count functional dependency violations per column pair, where both columns are non-null.

    ``violating_rows`` is the minimum number of rows that must change for the dependency to hold.
    """
    value_pairs = df.select(
        explode_rows(
            {
                "pair": when(isnotnull(determinant) & isnotnull(dependent), index),
                **typed_value_columns(df.schema[determinant], "from_"),
                **typed_value_columns(df.schema[dependent], "to_"),
            }
            for index, (determinant, dependent) in enumerate(pairs)
        )
    ).filter(isnotnull("pair"))
    per_value = (
        value_counts(value_pairs, *value_pairs.columns)
        .groupBy("pair", "from_text", "from_number")
        .agg(F.sum("row_count").alias("rows"), F.max("row_count").alias("agreeing"))
    )
    counts = {
        "row_count": F.sum("rows"),
        "determinant_values": count("*"),
        "conflicting_values": count_if(col("rows") > col("agreeing")),
        "violating_rows": F.sum(col("rows") - col("agreeing")),
    }
    metrics = per_value.groupBy("pair").agg(*alias_columns(counts))
    names = get(lit([list(pair) for pair in pairs]), col("pair"))
    all_pairs = [{"pair": index} for index in range(len(pairs))]
    return fill_missing_keys(metrics, all_pairs, zeros=counts).select(
        names[0].alias("determinant"), names[1].alias("dependent"), *counts
    )


def find_conflicting_invoices(raw: DataFrame) -> DataFrame:
    """Return invoices with more than one known customer or more than one country."""
    line_counts = value_counts(
        raw.filter(has_invoice_key()), *INVOICE_KEY, "customerid", "country"
    )
    return (
        with_cleaned(line_counts, "customerid")
        .groupBy(*INVOICE_KEY)
        .agg(
            F.sum("row_count").alias("line_count"),
            count_distinct(null_if_unknown("clean_customerid")).alias("customer_count"),
            count_distinct("country").alias("country_count"),
        )
        .filter((col("customer_count") > 1) | (col("country_count") > 1))
    )
