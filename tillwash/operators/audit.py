"""Data quality audits of raw invoice lines. All checks are evaluated in a single pass."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    isnull,
    lit,
    pmod,
    row_number,
    struct,
    try_divide,
    when,
)

from tillwash.functions import formats
from tillwash.functions.checks import Check, flag, select_checks
from tillwash.functions.rows import row_hash
from tillwash.operators.cleanse import CLEAN_PREFIX, with_cleaned
from tillwash.operators.filters import flag_columns, explode_by_condition
from tillwash.operators.profile import aggregate_rows, value_counts
from tillwash.sources.views import RAW_VIEW, query_view

AUDIT_CHECKS = select_checks(
    [
        "customerid_null",
        "description_null",
        "description_placeholder",
        "quantity_negative",
        "unitprice_negative",
        "invoice_invalid",
        "invoice_c_prefix",
        "stockcode_not_plain",
        "stockcode_no_format",
        "stockcode_two_letters",
    ]
)
CLEANSING_CHECKS = select_checks(
    [
        "invoice_invalid",
        "invoice_c_prefix",
        "quantity_negative",
        "unitprice_negative",
        "stockcode_two_letters",
        "stockcode_lower_suffix",
        "stockcode_invalid",
        "customerid_null",
        "description_null",
        "description_placeholder",
        "description_quotes",
    ]
)
SAMPLED_CHECKS = select_checks(
    [
        "customerid_null",
        "description_null",
        "quantity_negative",
        "unitprice_negative",
        "invoice_invalid",
        "stockcode_not_plain",
    ]
)

_FORMAT_VIOLATIONS_SQL = f"""
    SELECT rule_name, {RAW_VIEW}.*
    FROM {RAW_VIEW}
    LATERAL VIEW explode(array(
        CASE WHEN invoiceno NOT RLIKE :invoice_format THEN 'invoice_format' END,
        CASE WHEN stockcode NOT RLIKE :stockcode_format THEN 'stockcode_format' END
    )) AS rule_name
    WHERE rule_name IS NOT NULL
"""


def count_flagged(
    df: DataFrame, checks: Mapping[str, Check] = AUDIT_CHECKS
) -> DataFrame:
    """Return the count and fraction of rows flagged by each check."""
    aggregations = [
        {
            "check_name": name,
            "flagged_rows": count_if(check.flag()),
            "total_rows": count("*"),
        }
        for name, check in checks.items()
    ]
    counts = aggregate_rows(df, aggregations)
    return counts.withColumn("flagged_share", try_divide("flagged_rows", "total_rows"))


def get_violations_by_check(
    df: DataFrame, checks: Mapping[str, Check] = AUDIT_CHECKS
) -> dict[str, DataFrame]:
    """Return a lazily evaluated DataFrame of violating rows for each check."""
    return {name: df.filter(check.flag()) for name, check in checks.items()}


def register_violation_views(
    df: DataFrame, checks: Mapping[str, Check] = AUDIT_CHECKS
) -> None:
    """Register each check's violating rows as the temp view ``violations_<check>``."""
    for name, violations in get_violations_by_check(df, checks).items():
        violations.createOrReplaceTempView(f"violations_{name}")


def find_format_violations(raw: DataFrame) -> DataFrame:
    """Register ``raw`` as the view ``data`` and return a row per identifier format violation."""
    return query_view(
        raw,
        _FORMAT_VIOLATIONS_SQL,
        invoice_format=formats.INVOICE_NUMBER_PATTERN,
        stockcode_format=formats.NUMERIC_CODE_PATTERN,
    )


def before_and_after_counts(
    checks: Mapping[str, Check] = CLEANSING_CHECKS,
) -> dict[str, Column]:
    """Build a struct of before/after row counts per check, to aggregate ``with_cleaned`` output."""
    conditions = {
        "all_rows": (lit(True), lit(True)),
        "date_null": (isnull("invoicedate"), isnull("clean_timestamp")),
        **{
            name: (check.flag(), check.flag(CLEAN_PREFIX))
            for name, check in checks.items()
        },
    }
    return {
        name: struct(
            count_if(raw).alias("rows_before"), count_if(clean).alias("rows_after")
        )
        for name, (raw, clean) in conditions.items()
    }


def format_counts(value: Column, patterns: Mapping[str, str]) -> dict[str, Column]:
    """Build aggregates that count rows per format and reconcile them with the total.

    The patterns must be mutually exclusive.
    """
    counts = {
        f"{name}_rows": count_if(value.rlike(pattern))
        for name, pattern in patterns.items()
    }
    matched = sum(counts.values())
    return {
        **counts,
        "unmatched_rows": count(value) - matched,
        "null_rows": count("*") - count(value),
        "total_rows": count("*"),
        "reconciled": matched == count("*"),
    }


def reconcile_stock_code_formats(raw: DataFrame) -> DataFrame:
    """Count stock codes per format before and after cleansing, and report whether all match."""
    return aggregate_rows(
        with_cleaned(raw, "stockcode"),
        [
            {"stage": stage, **format_counts(col(column), patterns)}
            for stage, column, patterns in [
                ("raw", "stockcode", formats.RAW_CODE_FORMATS),
                ("cleaned", "clean_stockcode", formats.CLEAN_CODE_FORMATS),
            ]
        ],
    )


def count_defect_combinations(raw: DataFrame) -> DataFrame:
    """Count lines per combination of defects to help identify shared root causes."""
    defects = {
        "customerid_null": flag("customerid_null"),
        "description_missing": flag("description_missing"),
        "quantity_negative": flag("quantity_negative"),
        "unitprice_not_positive": flag("unitprice_not_positive"),
        "invoice_c_prefix": flag("invoice_c_prefix"),
        "stockcode_changed": col("stockcode") != col("clean_stockcode"),
        "date_unreadable": isnull("clean_timestamp"),
    }
    flags = with_cleaned(raw, "stockcode", "timestamp").select(*flag_columns(defects))
    return value_counts(flags, *defects)


def sample_violations(
    df: DataFrame,
    checks: Mapping[str, Check] = SAMPLED_CHECKS,
    size: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Uniformly sample up to ``size`` distinct flagged rows per check.

    Rows with the smallest seeded hashes are selected, so row order and duplicates have no effect.
    To avoid shuffling every flagged row, a first pass splits the hashes into ``size`` buckets. If
    none is empty, their minima are ``size`` distinct hashes, so the largest is a safe cutoff.
    """
    conditions = {name: check.flag() for name, check in checks.items()}
    flagged = explode_by_condition(df, conditions, "check_name")
    hashed = flagged.withColumn("_draw", row_hash(df.columns, seed))
    cutoffs = (
        hashed.groupBy("check_name", pmod("_draw", lit(size)))
        .agg(F.min("_draw").alias("least"))
        .groupBy("check_name")
        .agg(when(count("*") == size, F.max("least")).alias("_cutoff"))
    )
    candidates = hashed.join(broadcast(cutoffs), "check_name").filter(
        isnull("_cutoff") | (col("_draw") <= col("_cutoff"))
    )
    rank = row_number().over(
        Window.partitionBy("check_name").orderBy("_draw", *df.columns)
    )
    ranked = candidates.distinct().withColumn("_place", rank)
    return ranked.filter(col("_place") <= size).select(*flagged.columns)
