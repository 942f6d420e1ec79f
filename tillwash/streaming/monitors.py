"""Data quality metrics for the feed. Each function accepts a streaming or batch DataFrame."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, unix_seconds, when

from tillwash.functions.checks import flag
from tillwash.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    utc_day,
    truncate_to_utc_hour,
)
from tillwash.operators.cleanse import cleaned_value
from tillwash.operators.outliers import Fences, find_outlier_rows
from tillwash.operators.profile import describe
from tillwash.schema import RAW_COLUMNS
from tillwash.streaming.feed import deduplicate_messages

# Maps each hourly metric to the check it counts.
HOURLY_CHECKS = {
    "null_customers": "customerid_null",
    "missing_descriptions": "description_missing",
    "negative_quantities": "quantity_negative",
    "negative_prices": "unitprice_negative",
    "invalid_invoices": "invoice_invalid",
    "invalid_stock_codes": "stockcode_no_format",
}

# Exclusive upper bound of each lateness bucket, in seconds.
LATENESS_LIMITS = {
    "early": 0,
    "within_hour": SECONDS_PER_HOUR,
    "within_day": SECONDS_PER_DAY,
    "within_week": 7 * SECONDS_PER_DAY,
}


def hourly_quality(messages: DataFrame) -> DataFrame:
    """Count all messages and those flagged by each check, grouped by the hour they were sent."""
    flags_df = messages.select(
        "message_id",
        truncate_to_utc_hour(col("sent_at")).alias("hour_start"),
        *[flag(check).alias(name) for name, check in HOURLY_CHECKS.items()],
    )
    return (
        deduplicate_messages(flags_df)
        .groupBy("hour_start")
        .agg(
            count("*").alias("message_count"),
            *[count_if(name).alias(name) for name in HOURLY_CHECKS],
        )
    )


def lateness_by_day(messages: DataFrame) -> DataFrame:
    """Summarize the delay from invoice time to ``sent_at`` by send date and lateness bucket."""
    delays_df = messages.select(
        "message_id",
        utc_day(col("sent_at")).alias("sent_day"),
        (unix_seconds("sent_at") - unix_seconds(cleaned_value("timestamp"))).alias(
            "delay"
        ),
    )
    lateness = when(isnull("delay"), "unknown")
    for bucket, upper_bound in LATENESS_LIMITS.items():
        lateness = lateness.when(col("delay") < upper_bound, bucket)
    return (
        deduplicate_messages(delays_df)
        .groupBy("sent_day", lateness.otherwise("later").alias("lateness"))
        .agg(
            count("*").alias("message_count"), F.max("delay").alias("max_delay_seconds")
        )
    )


def running_profile(messages: DataFrame) -> DataFrame:
    """Compute completeness and summary statistics per raw column; empty until a message arrives."""
    profile_df = describe(deduplicate_messages(messages).select(*RAW_COLUMNS))
    return profile_df.filter(col("non_null_count") + col("null_count") > 0)


def outlier_alerts(messages: DataFrame, fences: Fences) -> DataFrame:
    """Return one alert per message and column whose raw value is outside the precomputed fences."""
    alerts_df = find_outlier_rows(messages, fences).select(
        "message_id", "column_name", "sent_at", "stockcode", "raw_value", "side"
    )
    return alerts_df.dropDuplicates(["message_id", "column_name"])
