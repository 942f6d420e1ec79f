"""Fallback parsing for invoice dates that the cleansing rule fails to parse or misparses."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    regexp_replace,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)

from tillwash.functions.times import SECONDS_PER_HOUR, parse_invoice_time
from tillwash.operators.filters import filter_without_pushdown
from tillwash.operators.repair_effects import build_invoice_date_map


@dataclass(frozen=True)
class DateFormatRule:
    """A regex rewrite from a known date format to the invoice format, plus an offset in hours."""

    name: str
    pattern: str
    rewrite: str
    hours: int = 0


# The first rule whose pattern matches the entire string is applied.
DATE_FORMAT_RULES = (
    DateFormatRule("afternoon", r"(\S+ (?:0?[1-9]|1[01]):\S+) PM", "$1", hours=12),
    DateFormatRule("after_midnight", r"(\S+ 12:\S+) AM", "$1", hours=-12),
    DateFormatRule("end_of_day", r"(\S+) 24:00(?::00)?", "$1 0:00", hours=24),
    DateFormatRule("fraction", r"(\d\d?/\d\d?/\d{4} \d\d?:\d\d?:\d\d?)\.\d+", "$1"),
    DateFormatRule("iso", r"(\d{4})-(\d\d)-(\d\d)[ T](\S+)", "$2/$3/$1 $4"),
    DateFormatRule("day_first", r"(1[3-9]|[23]\d)/(\d\d?)/(\d{4} \S+)", "$2/$1/$3"),
    DateFormatRule("two_digit_year", r"(\d\d?/\d\d?)/(\d\d \S+)", "$1/20$2"),
    DateFormatRule("date_only", r"(\d\d?/\d\d?/\d{4})", "$1 0:00"),
    DateFormatRule("extra_spaces", r" *(\S+) +(\S+) *", "$1 $2"),
)


def recover_dates(raw_df: DataFrame) -> DataFrame:
    """Return the distinct unparsed or misparsed raw dates with their most likely timestamps.

    ``reading`` and ``recovered_timestamp`` are null if no rule yields a valid date, e.g. for
    30 February. Day-first dates with a day of 12 or less are ambiguous and cannot be detected.
    """
    raw_date = col("invoicedate")
    first_match = coalesce(
        *[
            when(
                raw_date.rlike(rf"^{rule.pattern}\z"),
                struct(
                    lit(rule.name).alias("name"),
                    regexp_replace(raw_date, rf"^{rule.pattern}\z", rule.rewrite).alias(
                        "text"
                    ),
                    lit(rule.hours * SECONDS_PER_HOUR).alias("seconds"),
                ),
            )
            for rule in DATE_FORMAT_RULES
        ]
    )
    epoch_seconds = unix_seconds(parse_invoice_time(col("attempt.text"))) + col(
        "attempt.seconds"
    )
    dates_df = (
        build_invoice_date_map(raw_df.filter(raw_date.isNotNull()))
        .withColumn("attempt", first_match)
        .withColumn("recovered_timestamp", timestamp_seconds(epoch_seconds))
        .withColumn(
            "reading", when(isnotnull("recovered_timestamp"), col("attempt.name"))
        )
    )
    needs_recovery = isnull("timestamp") | (
        col("timestamp") != col("recovered_timestamp")
    )
    return filter_without_pushdown(dates_df.drop("attempt"), needs_recovery)
