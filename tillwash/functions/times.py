"""Invoice timestamp helpers. Source times are implicitly UTC; the session time zone is never used."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_from_unix_date,
    floor,
    lit,
    regexp_replace,
    substring,
    timestamp_seconds,
    unix_seconds,
)

from tillwash.schema import UNKNOWN_MONTH

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

# M/d/yyyy, one space and H:m with optional seconds. Anything after the next space is ignored.
_INVOICE_TIME_PATTERN = (
    r"(1[0-2]|0?[1-9])/([0-9]{1,2})/(?!0000)([0-9]{4}) "
    r"((?:[01]?[0-9]|2[0-3])(?::[0-5]?[0-9]){1,2})(?: .*)?"
)


def parse_invoice_time(text: Column) -> Column:
    """Parse a raw invoice date into a timestamp, returning null if it is invalid.

    A single regex replacement validates the format and rewrites it in ISO order, which Spark casts
    faster than it parses a date pattern. Non-matching text is reduced to just the separators.
    """
    iso_text = regexp_replace(
        text, rf"(?s)^(?:{_INVOICE_TIME_PATTERN}\z|.*)", "$3-$1-$2 $4"
    )
    since_epoch = iso_text.try_cast("timestamp_ntz") - lit("1970-01-01").cast(
        "timestamp_ntz"
    )
    return timestamp_seconds(since_epoch.cast("bigint"))


def period_number(timestamp: Column, period_seconds: int) -> Column:
    """Return the number of complete periods between the Unix epoch and ``timestamp``."""
    return floor(unix_seconds(timestamp) / period_seconds)


def truncate_to_utc_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_seconds(
        period_number(timestamp, SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_number(timestamp, SECONDS_PER_DAY).cast("int"))


def format_year_month(day: Column) -> Column:
    """Format a date as ``yyyy-MM``."""
    return substring(day.cast("string"), 1, 7)


def utc_month(timestamp: Column) -> Column:
    """Return the UTC month of a timestamp as ``yyyy-MM``."""
    return format_year_month(utc_day(timestamp))


def partition_month(timestamp: Column) -> Column:
    """Return the month partition value, or ``unknown`` if the timestamp is null."""
    return coalesce(utc_month(timestamp), lit(UNKNOWN_MONTH))
