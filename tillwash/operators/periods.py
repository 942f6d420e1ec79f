"""Daily and monthly aggregation of raw invoice lines."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwash.functions.rows import alias_columns
from tillwash.functions.times import utc_day, utc_month
from tillwash.operators.cleanse import cleaned_value

PERIODS: dict[str, Callable[[Column], Column]] = {"day": utc_day, "month": utc_month}


def aggregate_by_period(
    raw_df: DataFrame,
    period: str,
    aggregates: Mapping[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute counts and sums per ``by`` group and ``day`` or ``month`` (null if unparseable).

    Date parsing is the most expensive cleansing rule and many lines share a raw date, so lines are
    pre-aggregated by raw date to avoid parsing every row.
    """
    per_date_df = raw_df.groupBy(*by, "invoicedate").agg(*alias_columns(aggregates))
    return per_date_df.groupBy(
        *by, PERIODS[period](cleaned_value("timestamp")).alias(period)
    ).agg(*[F.sum(name).alias(name) for name in aggregates])
