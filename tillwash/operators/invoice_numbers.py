"""Gap detection for the six-digit invoice number sequence, which wraps around on overflow."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    explode,
    floor,
    isnotnull,
    lead,
    lit,
    nullif,
    regexp_extract,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)

from tillwash.functions import formats
from tillwash.functions.times import SECONDS_PER_DAY
from tillwash.operators.cleanse import cleaned_value
from tillwash.operators.filters import filter_without_pushdown
from tillwash.operators.quantiles import rank_values
from tillwash.schema import INVOICE_KEY
from tillwash.session import checkpoint

# A number with no other this close in its time window is an outlier, e.g. a misdated invoice.
NEIGHBOUR_DISTANCE = 10


def _gap_columns(lower: Column, upper: Column) -> list[Column]:
    return [
        (lower + 1).alias("first_missing"),
        (upper - 1).alias("last_missing"),
        (upper - lower - 1).alias("missing_count"),
    ]


def _get_numbers_per_window(raw_df: DataFrame, period_seconds: int) -> DataFrame:
    """Return each ``number`` per two-period sliding window (``stretch``, null if undated)."""
    digits = regexp_extract("invoiceno", r"^\s*[A-Za-z]?([0-9]{6})\s*\z", 1)
    invoices_df = raw_df.select(*INVOICE_KEY).distinct()
    parsed_df = invoices_df.select(
        nullif(digits, lit("")).cast("int").alias("number"),
        unix_seconds(cleaned_value("timestamp")).alias("time"),
        col("invoiceno").rlike(formats.CANCELLATION_PREFIX_PATTERN).alias("cancels"),
    )
    period_index = floor(col("time") / period_seconds)
    sale_time = when(~col("cancels"), col("time"))
    return (
        filter_without_pushdown(parsed_df, isnotnull("number"))
        .withColumn("stretch", explode(array(period_index - 1, period_index)))
        .groupBy("number", "stretch")
        .agg(F.min("time").alias("time"), F.min(sale_time).alias("sale_time"))
    )


def _find_global_gaps(numbers_df: DataFrame) -> DataFrame:
    used_df = numbers_df.select(
        col("number").alias("value"), lit(1).alias("row_count")
    ).distinct()
    # Pair adjacent numbers by rank, because ``lag`` would require a single partition.
    rank = col("first_rank")
    return (
        rank_values(used_df, keys=[])
        .select("value", explode(array(rank, rank + 1)).alias("pair"))
        .groupBy("pair")
        .agg(*_gap_columns(F.min("value"), F.max("value")))
        .filter(col("missing_count") > 0)
        .drop("pair")
    )


def _find_gaps_per_cycle(numbers_df: DataFrame, period_seconds: int) -> DataFrame:
    # Partition sizes are bounded: one row per ``stretch``, and one million numbers, respectively.
    number_window = Window.partitionBy("number")
    sequence_window = Window.partitionBy("stretch").orderBy("number")
    range_window = sequence_window.rangeBetween(-NEIGHBOUR_DISTANCE, NEIGHBOUR_DISTANCE)
    sales_span = F.max("sale_time").over(number_window) - F.min("sale_time").over(
        number_window
    )
    is_boundary = bool_or("is_reused").over(range_window) & (
        count("*").over(range_window) > 1
    )
    lower, upper = col("below"), col("above")
    return (
        numbers_df.filter(isnotnull("stretch"))
        .withColumn("is_reused", sales_span > 2 * period_seconds)
        .withColumn("below", struct("number", "time", is_boundary.alias("is_edge")))
        .withColumn("above", lead(lower).over(sequence_window))
        .filter(lower["is_edge"] & upper["is_edge"] & (upper["time"] >= lower["time"]))
        .select(
            *_gap_columns(lower["number"], upper["number"]),
            timestamp_seconds(lower["time"]).alias("skipped_after"),
        )
        .filter(col("missing_count") > 0)
        .distinct()
    )


def find_missing_invoice_numbers(
    raw_df: DataFrame, period_seconds: int = 7 * SECONDS_PER_DAY
) -> DataFrame:
    """Return ranges of skipped invoice numbers, which indicate lost or mistyped invoices.

    Where numbers have been reused, each cycle is checked separately. A range is missing if the
    numbers on either side occur in order within one to two periods and no number in the range
    appears in that window; ``skipped_after`` is the timestamp of the preceding invoice. Two periods
    must be shorter than one cycle. Elsewhere, a range is missing if it never appears in the data,
    and ``skipped_after`` is null. Padding and a single-letter prefix are ignored.
    """
    numbers_df = checkpoint(_get_numbers_per_window(raw_df, period_seconds))
    global_gaps_df = _find_global_gaps(numbers_df)
    cycle_gaps_df = _find_gaps_per_cycle(numbers_df, period_seconds)
    return global_gaps_df.join(cycle_gaps_df, global_gaps_df.columns, "full")
