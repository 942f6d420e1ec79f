"""As-of join: match each row to the latest event for its key at or before its timestamp."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, last, lead, lit, struct, when

from tillwash.functions.times import SECONDS_PER_DAY, period_number
from tillwash.operators.lookup import lookup
from tillwash.session import checkpoint

PERIOD_SECONDS = 14 * SECONDS_PER_DAY


def as_of_join(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    pick: Callable[[str], Column] = F.max,
) -> DataFrame:
    """Add ``match``, a struct of the latest event's ``timestamp`` and ``value``, or null.

    Both sides need ``keys`` and ``timestamp``. Events also need ``value`` and must have no nulls
    in these columns. ``pick`` is the aggregate that breaks ties between simultaneous events.

    To avoid joining each row to all earlier events, both sides are aggregated into one timeline
    with a row per key and timestamp. It is partitioned into 14-day periods to spread hot keys
    across tasks, and only the last event of each period is carried forward to later periods.
    """
    queries = df.select(*keys, "timestamp", lit(True).alias("asked"))
    timeline = (
        events.select(*keys, "timestamp", "value")
        .unionByName(queries, allowMissingColumns=True)
        .groupBy(*keys, "timestamp")
        .agg(pick("value").alias("value"), (count("asked") > 0).alias("asked"))
        .withColumn("period", period_number(col("timestamp"), PERIOD_SECONDS))
    )

    event = when(col("value").isNotNull(), struct("timestamp", "value"))
    period_window = Window.partitionBy(*keys, "period").orderBy("timestamp")
    running_window = period_window.rowsBetween(Window.unboundedPreceding, 0)
    forward_filled = checkpoint(
        timeline.select(
            *keys,
            "timestamp",
            "period",
            "asked",
            last(event, ignorenulls=True).over(running_window).alias("match"),
            lead("timestamp").over(period_window).isNull().alias("closes_period"),
        ).filter(col("asked") | col("closes_period"))
    )

    prior_window = (
        Window.partitionBy(*keys)
        .orderBy("period")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_matches = forward_filled.filter("closes_period").select(
        *keys,
        "period",
        last("match", ignorenulls=True).over(prior_window).alias("carried"),
    )
    matches = (
        forward_filled.filter("asked")
        .join(prior_matches, [*keys, "period"])
        .select(*keys, "timestamp", coalesce("match", "carried").alias("match"))
    )
    return lookup(df, matches, [*keys, "timestamp"])
