"""Numeric helpers that safely handle null, NaN and infinity."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, rint, when

IQR_MULTIPLIER = 1.5
FENCE_DECIMALS = 8


def finite_or_null(value: Column) -> Column:
    """Cast the value to double, returning null if it is NaN or infinite."""
    number = value.cast("double")
    return when(F.abs(number) < math.inf, number)


def is_positive(value: Column) -> Column:
    """Return whether the value is finite and positive. Spark sorts NaN above infinity."""
    return (value > 0) & (value < math.inf)


def line_amount() -> Column:
    """Return quantity times unit price, or null if the result is not finite."""
    return finite_or_null(col("quantity") * col("unitprice"))


def total(value: Column) -> Column:
    """Sum the column, returning zero if there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def stable_sum(value: Column) -> Column:
    """Sum a column of doubles with minimal sensitivity to row order.

    The integer parts sum exactly and the remainders stay small, so two sums over the same
    billion amounts still agree to a fraction of a cent, at far less cost than decimals.
    """
    rounded = rint(value)
    return total(rounded) + total(value - rounded)


def iqr_fences(q1: Column, q3: Column) -> dict[str, Column]:
    """Return the IQR outlier fences, rounded so floating-point error cannot misclassify a value."""
    margin = IQR_MULTIPLIER * (q3 - q1)
    return {
        "lower_fence": F.round(q1 - margin, FENCE_DECIMALS),
        "upper_fence": F.round(q3 + margin, FENCE_DECIMALS),
    }
