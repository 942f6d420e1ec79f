"""Cleanse raw invoice lines in a single projection, without shuffling or dropping rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from tillwash.functions import repairs
from tillwash.functions.times import parse_invoice_time

CLEAN_PREFIX = "clean_"

# Maps each warehouse column, in schema order, to its source column and cleansing rule.
RULES = {
    "description": ("description", repairs.repair_description),
    "customerid": ("customerid", repairs.repair_customer_id),
    "country": ("country", lambda country: country),
    "timestamp": ("invoicedate", parse_invoice_time),
    "invoiceno": ("invoiceno", repairs.repair_invoice_no),
    "quantity": ("quantity", repairs.repair_quantity),
    "unitprice": ("unitprice", repairs.repair_unit_price),
    "stockcode": ("stockcode", repairs.repair_stock_code),
}

# Schema inference treats these as numeric if their values in a file are all digits.
_TEXT_COLUMNS = ("description", "country", "invoicedate", "invoiceno", "stockcode")


def cleaned_value(name: str) -> Column:
    """Return the expression that derives a warehouse column from the raw row."""
    source, rule = RULES[name]
    return rule(col(source).cast("string") if source in _TEXT_COLUMNS else col(source))


def _as_nullable(value: Column) -> Column:
    """Mark a column nullable to match the warehouse schema. The optimizer drops the dead branch."""
    return when(lit(False), None).otherwise(value)


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Convert all column names to lowercase."""
    return df.toDF(*[name.lower() for name in df.columns])


def clean_retail(raw: DataFrame, keep: Sequence[str | Column] = ()) -> DataFrame:
    """Apply all cleansing rules to produce the warehouse schema. Supports batch and streaming.

    Input columns are resolved by name, regardless of case or order. ``keep`` lists extra columns,
    or expressions over the raw row, to append after the eight cleaned columns.
    """
    cleaned = [_as_nullable(cleaned_value(name)).alias(name) for name in RULES]
    return lowercase_columns(raw).select(*cleaned, *keep)


def with_cleaned(raw: DataFrame, *names: str) -> DataFrame:
    """Add a ``clean_<name>`` column for each named warehouse column, or for all by default."""
    return raw.select(
        "*", *[cleaned_value(n).alias(CLEAN_PREFIX + n) for n in names or RULES]
    )


def clean_column(raw: DataFrame, name: str) -> DataFrame:
    """Apply a single cleansing rule, replacing its source column with the result."""
    source, _ = RULES[name]
    df = lowercase_columns(raw)
    return df.withColumn(source, cleaned_value(name)).withColumnRenamed(source, name)
