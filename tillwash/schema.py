"""Schemas for the invoice line tables and sentinel values for missing data."""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# A raw invoice line as delivered by the source system.
RAW_SCHEMA = StructType(
    [
        StructField("invoiceno", StringType()),
        StructField("stockcode", StringType()),
        StructField("description", StringType()),
        StructField("quantity", IntegerType()),
        StructField("invoicedate", StringType()),
        StructField("unitprice", DoubleType()),
        StructField("customerid", DoubleType()),
        StructField("country", StringType()),
    ]
)

# A cleaned invoice line in the warehouse. Exports map columns by position, so order matters.
CLEAN_SCHEMA = StructType(
    [
        StructField("description", StringType()),
        StructField("customerid", StringType()),
        StructField("country", StringType()),
        StructField("timestamp", TimestampType()),
        StructField("invoiceno", StringType()),
        StructField("quantity", LongType()),
        StructField("unitprice", DoubleType()),
        StructField("stockcode", StringType()),
    ]
)

# Each feed message wraps one raw invoice line in a metadata envelope.
ENVELOPE_FIELDS = [
    StructField("message_id", LongType()),
    StructField("sent_at", TimestampType()),
]
FEED_SCHEMA = StructType(ENVELOPE_FIELDS + RAW_SCHEMA.fields)

RAW_COLUMNS = tuple(RAW_SCHEMA.names)
CLEAN_COLUMNS = tuple(CLEAN_SCHEMA.names)
MEASURES = ("quantity", "unitprice")
RAW_NUMBERS = (*MEASURES, "customerid")

# Invoice numbers are reused, so an invoice needs a composite key of raw number and raw date.
INVOICE_KEY = ("invoiceno", "invoicedate")

UNKNOWN_ID = "00000"
UNKNOWN_MONTH = "unknown"
NO_DESCRIPTION = "No Description"
DESCRIPTION_PLACEHOLDER = "?"


def require_schema(actual: StructType, expected: StructType) -> None:
    """Raise ``ValueError`` unless both schemas have the same column names, order and types."""
    if actual.simpleString() != expected.simpleString():
        raise ValueError(
            f"expected {expected.simpleString()} but got {actual.simpleString()}"
        )
