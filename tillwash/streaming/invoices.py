"""Maintain a table of current invoice totals as corrections arrive."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillwash.functions.numbers import line_amount, total
from tillwash.operators.cleanse import cleaned_value
from tillwash.operators.consistency import has_invoice_key
from tillwash.schema import INVOICE_KEY
from tillwash.sources.invoice_slices import InvoiceSlices
from tillwash.sources.warehouse import TableLayout, WarehouseTable
from tillwash.streaming.feed import deduplicate_messages
from tillwash.streaming.sinks import StreamConfig, for_each_update, merge_rows

_TOTALS_SCHEMA = (
    StructType()
    .add("invoiceno", "string")
    .add("invoicedate", "string")
    .add("sent_at", "timestamp")
    .add("line_count", "long")
    .add("total_quantity", "long")
    .add("total_amount", "double")
)


def invoice_totals_layout(partitioning: InvoiceSlices = InvoiceSlices()) -> TableLayout:
    """Return the layout of the table maintained by ``track_invoice_totals``."""
    return partitioning.layout(_TOTALS_SCHEMA)


def aggregate_submission_totals(messages: DataFrame) -> DataFrame:
    """Aggregate totals for each invoice submission, updating them as its lines arrive."""
    lines_df = messages.filter(has_invoice_key()).select(
        "message_id",
        *INVOICE_KEY,
        "sent_at",
        cleaned_value("quantity").alias("units"),
        F.abs(line_amount()).alias("amount"),
    )
    return (
        deduplicate_messages(lines_df)
        .groupBy(*INVOICE_KEY, "sent_at")
        .agg(
            count("*").alias("line_count"),
            total(col("units")).alias("total_quantity"),
            total(col("amount")).alias("total_amount"),
        )
    )


def track_invoice_totals(
    messages: DataFrame, table: WarehouseTable, config: StreamConfig
) -> StreamingQuery:
    """Upsert one row per invoice into a table that uses ``invoice_totals_layout``.

    The latest ``sent_at`` takes precedence, with ties broken by the highest ``line_count``, so the
    result is independent of arrival order. Each micro-batch rewrites only the affected partitions.
    """
    upsert = partial(
        merge_rows, table=table, keys=INVOICE_KEY, version=["sent_at", "line_count"]
    )
    partition_col = InvoiceSlices.of(table).slice_of(
        cleaned_value("timestamp"), col("invoiceno")
    )
    return for_each_update(
        aggregate_submission_totals(messages).select("*", partition_col), upsert, config
    )
