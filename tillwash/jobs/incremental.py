"""Incremental table updates that rewrite only the affected partitions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    isnotnull,
    isnull,
    lit,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from tillwash.functions.times import partition_month
from tillwash.operators.cleanse import clean_retail
from tillwash.operators.compare import diff_partitions
from tillwash.operators.filters import filter_without_pushdown
from tillwash.operators.lookup import lookup
from tillwash.schema import CLEAN_SCHEMA, ENVELOPE_FIELDS, INVOICE_KEY
from tillwash.session import checkpoint_with_metrics
from tillwash.sources.invoice_slices import InvoiceSlices
from tillwash.sources.warehouse import TableLayout, WarehouseTable

_MONTH_FIELD = StructField("month", StringType())

# A sale and its cancellation share an invoice number after cleansing, so merge on the raw key.
_SOURCE_KEY = [f"source_{name}" for name in INVOICE_KEY]
_SOURCE_FIELDS = [StructField(name, StringType()) for name in _SOURCE_KEY]

MONTHLY_LAYOUT = TableLayout(StructType([*CLEAN_SCHEMA, _MONTH_FIELD]), "month")


def mergeable_layout(slices: InvoiceSlices = InvoiceSlices()) -> TableLayout:
    """Return the layout for a table of cleaned lines that supports invoice upserts."""
    return slices.layout(StructType([*CLEAN_SCHEMA, *ENVELOPE_FIELDS, *_SOURCE_FIELDS]))


def with_month_partition(cleaned_df: DataFrame) -> DataFrame:
    """Add the ``month`` partition column to cleaned lines."""
    return cleaned_df.withColumn("month", partition_month(col("timestamp")))


def refresh_changed_months(raw_df: DataFrame, table: WarehouseTable) -> DataFrame:
    """Sync a ``MONTHLY_LAYOUT`` table with the cleaned extract, skipping unchanged partitions.

    Returns each month's ``action`` and its row counts before and after the refresh.
    """
    cleaned_df = with_month_partition(clean_retail(raw_df))
    action, month = col("action"), col("month")
    changes_df, changed_months = checkpoint_with_metrics(
        diff_partitions(table.read(), cleaned_df, ["month"]),
        write=collect_list(when(action.isin("added", "replaced"), month)),
        drop=collect_list(when(action == "removed", month)),
    )
    if changed_months["write"] or changed_months["drop"]:
        updates_df = filter_without_pushdown(
            cleaned_df, month.isin(changed_months["write"])
        )
        table.replace_partitions(updates_df, drop=changed_months["drop"])
    row_counts_df = table.read().groupBy("month").agg(count("*").alias("rows_after"))
    return changes_df.join(row_counts_df, "month", "left").fillna({"rows_after": 0})


def _prepare_merge_lines(messages_df: DataFrame, table: WarehouseTable) -> DataFrame:
    source_key = [
        col(name).alias(alias) for name, alias in zip(INVOICE_KEY, _SOURCE_KEY)
    ]
    cleaned_df = clean_retail(messages_df, keep=["message_id", "sent_at", *source_key])
    partition_column = InvoiceSlices.of(table).slice_of(
        col("timestamp"), col("source_invoiceno")
    )
    return cleaned_df.select("*", partition_column)


def load_mergeable(raw_df: DataFrame, table: WarehouseTable) -> None:
    """Overwrite a ``mergeable_layout`` table with a full extract, setting envelope fields to null."""
    null_envelope = {
        field.name: lit(None).cast(field.dataType) for field in ENVELOPE_FIELDS
    }
    table.replace(_prepare_merge_lines(raw_df.withColumns(null_envelope), table))


def merge_invoices(feed_df: DataFrame, table: WarehouseTable) -> None:
    """Upsert the latest version of each invoice, replacing all of its existing lines.

    Messages without a complete invoice key are all inserted. The table stores ``message_id`` and
    ``sent_at``, so feeds can be replayed, split or merged out of order with the same result.
    The invoice key determines the partition, so only partitions present in the feed are read.
    """
    messages_df, metrics = checkpoint_with_metrics(
        _prepare_merge_lines(feed_df, table), slices=collect_set(table.partition_by)
    )
    if not metrics["slices"]:
        return
    existing_df = table.read().filter(col(table.partition_by).isin(metrics["slices"]))
    deduplicated_df = (
        existing_df.filter(isnotnull("message_id")).unionByName(messages_df).distinct()
    )
    invoice_groups = deduplicated_df.dropna(subset=_SOURCE_KEY).groupBy(*_SOURCE_KEY)
    latest_df = invoice_groups.agg(F.max("sent_at").alias("latest"))
    joined_df = lookup(
        existing_df.filter(isnull("message_id")).unionByName(deduplicated_df),
        latest_df,
        _SOURCE_KEY,
    )
    merged_df = joined_df.filter(isnull("latest") | (col("sent_at") == col("latest")))
    table.replace_partitions(merged_df.drop("latest"))
