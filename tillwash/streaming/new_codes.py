"""Track stock codes that appear in the feed but have never been stored in the warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillwash.functions.repairs import is_known
from tillwash.operators.cleanse import cleaned_value
from tillwash.operators.lookup import LookupTable
from tillwash.sources.warehouse import TableLayout, WarehouseTable
from tillwash.streaming.feed import deduplicate_messages
from tillwash.streaming.sinks import StreamConfig, for_each_update, merge_rows

NEW_CODES_LAYOUT = TableLayout(
    StructType()
    .add("stockcode", "string")
    .add("first_sent_at", "timestamp")
    .add("last_sent_at", "timestamp")
    .add("message_count", "long")
)


def track_new_stock_codes(
    messages: DataFrame, lines: DataFrame, table: WarehouseTable, config: StreamConfig
) -> StreamingQuery:
    """Maintain a ``NEW_CODES_LAYOUT`` table of feed stock codes missing from the cleaned ``lines``.

    A second table, suffixed ``_totals``, stores message counts for all codes, known or not. The
    catalogue filter is applied only when publishing those totals: at startup and after each
    micro-batch. Restarting with a different catalogue therefore applies it retroactively.
    """
    totals_table = WarehouseTable(
        table.spark,
        f"{table.name}_totals",
        f"{table.location}_totals",
        NEW_CODES_LAYOUT,
    )
    catalogue = LookupTable(lines.select("stockcode").distinct(), ["stockcode"])
    code_messages = messages.select(
        "message_id", "sent_at", cleaned_value("stockcode").alias("stockcode")
    ).filter(is_known("stockcode"))
    code_totals = (
        deduplicate_messages(code_messages)
        .groupBy("stockcode")
        .agg(
            F.min("sent_at").alias("first_sent_at"),
            F.max("sent_at").alias("last_sent_at"),
            count("*").alias("message_count"),
        )
    )

    def publish_new_codes() -> None:
        table.replace(catalogue.unmatched(totals_table.read()))

    def upsert_and_publish(changes: DataFrame) -> None:
        merge_rows(changes, totals_table, keys=["stockcode"], version=["message_count"])
        publish_new_codes()

    publish_new_codes()
    return for_each_update(code_totals, upsert_and_publish, config)
