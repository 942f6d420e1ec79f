"""Streaming jobs, each run until all available feed data has been processed."""

from pyspark.sql import DataFrame, SparkSession

from tillwash.operators.outliers import learn_fences
from tillwash.plans.cleansing import clean_retail
from tillwash.plans.profiling import describe_sql
from tillwash.plans.sql_parts import (
    CONDITIONS,
    CLEANED_LINES,
    MEASURE_BOX_PLOT_STATS,
    DISTINCT_MESSAGES,
    cleaned_subquery,
    finite_sum,
)
from tillwash.schema import MEASURES
from tillwash.session import work_folder
from tillwash.sources.tables import retail_feed_pattern, retail_lines
from tillwash.sources.warehouse import TableLayout, WarehouseTable
from tillwash.streaming import feed, invoices, monitors, new_codes
from tillwash.streaming.sinks import StreamConfig, append_to_folder, replace_table

_CLEANED_MESSAGES = cleaned_subquery(DISTINCT_MESSAGES, keep=", message_id, sent_at")


def _read_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.read_feed_stream(spark, retail_feed_pattern(data_dir))


def _available_now_config(spark: SparkSession) -> StreamConfig:
    return StreamConfig(work_folder(spark, "stream_progress"))


def _run_append_stream(stream: DataFrame, sink_name: str) -> DataFrame:
    spark = stream.sparkSession
    output_dir = work_folder(spark, sink_name)
    append_to_folder(
        stream, output_dir, _available_now_config(spark)
    ).awaitTermination()
    return spark.read.schema(stream.schema).parquet(output_dir)


def _run_complete_stream(aggregated_stream: DataFrame, sink_name: str) -> DataFrame:
    spark = aggregated_stream.sparkSession
    table = WarehouseTable.scratch(
        spark, sink_name, TableLayout(aggregated_stream.schema)
    )
    replace_table(
        aggregated_stream, table, _available_now_config(spark)
    ).awaitTermination()
    return table.read()


def stream_cleanse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and clean feed messages, append them to a Parquet sink and read it back."""
    return _run_append_stream(
        feed.clean_messages(_read_message_stream(spark, data_dir)), "cleaned_messages"
    )


STREAM_CLEANSE_SQL = f"""
    SELECT message_id, sent_at, * EXCLUDE (message_id, sent_at) FROM {_CLEANED_MESSAGES}
"""


def stream_hourly_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality check failures per hour of ``sent_at``."""
    return _run_complete_stream(
        monitors.hourly_quality(_read_message_stream(spark, data_dir)), "hourly_quality"
    )


STREAM_HOURLY_QUALITY_SQL = f"""
    SELECT date_trunc('hour', sent_at) AS hour_start, count(*) AS message_count,
        count(*) FILTER (customerid IS NULL) AS null_customers,
        count(*) FILTER ({CONDITIONS["description_missing"]}) AS missing_descriptions,
        count(*) FILTER (quantity < 0) AS negative_quantities,
        count(*) FILTER (unitprice < 0) AS negative_prices,
        count(*) FILTER ({CONDITIONS["invoice_invalid"]}) AS invalid_invoices,
        count(*) FILTER ({CONDITIONS["stockcode_no_format"]}) AS invalid_stock_codes
    FROM {DISTINCT_MESSAGES} GROUP BY 1
"""


def stream_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket each day's messages by the delay between invoice time and send time."""
    return _run_complete_stream(
        monitors.lateness_by_day(_read_message_stream(spark, data_dir)), "late_arrivals"
    )


STREAM_LATE_ARRIVALS_SQL = f"""
    SELECT sent_at::DATE AS sent_day,
        CASE WHEN delay IS NULL THEN 'unknown' WHEN delay < 0 THEN 'early'
            WHEN delay < 3600 THEN 'within_hour' WHEN delay < 86400 THEN 'within_day'
            WHEN delay < 604800 THEN 'within_week' ELSE 'later' END AS lateness,
        count(*) AS message_count, max(delay) AS max_delay_seconds
    FROM (SELECT *, floor(epoch(sent_at - "timestamp"))::BIGINT AS delay FROM {_CLEANED_MESSAGES})
    GROUP BY 1, 2
"""


def stream_running_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute completeness and summary statistics for each raw column of the feed."""
    return _run_complete_stream(
        monitors.running_profile(_read_message_stream(spark, data_dir)),
        "running_profile",
    )


STREAM_RUNNING_PROFILE_SQL = f"""
    SELECT * FROM ({describe_sql(DISTINCT_MESSAGES)}) WHERE non_null_count + null_count > 0
"""


def stream_outlier_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit alerts for messages with a quantity or price outside the current extract's IQR fences."""
    fences = learn_fences(retail_lines(spark, data_dir), MEASURES)
    return _run_append_stream(
        monitors.outlier_alerts(_read_message_stream(spark, data_dir), fences),
        "outlier_alerts",
    )


STREAM_OUTLIER_ALERTS_SQL = f"""
    SELECT message_id, column_name, sent_at, stockcode,
        if(column_name = 'quantity', quantity, unitprice) AS raw_value,
        if(raw_value < lower_fence, 'low', 'high') AS side
    FROM (SELECT *, unnest(['quantity', 'unitprice']) AS column_name FROM {DISTINCT_MESSAGES})
    JOIN {MEASURE_BOX_PLOT_STATS} USING (column_name)
    WHERE isfinite(raw_value) AND raw_value NOT BETWEEN lower_fence AND upper_fence
"""


def stream_invoice_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert and return the totals for the latest version of each invoice."""
    table = WarehouseTable.scratch(
        spark, "invoice_totals", invoices.invoice_totals_layout()
    )
    query = invoices.track_invoice_totals(
        _read_message_stream(spark, data_dir), table, _available_now_config(spark)
    )
    query.awaitTermination()
    return table.read().drop(table.partition_by)


STREAM_INVOICE_UPSERT_SQL = f"""
    SELECT invoiceno, invoicedate, sent_at, count(*) AS line_count,
        {finite_sum("abs(quantity::BIGINT)")}::BIGINT AS total_quantity,
        {finite_sum("abs(quantity * unitprice)")} AS total_amount
    FROM {DISTINCT_MESSAGES} WHERE invoiceno IS NOT NULL AND invoicedate IS NOT NULL GROUP BY 1, 2, 3
    QUALIFY sent_at = max(sent_at) OVER (PARTITION BY invoiceno, invoicedate)
"""


def stream_new_stock_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stock codes in the feed that are missing from the current cleaned extract."""
    table = WarehouseTable.scratch(spark, "new_stock_codes", new_codes.NEW_CODES_LAYOUT)
    query = new_codes.track_new_stock_codes(
        _read_message_stream(spark, data_dir),
        clean_retail(spark, data_dir),
        table,
        _available_now_config(spark),
    )
    query.awaitTermination()
    return table.read()


STREAM_NEW_STOCK_CODES_SQL = f"""
    SELECT stockcode, min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at,
        count(*) AS message_count
    FROM {_CLEANED_MESSAGES} ANTI JOIN {CLEANED_LINES} USING (stockcode)
    WHERE stockcode <> '00000' GROUP BY stockcode
"""
