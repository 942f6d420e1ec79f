"""Test streaming queries with edge-case messages across micro-batches, restarts and replays."""

from datetime import datetime
from pathlib import Path

import pytest

from tests.odd_tables import (
    generate_edge_case_lines,
    generate_edge_case_messages,
    write_dataset,
    write_table,
)
from tests.support import assert_matches_sql, assert_rows_equal, make_df, make_raw_line
from tillwash import WarehouseTable, clean_retail
from tillwash.operators.outliers import learn_fences
from tillwash.plans import streams
from tillwash.schema import MEASURES
from tillwash.session import temporary_settings
from tillwash.sources.invoice_slices import InvoiceSlices
from tillwash.sources.tables import retail_lines
from tillwash.sources.warehouse import TableLayout
from tillwash.streaming import feed, invoices, monitors, new_codes
from tillwash.streaming.sinks import StreamConfig, append_to_folder, replace_table


def delete_last_commit(config):
    """Delete the last checkpoint commit to simulate a crash between a batch's write and commit."""
    commits_dir = Path(config.checkpoint_path, "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


class InterruptedFeed:
    """A streaming file source populated in two stages, plus a batch dataset of the same messages."""

    def __init__(self, spark, base_dir):
        self.sent = generate_edge_case_messages(200)
        tables = {
            "retail_lines": generate_edge_case_lines(200),
            "retail_feed": self.sent,
        }
        self.data_dir = write_dataset(base_dir / "data", **tables)
        self.folder = base_dir / "feed"
        self.folder.mkdir()
        self.messages = feed.read_feed_stream(spark, str(self.folder), max_files=1)
        self.run = StreamConfig(str(base_dir / "progress"))

    def play(self, start_query):
        write_table(self.folder / "1.parquet", "retail_feed", self.sent[:90])
        write_table(self.folder / "2.parquet", "retail_feed", self.sent[90:170])
        start_query().awaitTermination()
        delete_last_commit(self.run)
        write_table(
            self.folder / "3.parquet", "retail_feed", self.sent[170:] + self.sent[:20]
        )
        start_query().awaitTermination()


@pytest.fixture
def interrupted(spark, tmp_path):
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield InterruptedFeed(spark, tmp_path)


def test_messages_are_appended_exactly_once(spark, interrupted, tmp_path):
    output_path = str(tmp_path / "cleaned")
    cleaned_df = feed.clean_messages(interrupted.messages)
    interrupted.play(lambda: append_to_folder(cleaned_df, output_path, interrupted.run))
    assert_matches_sql(
        spark.read.parquet(output_path),
        streams.STREAM_CLEANSE_SQL,
        interrupted.data_dir,
    )


def test_alerts_are_emitted_exactly_once(spark, interrupted, tmp_path):
    output_path = str(tmp_path / "alerts")
    data_dir = interrupted.data_dir
    fences = learn_fences(retail_lines(spark, data_dir), MEASURES)
    alerts_df = monitors.outlier_alerts(interrupted.messages, fences)
    interrupted.play(lambda: append_to_folder(alerts_df, output_path, interrupted.run))
    assert_matches_sql(
        spark.read.parquet(output_path), streams.STREAM_OUTLIER_ALERTS_SQL, data_dir
    )


@pytest.mark.parametrize(
    ("monitor", "statement"),
    [
        (monitors.hourly_quality, streams.STREAM_HOURLY_QUALITY_SQL),
        (monitors.lateness_by_day, streams.STREAM_LATE_ARRIVALS_SQL),
        (monitors.running_profile, streams.STREAM_RUNNING_PROFILE_SQL),
    ],
    ids=["hourly quality", "lateness", "running profile"],
)
def test_monitors_count_late_messages_exactly_once(
    spark, interrupted, monitor, statement
):
    totals_df = monitor(interrupted.messages)
    table = WarehouseTable.scratch(spark, "monitor", TableLayout(totals_df.schema))
    interrupted.play(lambda: replace_table(totals_df, table, interrupted.run))
    assert_matches_sql(table.read(), statement, interrupted.data_dir)


def test_upsert_never_overwrites_newer_invoice_version(spark, interrupted, either_join):
    table = WarehouseTable.scratch(spark, "invoices", invoices.invoice_totals_layout())
    messages_df = interrupted.messages
    config = interrupted.run
    interrupted.play(lambda: invoices.track_invoice_totals(messages_df, table, config))
    totals_df = table.read().drop(table.partition_by)
    assert_matches_sql(
        totals_df, streams.STREAM_INVOICE_UPSERT_SQL, interrupted.data_dir
    )


def test_new_codes_are_detected_with_either_join_strategy(
    spark, interrupted, either_join
):
    table = WarehouseTable.scratch(spark, "codes", new_codes.NEW_CODES_LAYOUT)
    lines_df = clean_retail(retail_lines(spark, interrupted.data_dir))
    messages_df = interrupted.messages
    config = interrupted.run
    interrupted.play(
        lambda: new_codes.track_new_stock_codes(messages_df, lines_df, table, config)
    )
    assert_matches_sql(
        table.read(), streams.STREAM_NEW_STOCK_CODES_SQL, interrupted.data_dir
    )


def write_feed_file(feed_dir, *messages):
    """Write one feed file from messages given as (day of January 2025, raw line) pairs."""
    rows = [
        {"message_id": 1_000 * day + i, "sent_at": datetime(2025, 1, day), **raw_line}
        for i, (day, raw_line) in enumerate(messages)
    ]
    write_table(feed_dir / f"{rows[0]['message_id']}.parquet", "retail_feed", rows)


def test_new_codes_reflect_catalogue_additions_and_removals(
    spark, interrupted, either_join
):
    table = WarehouseTable.scratch(spark, "codes", new_codes.NEW_CODES_LAYOUT)
    jan_1 = datetime(2025, 1, 1)
    jan_2 = datetime(2025, 1, 2)

    def run_stream(known_code):
        lines_df = clean_retail(make_df(spark, [make_raw_line(stockcode=known_code)]))
        query = new_codes.track_new_stock_codes(
            interrupted.messages, lines_df, table, interrupted.run
        )
        query.awaitTermination()
        return table.read()

    write_feed_file(
        interrupted.folder,
        (1, make_raw_line(stockcode="10001")),
        (1, make_raw_line(stockcode="10002")),
    )
    assert_rows_equal(run_stream("10001"), [("10002", jan_1, jan_1, 1)])
    write_feed_file(interrupted.folder, (2, make_raw_line(stockcode="10001")))
    assert_rows_equal(run_stream("10002"), [("10001", jan_1, jan_2, 2)])
    assert_rows_equal(run_stream("10001"), [("10002", jan_1, jan_1, 1)])


def test_micro_batch_rewrites_only_affected_invoice_partition(spark, interrupted):
    layout = invoices.invoice_totals_layout(InvoiceSlices(buckets=3))
    table = WarehouseTable.scratch(spark, "invoices", layout)

    def ingest_and_list_files(*messages):
        write_feed_file(interrupted.folder, *messages)
        query = invoices.track_invoice_totals(
            interrupted.messages, table, interrupted.run
        )
        query.awaitTermination()
        return set(table.read().select("_metadata.file_path").collect())

    march_lines = [
        make_raw_line(invoiceno=f"{n:06}", invoicedate=f"3/{1 + n % 2}/2024 9:00")
        for n in range(40)
    ]
    files_before = ingest_and_list_files(*[(1, raw_line) for raw_line in march_lines])
    files_after = ingest_and_list_files((2, march_lines[0] | {"quantity": 9}))
    assert (len(files_before), len(files_before - files_after)) == (6, 1)
    assert_rows_equal(table.read().groupBy("total_quantity").count(), [(2, 39), (9, 1)])


def test_stream_uses_rocksdb_state_store_without_changing_session_conf(
    spark, interrupted, tmp_path
):
    write_table(interrupted.folder / "1.parquet", "retail_feed", interrupted.sent)
    original_conf = spark.conf.getAll
    cleaned_df = feed.clean_messages(interrupted.messages)
    query = append_to_folder(cleaned_df, str(tmp_path / "cleaned"), interrupted.run)
    query.awaitTermination()
    assert "rocksdbPutCount" in query.lastProgress.stateOperators[0].customMetrics
    assert spark.conf.getAll == original_conf


def test_stream_with_trigger_interval_stays_active(spark, interrupted):
    totals_df = monitors.hourly_quality(interrupted.messages)
    table = WarehouseTable.scratch(spark, "live", TableLayout(totals_df.schema))
    query = replace_table(
        totals_df, table, StreamConfig(interrupted.run.checkpoint_path, "1 second")
    )
    try:
        for i, batch in enumerate([interrupted.sent[:50], interrupted.sent[50:]]):
            staging_path = interrupted.folder / f"_{i}.parquet"
            write_table(staging_path, "retail_feed", batch)
            staging_path.rename(interrupted.folder / f"{i}.parquet")
            query.processAllAvailable()
        # The previous call may return early if a file listing started just before the last rename.
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert_matches_sql(
        table.read(), streams.STREAM_HOURLY_QUALITY_SQL, interrupted.data_dir
    )
