"""Warehouse tables and the jobs that fill them, with made-up outages and damaged exports."""

from datetime import datetime
from pathlib import Path
from urllib.parse import urlparse

import pytest

from tests.odd_tables import generate_edge_case_lines, generate_edge_case_messages
from tests.support import (
    EXPORTED_CSV_RECORD,
    RAW_CSV_HEADER,
    RAW_CSV_RECORD,
    assert_rows_equal,
    with_failing_last_task,
    make_df,
    make_raw_line,
    collect_sorted_rows,
    write_lines,
)
from tillwash import WarehouseTable, clean_retail
from tillwash.jobs import incremental, quarantine, refresh
from tillwash.jobs.load import ExportRejectedError, load_export, load_exports
from tillwash.jobs.star_schema import FACT_LAYOUT, StarSchema
from tillwash.schema import CLEAN_COLUMNS, CLEAN_SCHEMA, FEED_SCHEMA
from tillwash.sources import storage
from tillwash.sources.csv_files import read_cleaned
from tillwash.sources.invoice_slices import InvoiceSlices


def read_quantities(table):
    return sorted(row.quantity for row in table.read().collect())


def make_raw_df(spark, *quantities):
    return make_df(spark, [make_raw_line(quantity=quantity) for quantity in quantities])


def test_new_table_is_empty_with_expected_schema(spark):
    df = WarehouseTable.scratch(spark, "new").read()
    assert df.schema == CLEAN_SCHEMA
    assert df.count() == 0


def test_failed_replace_preserves_existing_data(spark):
    table = WarehouseTable.scratch(spark, "lines")
    table.replace(clean_retail(make_raw_df(spark, 1, 2)))
    with pytest.raises(Exception, match="made-up outage"):
        table.replace(clean_retail(with_failing_last_task(make_raw_df(spark, 3))))
    assert read_quantities(table) == [1, 2]
    table.replace(clean_retail(make_raw_df(spark, 4)))
    assert_rows_equal(spark.sql(f"SELECT quantity FROM {table.name}"), [(4,)])


def test_unused_loads_lists_only_superseded_and_unpublished_loads(spark):
    table = WarehouseTable.scratch(spark, "lines")
    superseded, current, unpublished = (
        table.stage(clean_retail(make_raw_df(spark, n))) for n in (1, 2, 3)
    )
    table.publish(superseded)
    table.publish(current)
    assert {Path(path).name for path in table.unused_loads()} == {
        superseded,
        unpublished,
    }


def test_table_is_recovered_after_catalog_entry_is_dropped(spark, tmp_path):
    location = str(tmp_path / "it's a folder")
    table = WarehouseTable(spark, "found_again", location, incremental.MONTHLY_LAYOUT)
    table.replace(
        incremental.with_month_partition(clean_retail(make_raw_df(spark, 1, 2)))
    )
    spark.sql("DROP TABLE found_again")
    assert read_quantities(WarehouseTable.existing(spark, "found_again", location)) == [
        1,
        2,
    ]


def test_schema_or_location_mismatch_is_rejected(spark, tmp_path):
    table = WarehouseTable.scratch(spark, "lines")
    table.replace(clean_retail(make_raw_df(spark, 1)))
    with pytest.raises(ValueError, match="expected struct"):
        table.replace(make_raw_df(spark, 2))
    with pytest.raises(ValueError, match="expected struct"):
        WarehouseTable(
            spark, "misread", table.location, incremental.MONTHLY_LAYOUT
        ).read()
    assert not spark.catalog.tableExists("misread")
    with pytest.raises(ValueError, match="is stored in"):
        WarehouseTable(spark, table.name, str(tmp_path)).read()
    assert read_quantities(table) == [1]


def test_externally_created_table_is_adopted_only_if_unpartitioned(spark):
    existing_df = clean_retail(make_raw_df(spark, 1))
    existing_df.write.saveAsTable("theirs")
    WarehouseTable(spark, "theirs").replace(clean_retail(make_raw_df(spark, 2)))
    assert_rows_equal(spark.table("theirs").select("quantity"), [(2,)])

    incremental.with_month_partition(existing_df).write.saveAsTable(
        "their_months", partitionBy="month"
    )
    with pytest.raises(ValueError, match="other origin"):
        WarehouseTable(spark, "their_months", layout=incremental.MONTHLY_LAYOUT).read()


def test_corrupt_exports_are_rejected_and_reported(spark, tmp_path):
    write_lines(
        tmp_path / "1/a.csv", "header", EXPORTED_CSV_RECORD.replace(",2,", ",1,")
    )
    write_lines(tmp_path / "2/a.csv", "header", EXPORTED_CSV_RECORD)
    write_lines(tmp_path / "2/b.csv", "other header", EXPORTED_CSV_RECORD)
    write_lines(tmp_path / "3/a.csv", "header", EXPORTED_CSV_RECORD, "cut off")
    write_lines(tmp_path / "4/writer.log", "started")
    table = WarehouseTable.scratch(spark, "lines")
    rejected = load_exports([f"{tmp_path}/{day}" for day in "1234"], table)
    assert read_quantities(table) == [2, 2]
    assert list(rejected) == [f"{tmp_path}/3", f"{tmp_path}/4"]
    assert "field_count in a.csv" in rejected[f"{tmp_path}/3"]


@pytest.mark.parametrize(
    ("files", "reason"),
    [
        (["day.csv/part-0.csv"], "no CSV file"),
        (["part-0.csv", "_temporary/0/part-1.csv"], "incomplete"),
    ],
)
def test_partially_loadable_export_is_rejected(spark, tmp_path, files, reason):
    for name in files:
        write_lines(tmp_path / name, "header", EXPORTED_CSV_RECORD)
    with pytest.raises(ExportRejectedError, match=reason):
        load_export(str(tmp_path), WarehouseTable.scratch(spark, "lines"))


def test_hidden_files_are_copied_on_executors(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        storage, "copy_file", lambda *_: pytest.fail("copied outside a task")
    )
    for quantity, name in enumerate(["_a.csv", ".a.csv", "_ü 5%20+.csv"]):
        write_lines(
            tmp_path / name,
            "header",
            EXPORTED_CSV_RECORD.replace(",2,", f",{quantity},"),
        )
    table = WarehouseTable.scratch(spark, "lines")
    assert load_export(str(tmp_path), table) == 3
    assert read_quantities(table) == [0, 1, 2]


def test_copy_files_supports_hadoop_only_filesystems(spark, tmp_path):
    write_lines(tmp_path / "in/_a.csv", "header", EXPORTED_CSV_RECORD)
    mount_key = "fs.viewfs.mounttable.exports.link./in"
    spark._jsc.hadoopConfiguration().set(mount_key, (tmp_path / "in").as_uri())
    storage.copy_files(
        spark, {"viewfs://exports/in/_a.csv": "a.csv"}, str(tmp_path / "out")
    )
    assert (tmp_path / "out/a.csv").read_bytes() == (
        tmp_path / "in/_a.csv"
    ).read_bytes()


def test_header_only_export_truncates_table(spark, tmp_path):
    write_lines(tmp_path / "a.csv", "header")
    table = WarehouseTable.scratch(spark, "lines")
    table.replace(clean_retail(make_raw_df(spark, 1)))
    assert load_export(str(tmp_path), table) == 0
    assert read_quantities(table) == []


def test_refresh_is_idempotent(spark, tmp_path):
    write_lines(tmp_path / "in/a.csv", RAW_CSV_HEADER, RAW_CSV_RECORD, RAW_CSV_RECORD)
    for _ in range(2):
        refresh.refresh_from_csv(
            spark, f"{tmp_path}/in", f"{tmp_path}/export", "refreshed"
        )
        assert collect_sorted_rows(spark.table("refreshed")) == collect_sorted_rows(
            clean_retail(make_raw_df(spark, 2, 2))
        )


def test_failed_refresh_preserves_table_and_retry_removes_partial_output(
    spark, tmp_path
):
    table = WarehouseTable.scratch(spark, "lines")
    export_dir = str(tmp_path / "export")
    refresh.refresh_table(make_raw_df(spark, 1), export_dir, table)
    with pytest.raises(Exception, match="made-up outage"):
        refresh.write_committed_export(
            with_failing_last_task(make_raw_df(spark, 2, 3)), export_dir, "second"
        )
    with pytest.raises(ExportRejectedError, match="incomplete"):
        refresh.load_committed_export(export_dir, table, "second")
    assert read_quantities(table) == [1]

    write_lines(
        tmp_path / "export/part-of-the-stopped-run.csv", "header", EXPORTED_CSV_RECORD
    )
    assert refresh.refresh_table(make_raw_df(spark, 4, 5), export_dir, table) == 2
    assert read_quantities(table) == [4, 5]
    assert read_cleaned(spark, export_dir).count() == 2


def test_stale_and_truncated_exports_are_rejected(spark, tmp_path):
    table = WarehouseTable.scratch(spark, "lines")
    export_dir = tmp_path / "export"
    refresh.write_committed_export(make_raw_df(spark, 1, 2), str(export_dir), "monday")
    with pytest.raises(ExportRejectedError, match="stale"):
        refresh.load_committed_export(str(export_dir), table, "tuesday")
    max(export_dir.glob("*.csv"), key=lambda path: path.stat().st_size).unlink()
    with pytest.raises(ExportRejectedError, match="instead of 2"):
        refresh.load_committed_export(str(export_dir), table, "monday")
    assert read_quantities(table) == []


def test_quarantine_preserves_raw_values_and_rerun_overwrites_both_tables(spark):
    accepted_table = WarehouseTable.scratch(spark, "accepted")
    quarantine_table = WarehouseTable.scratch(
        spark, "set_aside", quarantine.QUARANTINE_LAYOUT
    )
    quarantine.split_cleaned_lines(
        make_raw_df(spark, 9, None), accepted_table, quarantine_table
    )
    raw_df = make_df(
        spark,
        [
            make_raw_line(customerid=None),
            make_raw_line(invoicedate="soon", stockcode="SHIP"),
        ],
    )
    quarantine.split_cleaned_lines(raw_df, accepted_table, quarantine_table)
    assert read_quantities(accepted_table) == [2]
    assert_rows_equal(
        quarantine_table.read().select("raw.invoicedate", "raw.stockcode", "reasons"),
        [("soon", "SHIP", "timestamp,stockcode")],
    )


def test_well_formed_csv_records_are_loaded_into_raw_table(spark, tmp_path):
    rows = [
        ("a.csv", line_no, text)
        for line_no, text in enumerate([RAW_CSV_HEADER, RAW_CSV_RECORD, "", "x,y"], 1)
    ]
    text_lines_df = make_df(
        spark, rows, "file_name string, line_no long, line_text string"
    )
    table = WarehouseTable.scratch(spark, "raw", quarantine.RAW_LAYOUT)
    rejected_df = quarantine.split_csv_records(
        text_lines_df, table, str(tmp_path / "rejects")
    )
    assert_rows_equal(rejected_df, [("a.csv", 4, "x,y", 2, "field_count")])
    assert_rows_equal(table.read(), [make_raw_line().values()])


def test_only_changed_month_partitions_are_rewritten(spark):
    def make_extract(*sales):
        return make_df(
            spark,
            [
                make_raw_line(invoicedate=f"{m}/1/2024 9:00", quantity=n)
                for m, n in sales
            ],
        )

    def get_january_file_mtimes():
        rows = (
            table.read()
            .filter("month = '2024-01'")
            .select("_metadata.file_path")
            .collect()
        )
        return {
            (path, Path(urlparse(path).path).stat().st_mtime_ns) for (path,) in rows
        }

    table = WarehouseTable.scratch(spark, "months", incremental.MONTHLY_LAYOUT)
    previous_df = make_extract((1, 1), (1, 2), (2, 1), (2, 1), (2, 4), (3, 1))
    incremental.refresh_changed_months(previous_df, table)
    mtimes_before = get_january_file_mtimes()
    current_df = make_extract((1, -2), (1, 1), (2, 2), (2, 2), (2, 2), (13, 1))
    assert_rows_equal(
        incremental.refresh_changed_months(current_df, table),
        [
            ("2024-01", "kept", 2, 2),
            ("2024-02", "replaced", 3, 3),
            ("2024-03", "removed", 1, 0),
            ("unknown", "added", 0, 1),
        ],
    )
    assert get_january_file_mtimes() == mtimes_before
    assert collect_sorted_rows(
        table.read().select(*CLEAN_COLUMNS)
    ) == collect_sorted_rows(clean_retail(current_df))


def create_mergeable_table(spark, lines, partitioning=InvoiceSlices()):
    table = WarehouseTable.scratch(
        spark, "merged", incremental.mergeable_layout(partitioning)
    )
    incremental.load_mergeable(make_df(spark, lines), table)
    return table


def test_correction_replaces_invoice_but_preserves_cancellation(spark):
    cancellation = make_raw_line(invoiceno="C200001", quantity=3)
    table = create_mergeable_table(
        spark, [make_raw_line(quantity=1), make_raw_line(), cancellation]
    )
    correction = {
        "message_id": 1,
        "sent_at": datetime(2025, 1, 1),
        **make_raw_line(quantity=7),
    }
    incremental.merge_invoices(make_df(spark, [correction], FEED_SCHEMA), table)
    assert read_quantities(table) == [3, 7]


def test_correction_rewrites_only_affected_partition(spark):
    def list_data_files():
        return set(table.read().select("_metadata.file_path").collect())

    march_lines = [
        make_raw_line(invoiceno=f"{n:06}", invoicedate=f"3/{1 + n % 4}/2024 9:00")
        for n in range(80)
    ]
    table = create_mergeable_table(spark, march_lines, InvoiceSlices(buckets=3))
    files_before = list_data_files()
    correction = {
        "message_id": 1,
        "sent_at": datetime(2025, 1, 1),
        **march_lines[0],
        "quantity": 7,
    }
    incremental.merge_invoices(make_df(spark, [correction], FEED_SCHEMA), table)
    assert (len(files_before), len(files_before - list_data_files())) == (12, 1)
    assert read_quantities(table) == [2] * 79 + [7]
    with pytest.raises(ValueError, match="day_and_bucket_of_1"):
        WarehouseTable(
            spark, table.name, table.location, incremental.mergeable_layout()
        ).read()


def test_scd2_history_is_preserved_after_failure_and_retry(spark, monkeypatch):
    def make_extract(*products):
        rows = [
            make_raw_line(stockcode=code, description=name) for code, name in products
        ]
        return clean_retail(make_df(spark, rows))

    def fail_publish(_):
        raise ConnectionError("made-up outage")

    star_schema = StarSchema.around(WarehouseTable.scratch(spark, "facts", FACT_LAYOUT))
    star_schema.load(
        make_extract(("10001", "KEPT"), ("10002", "OLD"), ("10003", "GONE")), 1
    )
    current_df = make_extract(
        ("10001", "KEPT"), ("10002", "OLD"), ("10002", "NEW"), (None, "A"), ("X", "B")
    )
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(star_schema.facts, "publish", fail_publish)
        star_schema.load(current_df, 2)
    star_schema.load(current_df, 2)
    first_surrogate_key = 10**12
    assert_rows_equal(
        star_schema.version_report(),
        [
            ("product", "00000", 1, None, 0, None, 2, 4),
            ("product", "10001", 1, None, first_surrogate_key, "KEPT", 1, 2),
            ("product", "10002", 1, 2, first_surrogate_key + 1, "OLD", 0, 0),
            ("product", "10002", 2, None, 2 * first_surrogate_key, "NEW", 2, 4),
            ("product", "10003", 1, 2, first_surrogate_key + 2, "GONE", 0, 0),
            ("customer", "00000", 1, None, 0, None, 0, 0),
            ("customer", "20001", 1, None, first_surrogate_key, "Veldmark", 5, 10),
        ],
    )
    with pytest.raises(ValueError, match="load 1 is refused"):
        star_schema.load(current_df, 1)


def test_incremental_merge_with_failure_and_replay_matches_single_merge(
    spark, monkeypatch
):
    lines = generate_edge_case_lines(150)
    messages = generate_edge_case_messages(120)
    single_merge_table = create_mergeable_table(spark, lines)
    incremental_table = create_mergeable_table(spark, lines)
    incremental.merge_invoices(
        make_df(spark, messages, FEED_SCHEMA), single_merge_table
    )

    statements = []

    def fail_on_third_alter(clause):
        statements.append(clause)
        if len(statements) == 3:
            raise ConnectionError("made-up outage")
        WarehouseTable._alter(incremental_table, clause)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(incremental_table, "_alter", fail_on_third_alter)
        incremental.merge_invoices(
            make_df(spark, messages[60:], FEED_SCHEMA), incremental_table
        )
    for batch in (messages[60:], messages[:80]):
        incremental.merge_invoices(
            make_df(spark, batch, FEED_SCHEMA), incremental_table
        )
    assert collect_sorted_rows(incremental_table.read()) == collect_sorted_rows(
        single_merge_table.read()
    )
