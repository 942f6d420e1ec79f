"""Test that a refresh exports gzip-compressed CSV for the warehouse load by default."""

import gzip

from tests.support import (
    EXPORTED_CSV_RECORD,
    make_df,
    make_raw_line,
    collect_sorted_rows,
)
from tillwash import clean_retail
from tillwash.jobs.load import load_export
from tillwash.jobs.refresh import refresh_table
from tillwash.schema import CLEAN_COLUMNS
from tillwash.sources.csv_files import GZIP_OPTIONS
from tillwash.sources.warehouse import WarehouseTable


def test_gzip_export_is_split_and_overwritten_by_plain_export(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setitem(GZIP_OPTIONS, "maxRecordsPerFile", 100)
    table = WarehouseTable.scratch(spark, "lines")
    export_dir = tmp_path / "export"
    raw_df = make_df(spark, [make_raw_line()] * 300).coalesce(1)
    assert refresh_table(raw_df, str(export_dir), table) == 300
    contents = [
        gzip.decompress(path.read_bytes()).decode()
        for path in export_dir.glob("part-*")
    ]
    expected = [",".join(CLEAN_COLUMNS), *[EXPORTED_CSV_RECORD] * 100]
    assert [text.splitlines() for text in contents] == [expected] * 3
    assert load_export(str(export_dir), table) == 300
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(
        clean_retail(raw_df)
    )

    assert refresh_table(raw_df.limit(1), str(export_dir), table, compress=False) == 1
    assert [path.suffix for path in export_dir.glob("part-*")] == [".csv"]
