"""Tests for CSV reading and writing. All records, including malformed ones, are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from tests.odd_tables import generate_edge_case_lines
from tests.support import (
    EXPORTED_CSV_RECORD,
    RAW_CSV_HEADER,
    RAW_CSV_RECORD,
    assert_rows_equal,
    make_df,
    make_raw_line,
    get_physical_plan,
    collect_sorted_rows,
    write_lines,
)
from tillwash import clean_retail
from tillwash.jobs.cleanse_files import (
    cleanse_csv,
    cleanse_mixed_csv,
    cleanse_with_checks,
)
from tillwash.schema import CLEAN_COLUMNS, CLEAN_SCHEMA, RAW_SCHEMA
from tillwash.session import temporary_settings
from tillwash.sources.csv_files import (
    read_cleaned,
    read_export,
    read_extract,
    read_inferred,
    write_csv,
)
from tillwash.sources.text_files import read_text_lines


def empty_strings_to_null(rows):
    return [[None if value == "" else value for value in row] for row in rows]


def reverse_fields(record):
    return ",".join(reversed(record.split(",")))


def test_schema_inference_preserves_embedded_quote_and_comma(spark, tmp_path):
    write_lines(tmp_path / "a.csv", "Name,Count,Price", '"7"" FRAME, red",3,1.5')
    df = read_inferred(spark, str(tmp_path))
    assert df.dtypes == [("Name", "string"), ("Count", "int"), ("Price", "double")]
    assert_rows_equal(df, [('7" FRAME, red', 3, 1.5)])


def test_cleaned_lines_round_trip_through_csv(spark, unfriendly, tmp_path):
    cleaned_df = clean_retail(make_df(spark, generate_edge_case_lines(600)))
    write_csv(cleaned_df, str(tmp_path / "out"))
    reloaded_df = read_cleaned(spark, str(tmp_path / "out"))
    assert reloaded_df.dtypes == cleaned_df.dtypes
    assert_rows_equal(
        reloaded_df, empty_strings_to_null(collect_sorted_rows(cleaned_df))
    )


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    texts=st.lists(
        st.text("a\"',\\ \t#é\ufeff\u2028", max_size=6), min_size=30, max_size=60
    )
)
def test_special_characters_round_trip_through_csv(spark, tmp_path_factory, texts):
    raw_df = make_df(
        spark,
        [
            make_raw_line(invoiceno=text, description=text, country=text)
            for text in texts
        ],
    )
    output_dir = str(tmp_path_factory.mktemp("texts") / "out")
    write_csv(raw_df, output_dir)
    assert_rows_equal(
        read_extract(spark, output_dir),
        empty_strings_to_null(collect_sorted_rows(raw_df)),
    )


def test_read_extract_resolves_columns_by_name(spark, tmp_path):
    write_lines(
        tmp_path / "a.csv",
        reverse_fields(RAW_CSV_HEADER),
        reverse_fields(RAW_CSV_RECORD),
    )
    write_lines(
        tmp_path / "b.csv",
        reverse_fields(RAW_CSV_HEADER).upper(),
        reverse_fields(RAW_CSV_RECORD),
    )
    raw_df = read_extract(spark, str(tmp_path), by_name=True)
    assert raw_df.schema == RAW_SCHEMA
    assert_rows_equal(raw_df, [make_raw_line().values()] * 2)


def test_mismatched_headers_fail_instead_of_shifting_columns(spark, tmp_path):
    write_lines(tmp_path / "a.csv", RAW_CSV_HEADER, RAW_CSV_RECORD)
    write_lines(
        tmp_path / "b.csv",
        reverse_fields(RAW_CSV_HEADER),
        reverse_fields(RAW_CSV_RECORD),
    )
    with pytest.raises(Exception, match=r"the header of [ab]\.csv differs"):
        read_extract(spark, str(tmp_path), by_name=True).collect()


def test_only_first_line_and_empty_lines_are_skipped(spark, tmp_path):
    write_lines(tmp_path / "a.csv", RAW_CSV_HEADER, "   ", "", "\t", RAW_CSV_HEADER)
    write_lines(tmp_path / "b.csv", "", RAW_CSV_RECORD)
    write_lines(tmp_path / "c.csv", " ")
    expected = [("   ",), ("\t",), ("InvoiceNo",), ("200001",)]
    assert_rows_equal(read_extract(spark, str(tmp_path)).select("invoiceno"), expected)
    assert_rows_equal(read_export(spark, str(tmp_path)).select("description"), expected)
    by_name_df = read_extract(spark, str(tmp_path / "a.csv"), by_name=True)
    assert_rows_equal(by_name_df.select("invoiceno"), expected[:3])


def test_large_file_is_split_into_partitions_without_shuffle(spark, tmp_path):
    invoice_numbers = [str(200_000 + number) for number in range(5_000)]
    write_lines(tmp_path / "a.csv", RAW_CSV_HEADER, *invoice_numbers)
    small_partition_conf = {
        "spark.sql.files.maxPartitionBytes": "7000",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "100",
    }
    with temporary_settings(spark, small_partition_conf):
        raw_df = read_extract(spark, str(tmp_path)).filter("invoiceno <> 'InvoiceNo'")
        assert (
            "Exchange" not in get_physical_plan(raw_df)
            and get_physical_plan(raw_df).count("FileScan") == 1
        )
        assert raw_df.selectExpr("spark_partition_id()").distinct().count() > 3
        assert_rows_equal(
            raw_df.select("invoiceno"), [(number,) for number in invoice_numbers]
        )


def test_header_is_skipped_for_each_small_file_in_a_task(spark, tmp_path):
    for number in range(20):
        write_lines(tmp_path / f"{number}.csv", RAW_CSV_HEADER, RAW_CSV_RECORD)
    assert_rows_equal(
        read_extract(spark, str(tmp_path)), [make_raw_line().values()] * 20
    )


def test_positional_read_warns_on_reordered_header(spark, tmp_path, caplog):
    write_lines(
        tmp_path / "in/a.csv",
        reverse_fields(RAW_CSV_HEADER),
        reverse_fields(RAW_CSV_RECORD),
    )
    cleanse_csv(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert "columns in another order" in caplog.text


def test_mixed_schemas_keep_extra_columns_and_report_invalid_files(
    spark, either_join, tmp_path
):
    source = str(tmp_path / "in")
    target = str(tmp_path / "out")

    def read_output():
        files = [
            path.read_text().splitlines() for path in (tmp_path / "out").glob("*.csv")
        ]
        return {lines[0] for lines in files}, sorted(
            text for lines in files for text in lines[1:]
        )

    write_lines(
        tmp_path / "in/a.csv",
        f"Till No.,{reverse_fields(RAW_CSV_HEADER)}",
        f"007,{reverse_fields(RAW_CSV_RECORD)}",
    )
    write_lines(
        tmp_path / "in/b.csv",
        f"{RAW_CSV_HEADER.upper()},NOTE",
        f'{RAW_CSV_RECORD}," a, ""b"""',
    )
    cleanse_mixed_csv(spark, source, target)
    header = ",".join([*CLEAN_COLUMNS, "note", "till no."])
    expected = {header}, [
        f'{EXPORTED_CSV_RECORD}," a, ""b""",',
        f"{EXPORTED_CSV_RECORD},,007",
    ]
    assert read_output() == expected
    for invalid_header, reason in [
        (RAW_CSV_HEADER.removesuffix(",Country"), "c.csv lacks country"),
        (f"{RAW_CSV_HEADER},country", "c.csv names a column twice"),
        (f"{RAW_CSV_HEADER},Timestamp", "timestamp is named like a cleaned one"),
    ]:
        write_lines(tmp_path / "in/c.csv", invalid_header, RAW_CSV_RECORD)
        with pytest.raises(ValueError, match=reason):
            cleanse_mixed_csv(spark, source, target)
    assert read_output() == expected


def test_read_export_validates_each_record(spark, tmp_path):
    faults = {
        EXPORTED_CSV_RECORD: None,
        EXPORTED_CSV_RECORD + ",": "field_count",
        "OAK TRAY,20001": "field_count",
        "   ": "field_count",
        "\t": "field_count",
        EXPORTED_CSV_RECORD.replace("03-04", "02-30"): "timestamp",
        EXPORTED_CSV_RECORD.replace(",2,", ",2.5,"): "quantity",
        EXPORTED_CSV_RECORD.replace("2.5", "tbc"): "unitprice",
    }
    write_lines(tmp_path / "a.csv", "any header", *faults)
    write_lines(tmp_path / "a.csv.tmp", "any header", "left over")
    export_df = read_export(spark, str(tmp_path))
    assert_rows_equal(
        export_df.select("file_name", "fault"), [("a.csv", f) for f in faults.values()]
    )


@pytest.mark.parametrize(
    ("record", "fault"),
    [
        ("OAK," + EXPORTED_CSV_RECORD, "field_count"),
        (EXPORTED_CSV_RECORD.replace("2.5", "1d"), "unitprice"),
    ],
)
def test_malformed_record_fails_read_despite_column_pruning(
    spark, tmp_path, record, fault
):
    write_lines(tmp_path / "a.csv", "any header", record)
    df = read_cleaned(spark, str(tmp_path))
    for action in (df.collect, df.count, df.select("country").collect):
        with pytest.raises(Exception, match=f"bad {fault} in a.csv"):
            action()


def test_line_numbers_are_consecutive_across_file_splits(spark, either_join, tmp_path):
    files = {
        "long one.csv": ["é" * (number % 40) for number in range(2_000)],
        "b.csv": ["", "x"],
    }
    for name, lines in files.items():
        write_lines(tmp_path / name, *lines)
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "5000"}):
        assert_rows_equal(
            read_text_lines(spark, str(tmp_path)),
            [
                (name, *numbered)
                for name in files
                for numbered in enumerate(files[name], start=1)
            ],
        )


def test_cleanse_csv_overwrites_output_with_single_file(spark, tmp_path):
    for name in ("a", "b"):
        write_lines(
            tmp_path / f"in/{name}.csv", RAW_CSV_HEADER, "C" + RAW_CSV_RECORD, ""
        )
    write_lines(tmp_path / "out/part-old.csv", "stale")
    cleanse_csv(spark, str(tmp_path / "in"), str(tmp_path / "out"), single_file=True)
    (output_file,) = (tmp_path / "out").glob("*.csv")
    assert output_file.read_text().splitlines() == [
        ",".join(CLEAN_COLUMNS),
        EXPORTED_CSV_RECORD,
        EXPORTED_CSV_RECORD,
    ]


@pytest.mark.parametrize(
    ("source", "target"),
    [
        *[("in", "in"), ("in", "out/../in/"), ("in/a.csv", "in"), ("in", "in/out")],
        *[("i*", "in"), ("latest", "in")],
    ],
)
def test_cleanse_csv_rejects_overlapping_source_and_target(
    spark, tmp_path, source, target
):
    write_lines(tmp_path / "in/a.csv", RAW_CSV_HEADER, RAW_CSV_RECORD)
    (tmp_path / "latest").symlink_to("in")
    with pytest.raises(ValueError, match="overlaps"):
        cleanse_csv(spark, f"{tmp_path}/{source}", f"file://{tmp_path}/{target}")
    assert [path.name for path in (tmp_path / "in").iterdir()] == ["a.csv"]


@pytest.mark.parametrize(
    ("target", "kept"),
    [
        ("home", "home/photos/shop.png"),
        ("notes.txt", "notes.txt"),
        ("table", "table/part-00000.parquet"),
        ("extracts[1]", "extracts[1]/january.csv"),
        ("project", "project/.git/HEAD"),
    ],
)
def test_write_csv_only_overwrites_previous_exports(spark, tmp_path, target, kept):
    write_lines(tmp_path / kept, "not an export")
    with pytest.raises(ValueError, match="is not replaced"):
        write_csv(
            make_df(spark, [make_raw_line()]), str(tmp_path / target), overwrite=True
        )
    assert (tmp_path / kept).exists()


def test_cleanse_with_checks_writes_once_and_never_overwrites(spark, tmp_path):
    raw_df = make_df(
        spark, [make_raw_line(quantity=-2), make_raw_line(description="'?'")]
    )
    source = str(tmp_path / "in")
    target = str(tmp_path / "out")
    report = {
        name: counts
        for name, *counts in cleanse_with_checks(raw_df, source, target).collect()
    }
    assert report["all_rows"] == [2, 2]
    assert report["quantity_negative"] == [1, 0]
    assert report["description_placeholder"] == [0, 1]

    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        cleanse_with_checks(raw_df.limit(1), source, target)
    with pytest.raises(ValueError, match="overlaps"):
        cleanse_with_checks(raw_df, source, source)
    saved_df = read_cleaned(spark, target)
    assert saved_df.schema == CLEAN_SCHEMA
    assert collect_sorted_rows(saved_df) == collect_sorted_rows(clean_retail(raw_df))
