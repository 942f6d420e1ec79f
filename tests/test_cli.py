"""Smoke tests for every CLI subcommand, using small synthetic input files."""

import pytest

from tests.odd_tables import generate_edge_case_messages, write_table
from tests.support import RAW_CSV_HEADER, RAW_CSV_RECORD, write_lines
from tillwash.cli import main
from tillwash.session import temporary_settings


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Yield a CLI runner that expands ``~`` to ``tmp_path`` and returns (exit code, output)."""
    cancellation = "C" + RAW_CSV_RECORD.replace(",2,", ",-7,")
    write_lines(
        tmp_path / "in/a.csv", RAW_CSV_HEADER, RAW_CSV_RECORD, cancellation, "1,SHIP"
    )
    write_table(
        tmp_path / "feed/1.parquet", "retail_feed", generate_edge_case_messages(40)
    )

    def run_command(command, *extra_args):
        exit_code = main([*command.replace("~", str(tmp_path)).split(), *extra_args])
        captured = capsys.readouterr()
        return exit_code, (captured.out + captured.err).replace(" ", "")

    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield run_command


def test_report_commands(run, small_dir):
    assert "|Quantity|4|int|3|8|2|3|" in run("profile ~/in")[1]
    assert "|quantity_negative|1|3|" in run("audit ~/in")[1]
    assert (
        "|-7|" in run("sql ~/in", "SELECT quantity FROM violations_invoice_c_prefix")[1]
    )
    assert "|quantity_negative|1|0|" in run("checked-cleanse ~/in ~/checked")[1]
    assert "first_countries" in run("list")[1]
    assert run(f"query first_countries {small_dir} --save ~/countries") == (0, "")
    assert "|country|2|string|" in run("profile ~/countries --parquet")[1]


def test_csv_files_are_validated_line_by_line(spark, run):
    assert "|a.csv|4|Quantity|2|int|int|" in run("types ~/in")[1]
    assert (
        "|a.csv|4|1,SHIP|2|field_count|"
        in run("split-records ~/in cli_raw ~/rejects")[1]
    )
    assert spark.table("cli_raw").count() == 2


def test_cleanse_then_load(spark, run):
    assert run("cleanse ~/in ~/export")[0] == 0
    assert run("load cli_loaded ~/export")[0] == 0
    assert spark.table("cli_loaded").count() == 3


def test_export_then_publish_requires_matching_run_id(spark, run):
    assert run("export ~/in ~/export --run-id monday")[0] == 0
    assert run("publish ~/export cli_published --run-id tuesday")[0] == 1
    assert run("publish ~/export cli_published --run-id monday")[0] == 0
    assert spark.table("cli_published").count() == 3


def test_parquet_extract_requires_all_columns(run, small_dir):
    assert run(f"audit {small_dir}/retail_lines.parquet --parquet")[0] == 0
    assert run(f"audit {small_dir}/description_labels.parquet --parquet")[0] == 1


def test_batch_jobs_publish_output(spark, run):
    assert run("refresh ~/in ~/export cli_refreshed --warehouse ~/tables")[0] == 0
    assert "|200001|7|2.5|10001|" in run("show cli_refreshed --warehouse ~/tables")[1]
    assert "|2024-03|added|0|2|" in run("refresh-months ~/in cli_months")[1]
    assert "|2024-03|kept|2|2|" in run("refresh-months ~/in cli_months")[1]
    assert run("quarantine ~/in cli_sound cli_unsound")[0] == 0
    assert (spark.table("cli_sound").count(), spark.table("cli_unsound").count()) == (
        2,
        1,
    )
    assert run("merge ~/feed cli_merged --extract ~/in")[0] == 0
    assert spark.table("cli_merged").filter("message_id IS NULL").count() == 3
    assert run("load-star ~/in cli_facts --load 1")[0] == 0
    assert spark.table("cli_facts").count() == 3
    assert run("cleanse-mixed ~/in ~/mixed")[0] == 0


@pytest.mark.parametrize("job", ["hourly-quality", "invoice-totals", "new-codes"])
def test_streaming_jobs_write_to_table_sinks(spark, run, job):
    table = "cli_" + job.replace("-", "_")
    assert (
        run(f"stream {job} ~/feed {table} --progress ~/progress --extract ~/in")[0] == 0
    )
    assert spark.table(table).count() > 0


@pytest.mark.parametrize(
    "command",
    [
        "ingest ~/in",
        "stream cleanse ~/feed",
        "stream --extract ~/in outlier-alerts ~/feed",
    ],
)
def test_streaming_jobs_write_to_file_sinks(spark, run, tmp_path, command):
    assert run(f"{command} ~/target --progress ~/progress")[0] == 0
    assert spark.read.parquet(str(tmp_path / "target")).count() > 0


@pytest.mark.parametrize(
    ("command", "reason"),
    [
        ("cleanse ~/in ~/in", "overlaps"),
        ("audit ~/absent", "PATH_NOT_FOUND"),
        ("load cli_refused ~/in", "1of1exportswererefused"),
        ("show cli_never_written", "notablehasbeenpublished"),
        ("stream new-codes ~/feed cli_codes --progress ~/progress", "needs--extract"),
        ("query unheard_of ~", "noqueryunheard_of"),
    ],
)
def test_failed_commands_print_reason_and_exit_with_code_one(run, command, reason):
    exit_code, output = run(command)
    assert exit_code == 1
    assert reason in output
