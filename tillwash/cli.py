"""Command-line interface with one subcommand per job. Run ``python -m tillwash --help`` to list them."""

import argparse
import logging
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillwash import plans
from tillwash.jobs import cleanse_files, incremental, quarantine, refresh, star_schema
from tillwash.jobs.load import ExportRejectedError, load_exports
from tillwash.operators import audit, csv_checks, outliers, profile
from tillwash.operators.cleanse import clean_retail, lowercase_columns
from tillwash.schema import MEASURES, RAW_SCHEMA
from tillwash.session import build_session
from tillwash.sources.csv_files import read_extract, read_inferred
from tillwash.sources.invoice_slices import InvoiceSlices
from tillwash.sources.storage import require_disjoint_paths
from tillwash.sources.text_files import read_text_lines
from tillwash.sources.views import query_view
from tillwash.sources.warehouse import CLEAN_LAYOUT, TableLayout, WarehouseTable
from tillwash.streaming import feed, inbox, invoices, monitors, new_codes
from tillwash.streaming.sinks import StreamConfig, append_to_folder, replace_table

_MONITORS = {
    "hourly-quality": monitors.hourly_quality,
    "late-arrivals": monitors.lateness_by_day,
    "running-profile": monitors.running_profile,
}
_STREAM_JOBS = ["cleanse", "outlier-alerts", "invoice-totals", "new-codes", *_MONITORS]

# Argument definitions shared by the subcommands.
_ARGUMENTS = {
    "extract": {"help": "raw invoice lines: a file, a folder or a pattern"},
    "output": {"help": "folder for the cleaned CSV files"},
    "exports": {"nargs": "+", "help": "export folders, oldest first"},
    "table": {"help": "name of the catalog table"},
    "quarantine_table": {"help": "name of the table for unsound lines"},
    "rejects": {"help": "new folder for the malformed records"},
    "feed": {"help": "folder of Parquet files with messages"},
    "inbox": {"help": "folder in which raw CSV files land"},
    "target": {"help": "folder to append to, or name of the table to keep current"},
    "job": {"choices": _STREAM_JOBS},
    "statement": {"help": "SQL text; the extract is the view 'data'"},
    "name": {"help": "a query that 'list' shows"},
    "data_dir": {"help": "folder with the Parquet tables"},
    "--parquet": {"action": "store_true", "help": "the extract is Parquet, not CSV"},
    "--by-name": {
        "action": "store_true",
        "help": "bind CSV fields by header, not by position",
    },
    "--plain-csv": {"action": "store_true", "help": "do not compress the export"},
    "--single-file": {
        "action": "store_true",
        "help": "write one file; for small outputs only",
    },
    "--warehouse": {
        "help": "folder in which tables are stored (default: Spark's warehouse)"
    },
    "--extract": {"help": "the last full raw extract"},
    "--run-id": {
        "required": True,
        "help": "the scheduler's name for this run, such as its date",
    },
    "--load": {
        "type": int,
        "required": True,
        "help": "the number of this load, from 1",
    },
    "--buckets": {
        "type": int,
        "default": 1,
        "help": "partitions per day in a table of invoices",
    },
    "--progress": {
        "required": True,
        "help": "folder in which the stream keeps its checkpoint",
    },
    "--interval": {"help": "keep running, with a batch every e.g. '1 minute'"},
    "--save": {"help": "write the whole result to this new Parquet folder"},
    "--rows": {
        "type": int,
        "default": 40,
        "help": "rows to print without --save (default: 40)",
    },
}


def _read_raw_lines(spark: SparkSession, args: Namespace) -> DataFrame:
    if not args.extract:
        raise ValueError("this job needs --extract")
    if args.parquet:
        parquet_df = lowercase_columns(spark.read.parquet(args.extract))
        return parquet_df.select(*RAW_SCHEMA.names).to(RAW_SCHEMA)
    return read_extract(spark, args.extract, by_name=True)


def _get_table(
    spark: SparkSession, args: Namespace, name: str, layout: TableLayout = CLEAN_LAYOUT
) -> WarehouseTable:
    return WarehouseTable(
        spark, name, args.warehouse and f"{args.warehouse}/{name}", layout
    )


def _save_or_show(df: DataFrame, args: Namespace) -> None:
    if args.save:
        df.write.parquet(args.save)
    else:
        df.show(args.rows, truncate=60)


def _profile(spark: SparkSession, args: Namespace) -> None:
    """Profile every column of a table with any schema."""
    df = (
        spark.read.parquet(args.extract)
        if args.parquet
        else read_inferred(spark, args.extract)
    )
    _save_or_show(profile.profile_table(df).orderBy("position"), args)


def _audit(spark: SparkSession, args: Namespace) -> None:
    """Count the raw lines flagged by each data quality check."""
    _save_or_show(audit.count_flagged(_read_raw_lines(spark, args)), args)


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL query against the views 'data' and 'violations_<check>'."""
    raw_df = _read_raw_lines(spark, args)
    audit.register_violation_views(raw_df)
    _save_or_show(query_view(raw_df, args.statement), args)


def _types(spark: SparkSession, args: Namespace) -> None:
    """Infer column types for each CSV file and across all files."""
    types_df = csv_checks.infer_types(read_text_lines(spark, args.extract))
    _save_or_show(types_df.orderBy("file_name", "position"), args)


def _cleanse(spark: SparkSession, args: Namespace) -> None:
    """Cleanse raw CSV files and overwrite the output folder."""
    cleanse_files.cleanse_csv(
        spark, args.extract, args.output, args.by_name, args.single_file
    )


def _cleanse_mixed(spark: SparkSession, args: Namespace) -> None:
    """Cleanse CSV files with different schemas, preserving extra columns."""
    cleanse_files.cleanse_mixed_csv(spark, args.extract, args.output)


def _checked_cleanse(spark: SparkSession, args: Namespace) -> None:
    """Cleanse into a new folder and report each check's violation counts before and after."""
    raw_df = _read_raw_lines(spark, args)
    _save_or_show(
        cleanse_files.cleanse_with_checks(raw_df, args.extract, args.output), args
    )


def _load(spark: SparkSession, args: Namespace) -> None:
    """Overwrite a table with CSV exports from any source, rejecting corrupt exports."""
    rejected = load_exports(args.exports, _get_table(spark, args, args.table))
    if rejected:
        raise ExportRejectedError(
            f"{len(rejected)} of {len(args.exports)} exports were refused"
        )


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Cleanse a CSV extract, export it and overwrite a table with the export."""
    table = _get_table(spark, args, args.table)
    refresh.refresh_from_csv(
        spark,
        args.extract,
        args.output,
        table.name,
        table.location,
        compress=not args.plain_csv,
    )


def _export(spark: SparkSession, args: Namespace) -> None:
    """Cleanse an extract and commit it as a CSV export (refresh step 1)."""
    require_disjoint_paths(spark, args.extract, args.output)
    refresh.write_committed_export(
        _read_raw_lines(spark, args), args.output, args.run_id
    )


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Overwrite a table with an export if the given run committed it (refresh step 2)."""
    refresh.load_committed_export(
        args.output, _get_table(spark, args, args.table), args.run_id
    )


def _refresh_months(spark: SparkSession, args: Namespace) -> None:
    """Refresh a table partitioned by month, rewriting only the changed partitions."""
    table = _get_table(spark, args, args.table, incremental.MONTHLY_LAYOUT)
    changes_df = incremental.refresh_changed_months(_read_raw_lines(spark, args), table)
    _save_or_show(changes_df.orderBy("month"), args)


def _merge(spark: SparkSession, args: Namespace) -> None:
    """Upsert the feed's invoices into a table, first reloading it from --extract if given."""
    layout = incremental.mergeable_layout(InvoiceSlices(args.buckets))
    table = _get_table(spark, args, args.table, layout)
    if args.extract:
        incremental.load_mergeable(_read_raw_lines(spark, args), table)
    incremental.merge_invoices(feed.read_feed_batch(spark, args.feed), table)


def _load_star(spark: SparkSession, args: Namespace) -> None:
    """Overwrite a fact table and update its product and customer dimensions, preserving history."""
    star = star_schema.StarSchema.around(
        _get_table(spark, args, args.table, star_schema.FACT_LAYOUT)
    )
    star.load(clean_retail(_read_raw_lines(spark, args)), args.load)


def _quarantine(spark: SparkSession, args: Namespace) -> None:
    """Publish valid lines and quarantine invalid lines with their rejection reasons."""
    quarantine_table = _get_table(
        spark, args, args.quarantine_table, quarantine.QUARANTINE_LAYOUT
    )
    valid_table = _get_table(spark, args, args.table)
    quarantine.split_cleaned_lines(
        _read_raw_lines(spark, args), valid_table, quarantine_table
    )


def _split_records(spark: SparkSession, args: Namespace) -> None:
    """Load well-formed CSV records as is and quarantine the rest with file, line and reason."""
    table = _get_table(spark, args, args.table, quarantine.RAW_LAYOUT)
    text_lines = read_text_lines(spark, args.extract)
    _save_or_show(quarantine.split_csv_records(text_lines, table, args.rejects), args)


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Cleanse raw CSV files as they land and append them to a folder."""
    config = StreamConfig(args.progress, args.interval)
    inbox.ingest_inbox(spark, args.inbox, args.target, config).awaitTermination()


def _start_stream(spark: SparkSession, args: Namespace) -> StreamingQuery:
    messages_df = feed.read_feed_stream(spark, args.feed)
    config = StreamConfig(args.progress, args.interval)
    match args.job:
        case "cleanse":
            return append_to_folder(
                feed.clean_messages(messages_df), args.target, config
            )
        case "outlier-alerts":
            fences = outliers.learn_fences(_read_raw_lines(spark, args), MEASURES)
            return append_to_folder(
                monitors.outlier_alerts(messages_df, fences), args.target, config
            )
        case "invoice-totals":
            layout = invoices.invoice_totals_layout(InvoiceSlices(args.buckets))
            table = _get_table(spark, args, args.target, layout)
            return invoices.track_invoice_totals(messages_df, table, config)
        case "new-codes":
            table = _get_table(spark, args, args.target, new_codes.NEW_CODES_LAYOUT)
            cleaned_df = clean_retail(_read_raw_lines(spark, args))
            return new_codes.track_new_stock_codes(
                messages_df, cleaned_df, table, config
            )
        case monitor:
            totals_df = _MONITORS[monitor](messages_df)
            table = _get_table(spark, args, args.target, TableLayout(totals_df.schema))
            return replace_table(totals_df, table, config)


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job over the feed, resuming from its checkpoint."""
    _start_stream(spark, args).awaitTermination()


def _show(spark: SparkSession, args: Namespace) -> None:
    """Print or save the contents of a table written by another command."""
    location = _get_table(spark, args, args.table).location
    _save_or_show(WarehouseTable.existing(spark, args.table, location).read(), args)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query over a folder of Parquet tables."""
    queries = plans.collect_queries()
    if args.name not in queries:
        raise ValueError(f"there is no query {args.name}; 'list' shows them all")
    _save_or_show(queries[args.name](spark, args.data_dir), args)


_RESULT_OPTIONS = ("--save", "--rows")
_STREAM_OPTIONS = ("--progress", "--interval")

# Map each subcommand to its handler and arguments.
_COMMANDS: dict[
    str, tuple[Callable[[SparkSession, Namespace], None], Sequence[str]]
] = {
    "profile": (_profile, ["extract", "--parquet", *_RESULT_OPTIONS]),
    "audit": (_audit, ["extract", "--parquet", *_RESULT_OPTIONS]),
    "sql": (_sql, ["extract", "statement", "--parquet", *_RESULT_OPTIONS]),
    "types": (_types, ["extract", *_RESULT_OPTIONS]),
    "cleanse": (_cleanse, ["extract", "output", "--by-name", "--single-file"]),
    "cleanse-mixed": (_cleanse_mixed, ["extract", "output"]),
    "checked-cleanse": (
        _checked_cleanse,
        ["extract", "output", "--parquet", *_RESULT_OPTIONS],
    ),
    "load": (_load, ["table", "exports", "--warehouse"]),
    "refresh": (_refresh, ["extract", "output", "table", "--warehouse", "--plain-csv"]),
    "export": (_export, ["extract", "output", "--run-id", "--parquet"]),
    "publish": (_publish, ["output", "table", "--run-id", "--warehouse"]),
    "refresh-months": (
        _refresh_months,
        ["extract", "table", "--parquet", "--warehouse", *_RESULT_OPTIONS],
    ),
    "merge": (
        _merge,
        ["feed", "table", "--extract", "--parquet", "--warehouse", "--buckets"],
    ),
    "load-star": (
        _load_star,
        ["extract", "table", "--load", "--parquet", "--warehouse"],
    ),
    "quarantine": (
        _quarantine,
        ["extract", "table", "quarantine_table", "--parquet", "--warehouse"],
    ),
    "split-records": (
        _split_records,
        ["extract", "table", "rejects", "--warehouse", *_RESULT_OPTIONS],
    ),
    "ingest": (_ingest, ["inbox", "target", *_STREAM_OPTIONS]),
    "stream": (
        _stream,
        [
            "job",
            "feed",
            "target",
            *_STREAM_OPTIONS,
            "--extract",
            "--parquet",
            "--warehouse",
            "--buckets",
        ],
    ),
    "show": (_show, ["table", "--warehouse", *_RESULT_OPTIONS]),
    "query": (_query, ["name", "data_dir", *_RESULT_OPTIONS]),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillwash",
        description="Profile, audit, cleanse and publish retail invoice lines.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    subparsers.add_parser("list", help="Show the named queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code: 0 on success, 1 if the input was rejected."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in plans.collect_queries().items():
            print(f"{name:31}{query.__doc__.splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillwash").setLevel(logging.INFO)
    handler, _ = _COMMANDS[args.command]
    try:
        handler(build_session(), args)
    except (ExportRejectedError, ValueError, AnalysisException) as error:
        print(f"tillwash {args.command}: {error}", file=sys.stderr)
        return 1
    return 0
