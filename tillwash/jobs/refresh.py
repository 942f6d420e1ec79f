"""Daily full refresh: clean the raw extract, export it as CSV and load it into the warehouse.

After its last file is written, an export is committed with a manifest containing the run ID and
the extract's row count. The load validates the manifest, so it rejects partial or stale exports
even when a scheduler starts it after a failed export.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tillwash.jobs.load import ExportRejectedError, load_export
from tillwash.operators.cleanse import clean_retail
from tillwash.session import observe_metrics
from tillwash.sources import storage
from tillwash.sources.csv_files import (
    GZIP_FILES,
    PLAIN_FILES,
    MANIFEST_FILE,
    read_extract,
    write_csv,
)
from tillwash.sources.warehouse import WarehouseTable


def write_committed_export(
    raw_df: DataFrame, export_path: str, run_id: str, compress: bool = False
) -> None:
    """Export the cleaned rows as CSV, then write the manifest.

    Overwrites the export folder, including any files left by an interrupted run.
    """
    observed_df, observation = observe_metrics(raw_df, rows=count("*"))
    write_csv(clean_retail(observed_df), export_path, overwrite=True, compress=compress)
    pattern = GZIP_FILES if compress else PLAIN_FILES
    manifest = {"run_id": run_id, "rows": observation.get["rows"], "files": pattern}
    storage.create_json(raw_df.sparkSession, f"{export_path}/{MANIFEST_FILE}", manifest)


def load_committed_export(export_path: str, table: WarehouseTable, run_id: str) -> int:
    """Load the export if ``run_id`` committed it and its row count matches the extract's."""
    manifest_path = f"{export_path}/{MANIFEST_FILE}"
    if not storage.exists(table.spark, manifest_path):
        raise ExportRejectedError(f"{export_path} is incomplete")
    manifest = storage.read_json(table.spark, manifest_path)
    if manifest["run_id"] != run_id:
        raise ExportRejectedError(
            f"{export_path} is stale: run {manifest['run_id']} wrote it, not {run_id}"
        )
    load_export(export_path, table, expected_rows=manifest["rows"], non_finite=True)
    row_count = table.read().count()
    if row_count != manifest["rows"]:
        raise RuntimeError(
            f"{table.name} has {row_count} rows but the extract had {manifest['rows']}"
        )
    return row_count


def refresh_table(
    raw_df: DataFrame, export_path: str, table: WarehouseTable, compress: bool = True
) -> int:
    """Export the cleaned rows, overwrite the table from the export and return its row count.

    An interrupted refresh leaves the table unchanged; rerun it to recover. The export is gzipped
    by default because uncompressed CSV is many times larger than the table.
    """
    storage.require_disjoint_paths(table.spark, table.location, export_path)
    run_id = uuid.uuid4().hex
    write_committed_export(raw_df, export_path, run_id, compress)
    return load_committed_export(export_path, table, run_id)


def refresh_from_csv(
    spark: SparkSession,
    input_path: str,
    export_path: str,
    table_name: str,
    table_location: str | None = None,
    compress: bool = True,
) -> WarehouseTable:
    """Refresh a table from a CSV extract, resolving columns by header name."""
    storage.require_disjoint_paths(spark, input_path, export_path)
    table = WarehouseTable(spark, table_name, table_location)
    refresh_table(
        read_extract(spark, input_path, by_name=True), export_path, table, compress
    )
    return table
