"""Atomically load CSV exports into a warehouse table."""

import logging
from collections.abc import Iterable

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, count, lit

from tillwash.session import observe_metrics, work_folder
from tillwash.sources import storage
from tillwash.sources.csv_files import PLAIN_FILES, MANIFEST_FILE, read_export
from tillwash.sources.warehouse import WarehouseTable

log = logging.getLogger(__name__)


class ExportRejectedError(Exception):
    """Raised when an export fails validation. The table is left unchanged."""


def _file_pattern(spark: SparkSession, folder: str) -> str:
    """Return the file glob from the export's manifest, defaulting to ``*.csv``."""
    path = f"{folder}/{MANIFEST_FILE}"
    manifest = storage.read_json(spark, path) if storage.exists(spark, path) else {}
    return manifest.get("files", PLAIN_FILES)


def _readable_folders(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Validate the export folder and return the folders to read.

    Spark skips files whose names start with ``_`` or ``.``, so any such files are copied to an
    additional folder under new names.
    """
    if storage.exists(spark, f"{folder}/_temporary"):
        raise ExportRejectedError(f"{folder} is incomplete")
    if not storage.has_file(spark, folder, pattern):
        raise ExportRejectedError(f"{folder} has no CSV file")
    hidden_entries = storage.list_entries(spark, folder, f"[_.]{pattern}")
    hidden_files = [path for path in hidden_entries if storage.is_file(spark, path)]
    if not hidden_files:
        return [folder]
    copy_folder = work_folder(spark, "hidden_files")
    copy_names = {path: f"copy-of-{path.rpartition('/')[2]}" for path in hidden_files}
    storage.copy_files(spark, copy_names, copy_folder)
    return [folder, copy_folder]


def load_export(
    folder: str,
    table: WarehouseTable,
    expected_rows: int | None = None,
    non_finite: bool = False,
) -> int:
    """Overwrite the table with the folder's CSV files and return the row count.

    Records are validated and staged in a single pass. The load is published only if all records
    are valid and the count matches ``expected_rows``, when given. Set ``non_finite`` to allow NaN
    and infinite prices.
    """
    pattern = _file_pattern(table.spark, folder)
    folders = _readable_folders(table.spark, folder, pattern)
    records_df = read_export(table.spark, folders, table.schema, non_finite, pattern)
    error_message = concat("fault", lit(" in "), "file_name")
    observed_df, observation = observe_metrics(
        records_df, rows=count("*"), bad=count("fault"), example=F.min(error_message)
    )
    staged_folder = table.stage(observed_df.select(*table.schema.names))
    metrics = observation.get
    if metrics["bad"]:
        raise ExportRejectedError(
            f"{folder} has {metrics['bad']} bad records, such as {metrics['example']}"
        )
    if expected_rows not in (None, metrics["rows"]):
        raise ExportRejectedError(
            f"{folder} has {metrics['rows']} records instead of {expected_rows}"
        )
    table.publish(staged_folder)
    log.info("loaded %d rows from %s into %s", metrics["rows"], folder, table.name)
    return metrics["rows"]


def load_exports(folders: Iterable[str], table: WarehouseTable) -> dict[str, str]:
    """Load exports in the given order (oldest first) and return rejection reasons by folder."""
    rejected = {}
    for folder in folders:
        try:
            load_export(folder, table)
        except ExportRejectedError as error:
            log.warning("export refused: %s", error)
            rejected[folder] = str(error)
    return rejected
