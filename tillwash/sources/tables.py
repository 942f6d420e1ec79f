"""Readers for the Parquet tables in a data directory, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillwash.schema import FEED_SCHEMA, RAW_SCHEMA

_TEXT_LINES_SCHEMA = "file_name string, line_no bigint, line_text string"


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def _read_table(
    spark: SparkSession, data_dir: str, name: str, schema: StructType | str
) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def retail_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read today's full raw extract."""
    return _read_table(spark, data_dir, "retail_lines", RAW_SCHEMA)


def retail_earlier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full raw extract from an earlier day."""
    return _read_table(spark, data_dir, "retail_earlier", RAW_SCHEMA)


def retail_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the messages sent since today's extract, including duplicates."""
    return _read_table(spark, data_dir, "retail_feed", FEED_SCHEMA)


def retail_feed_pattern(data_dir: str) -> str:
    """Return the feed path as a glob, so a stream can read it as either a file or a directory."""
    return f"{data_dir}/{{retail_feed.parquet}}"


def source_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the text of the raw CSV files, one row per line."""
    return _read_table(spark, data_dir, "source_csv_lines", _TEXT_LINES_SCHEMA)


def export_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the text of the daily CSV exports, one row per line."""
    return _read_table(
        spark, data_dir, "export_csv_lines", f"export_date date, {_TEXT_LINES_SCHEMA}"
    )


def description_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the manual labels indicating whether a description is junk."""
    schema = "label_id bigint, description string, is_junk boolean"
    return _read_table(spark, data_dir, "description_labels", schema)
