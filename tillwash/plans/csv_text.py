"""Line-level validation of raw and exported CSV files."""

from pyspark.sql import DataFrame, SparkSession

from tillwash.jobs.quarantine import RAW_LAYOUT, split_csv_records
from tillwash.operators import csv_checks
from tillwash.plans.sql_parts import (
    EXPORT_LINES,
    SOURCE_RECORDS,
    csv_fields,
    parse_double,
    parse_integer,
)
from tillwash.schema import CLEAN_COLUMNS
from tillwash.session import work_folder
from tillwash.sources.tables import export_csv_lines, source_csv_lines
from tillwash.sources.warehouse import WarehouseTable


def csv_inferred_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each raw CSV file's column names and types, along with the types across all files."""
    return csv_checks.infer_types(source_csv_lines(spark, data_dir))


CSV_INFERRED_TYPES_SQL = f"""
    WITH cells AS (
        SELECT file_name, line_no, generate_subscripts(fields, 1)::INTEGER AS position,
            unnest(fields) AS text
        FROM {csv_fields("source_csv_lines")}
    ), types AS (
        SELECT file_name, position, count(*) AS filled, CASE count(*)
            WHEN count({parse_integer("text", "INTEGER")}) THEN 'int'
            WHEN count({parse_integer("text", "BIGINT")}) THEN 'bigint'
            WHEN count({parse_double("text")}) THEN 'double' END AS name
        FROM cells WHERE line_no > 1 AND text IS NOT NULL
        GROUP BY GROUPING SETS ((file_name, position), (position))
    )
    SELECT cells.file_name, cells.position, coalesce(text, '') AS column_name,
        coalesce(own.filled, 0) AS value_count, coalesce(own.name, 'string') AS inferred_type,
        coalesce(folder.name, 'string') AS overall_type
    FROM cells
    LEFT JOIN types own ON own.position = cells.position AND own.file_name = cells.file_name
    LEFT JOIN types folder ON folder.position = cells.position AND folder.file_name IS NULL
    WHERE line_no = 1
"""


def csv_reject_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return malformed raw CSV records, loading valid ones into a typed table."""
    return split_csv_records(
        source_csv_lines(spark, data_dir),
        WarehouseTable.scratch(spark, "raw_lines", RAW_LAYOUT),
        work_folder(spark, "rejected_records"),
    )


CSV_REJECT_QUARANTINE_SQL = f"""
    SELECT file_name, line_no, line_text, len(fields)::INTEGER AS field_count,
        CASE WHEN len(fields) <> 8 THEN 'field_count'
            WHEN fields[4] IS NOT NULL AND quantity IS NULL THEN 'quantity'
            WHEN fields[6] IS NOT NULL AND unitprice IS NULL THEN 'unitprice'
            WHEN fields[7] IS NOT NULL AND customerid IS NULL THEN 'customerid' END AS reason
    FROM {SOURCE_RECORDS} WHERE reason IS NOT NULL
"""


def export_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every exported CSV file against the warehouse schema before loading."""
    return csv_checks.validate_exports(export_csv_lines(spark, data_dir))


EXPORT_VALIDATION_SQL = f"""
    SELECT export_date, file_name,
        bool_or(line_no = 1 AND line_text = '{",".join(CLEAN_COLUMNS)}') AS header_matches,
        count(*) FILTER (is_record) AS record_count, count(*) FILTER (is_bad) AS bad_records,
        min(line_no) FILTER (is_bad) AS first_bad_line,
        max(bad_records) OVER (PARTITION BY export_date) = 0 AS export_loadable
    FROM {EXPORT_LINES} GROUP BY export_date, file_name
"""
