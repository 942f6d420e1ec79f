"""File-to-file cleansing jobs."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwash.functions.rows import column
from tillwash.operators.audit import before_and_after_counts
from tillwash.operators.cleanse import CLEAN_PREFIX, RULES, clean_retail, with_cleaned
from tillwash.operators.frames import create_literal_df
from tillwash.schema import CLEAN_COLUMNS, CLEAN_SCHEMA, RAW_COLUMNS, require_schema
from tillwash.session import observe_metrics, temporary_settings
from tillwash.sources.csv_files import read_first_header, read_extract, write_csv
from tillwash.sources.mixed_csv import read_mixed_extract
from tillwash.sources.storage import require_disjoint_paths

log = logging.getLogger(__name__)

# The JVM does not JIT-compile methods above this size. The limit makes Spark generate smaller ones.
_CODEGEN_CONF = {"spark.sql.codegen.hugeMethodLimit": "8000"}


def cleanse_csv(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    by_name: bool = False,
    single_file: bool = False,
) -> None:
    """Cleanse raw CSV files and overwrite the output folder with the result.

    An output path that overlaps the input is rejected, as overwriting it would destroy the input.
    """
    require_disjoint_paths(spark, input_path, output_path)
    header = [] if by_name else read_first_header(spark, input_path) or []
    if (
        set(RAW_COLUMNS) <= set(header)
        and tuple(header[: len(RAW_COLUMNS)]) != RAW_COLUMNS
    ):
        log.warning(
            "fields bind by position, but %s has its columns in another order",
            input_path,
        )
    cleaned_df = clean_retail(read_extract(spark, input_path, by_name))
    write_csv(cleaned_df, output_path, overwrite=True, single_file=single_file)


def cleanse_mixed_csv(
    spark: SparkSession, input_path: str, output_path: str
) -> list[str]:
    """Cleanse CSV files with different schemas, overwrite the output and return its column names.

    Columns other than the eight raw columns pass through unchanged. Invalid input, such as a file
    missing a raw column, is rejected before the existing output is modified.
    """
    require_disjoint_paths(spark, input_path, output_path)
    raw_df = read_mixed_extract(spark, input_path)
    extra_columns = raw_df.columns[len(RAW_COLUMNS) :]
    if name_collisions := set(extra_columns) & set(CLEAN_COLUMNS):
        raise ValueError(
            f"the extra column {name_collisions.pop()} is named like a cleaned one"
        )
    cleaned_df = clean_retail(raw_df, keep=[column(name) for name in extra_columns])
    with temporary_settings(spark, _CODEGEN_CONF):
        write_csv(cleaned_df, output_path, overwrite=True)
    return cleaned_df.columns


def cleanse_with_checks(
    raw_df: DataFrame, input_path: str, output_path: str
) -> DataFrame:
    """Write cleaned CSV to a new folder and return each check's violation counts before and after.

    The counts are observed during the write, so they describe exactly the rows written.
    ``input_path`` is the source of ``raw_df``. Nothing is written if the output path overlaps it
    or already exists, or if the cleaned schema does not match the warehouse schema.
    """
    require_disjoint_paths(raw_df.sparkSession, input_path, output_path)
    observed_df, observation = observe_metrics(
        with_cleaned(raw_df), **before_and_after_counts()
    )
    cleaned_df = observed_df.select(
        *[col(CLEAN_PREFIX + name).alias(name) for name in RULES]
    )
    require_schema(cleaned_df.schema, CLEAN_SCHEMA)
    write_csv(cleaned_df, output_path)
    report_rows = [
        {"check_name": name, **counts.asDict()}
        for name, counts in observation.get.items()
    ]
    return create_literal_df(raw_df.sparkSession, report_rows).withColumns(
        {name: col(name).cast("bigint") for name in ("rows_before", "rows_after")}
    )
