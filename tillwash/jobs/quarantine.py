"""Jobs that publish valid rows and quarantine invalid ones, with reasons, for manual correction."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from tillwash.functions import formats
from tillwash.functions.numbers import finite_or_null
from tillwash.functions.repairs import is_known
from tillwash.operators.cleanse import clean_retail
from tillwash.operators.csv_checks import is_record, parse_lines
from tillwash.operators.filters import filter_without_pushdown
from tillwash.schema import CLEAN_COLUMNS, CLEAN_SCHEMA, RAW_COLUMNS, RAW_SCHEMA
from tillwash.sources.warehouse import TableLayout, WarehouseTable

QUARANTINE_LAYOUT = TableLayout(
    StructType(
        [
            *CLEAN_SCHEMA,
            StructField("raw", RAW_SCHEMA),
            StructField("reasons", StringType()),
        ]
    )
)
RAW_LAYOUT = TableLayout(RAW_SCHEMA)


def validation_failures() -> dict[str, Column]:
    """Map each validated column to a non-null predicate that flags an invalid cleaned value.

    An unknown customer or a missing description is allowed because the sale still happened.
    """
    checks = {
        "timestamp": isnotnull("timestamp"),
        "invoiceno": col("invoiceno").rlike(formats.INVOICE_NUMBER_PATTERN),
        "quantity": isnotnull("quantity"),
        "unitprice": finite_or_null(col("unitprice")).isNotNull(),
        "stockcode": is_known("stockcode"),
    }
    return {name: ~coalesce(is_valid, lit(False)) for name, is_valid in checks.items()}


def split_cleaned_lines(
    raw_df: DataFrame, accepted: WarehouseTable, quarantined: WarehouseTable
) -> None:
    """Clean the raw rows and overwrite both tables, routing each row to exactly one of them.

    ``quarantined`` must use ``QUARANTINE_LAYOUT``. Both are staged before either is published.
    """
    cleaned_df = clean_retail(raw_df, keep=[struct(*RAW_COLUMNS).alias("raw")])
    failures = validation_failures()
    is_invalid = reduce(or_, failures.values())
    reasons = concat_ws(",", *[when(failed, name) for name, failed in failures.items()])
    staged_valid = accepted.stage(
        filter_without_pushdown(cleaned_df, ~is_invalid).select(*CLEAN_COLUMNS)
    )
    staged_invalid = quarantined.stage(
        cleaned_df.filter(is_invalid).withColumn("reasons", reasons)
    )
    quarantined.publish(staged_invalid)
    accepted.publish(staged_valid)


def read_accepted_and_quarantined(
    accepted: WarehouseTable, quarantined: WarehouseTable
) -> DataFrame:
    """Return the union of both tables' cleaned rows, with ``status`` and ``reasons`` columns."""
    accepted_df = accepted.read().withColumn("status", lit("accepted"))
    quarantined_df = (
        quarantined.read().drop("raw").withColumn("status", lit("quarantined"))
    )
    return accepted_df.unionByName(quarantined_df, allowMissingColumns=True)


def split_csv_records(
    lines_df: DataFrame, raw_table: WarehouseTable, reject_path: str
) -> DataFrame:
    """Load well-formed CSV records into a ``RAW_LAYOUT`` table and return the malformed ones.

    Malformed records are written as Parquet to ``reject_path``, which must not exist yet, with
    their file, line number, text and rejection reason.
    """
    records_df = parse_lines(lines_df.filter(is_record()), RAW_SCHEMA)
    rejected_df = filter_without_pushdown(records_df, isnotnull("reason")).drop(
        *RAW_COLUMNS
    )
    rejected_df.write.parquet(reject_path)
    raw_table.replace(
        filter_without_pushdown(records_df, isnull("reason")).select(*RAW_COLUMNS)
    )
    return lines_df.sparkSession.read.schema(rejected_df.schema).parquet(reject_path)
