"""Read a directory of raw CSV files whose columns and column order may vary by file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_position,
    col,
    concat,
    explode,
    get,
    lit,
    size,
    when,
)

from tillwash.functions.csv_fields import field_at, split_fields
from tillwash.operators.lookup import lookup
from tillwash.schema import RAW_COLUMNS
from tillwash.session import checkpoint_with_metrics
from tillwash.sources.csv_files import (
    header_names,
    flag_header_lines,
    raw_columns,
    filter_record_lines,
)

# Exceeding this many distinct extra columns indicates that the files have no header rows.
MAX_EXTRA_COLUMNS = 1_000


def _get_validated_headers(lines_df: DataFrame) -> DataFrame:
    """Return ``file_path`` and ``names`` per file. Raises ``ValueError`` naming an invalid file."""
    names = col("names")
    missing_cols = array_except(lit(list(RAW_COLUMNS)), names)
    missing_message = concat(lit("lacks "), array_join(missing_cols, ", "))
    has_duplicates = size(array_distinct(names)) < size(names)
    error = when(size(missing_cols) > 0, missing_message).when(
        has_duplicates, "names a column twice"
    )
    headers_df = lines_df.filter("is_header").withColumn(
        "names", header_names(col("line_text"))
    )
    headers_df, metrics = checkpoint_with_metrics(
        headers_df.drop("line_text"), fault=F.min(concat("file_name", lit(" "), error))
    )
    if metrics["fault"]:
        raise ValueError(metrics["fault"])
    return headers_df


def read_mixed_extract(spark: SparkSession, path: str) -> DataFrame:
    """Read raw lines using each file's own header, appending extra columns sorted by name.

    Extra columns are strings with lowercase names, and are null for files that lack them. Raises
    ``ValueError`` eagerly if a file is missing any of the eight raw columns. Reading the headers
    takes an extra scan, so ``read_extract`` is cheaper when all files share a schema.
    """
    lines_df = flag_header_lines(spark.read.text(path))
    headers_df = _get_validated_headers(lines_df)
    extra_names_df = headers_df.select(
        explode(array_except("names", lit(list(RAW_COLUMNS))))
    )
    extra_cols = sorted(
        name for (name,) in extra_names_df.distinct().take(MAX_EXTRA_COLUMNS + 1)
    )
    if len(extra_cols) > MAX_EXTRA_COLUMNS:
        raise ValueError(
            f"the headers in {path} name over {MAX_EXTRA_COLUMNS} further columns"
        )

    output_cols = [*RAW_COLUMNS, *extra_cols]
    positions = array(
        *[(array_position("names", name) - 1).cast("int") for name in output_cols]
    )
    positions_df = headers_df.select("file_path", positions.alias("places"))
    records_df = lookup(filter_record_lines(lines_df), positions_df, ["file_path"])
    fields = col("fields")
    # Reorder the fields in a separate projection to keep the generated parsing code small.
    reordered_fields = array(
        *[get(fields, get("places", index)) for index in range(len(output_cols))]
    )
    reordered_df = records_df.select(
        split_fields(col("line_text")).alias("fields"), "places"
    ).select(reordered_fields.alias("fields"))
    return reordered_df.select(
        *raw_columns(fields, range(len(RAW_COLUMNS))),
        *[
            field_at(fields, index).alias(name)
            for index, name in enumerate(extra_cols, len(RAW_COLUMNS))
        ],
    )
