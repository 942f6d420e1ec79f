"""Read and write CSV directories in the dialect used by the shop and the warehouse.

The first line of each file is the header, and every subsequent non-empty line is a record. Quotes
in quoted fields are escaped by doubling, backslashes are literal, whitespace is preserved and empty
fields are null. Records never span lines, so Spark can split large files across tasks.

Spark's built-in CSV reader skips whitespace-only lines and treats the first remaining line as the
header, which loses records. Jobs therefore read text and parse it with the same rules as validation.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    format_string,
    isnull,
    lit,
    raise_error,
    replace,
    url_decode,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tillwash.functions.csv_fields import field_at, parse_field, split_fields
from tillwash.functions.text import ascii_lower
from tillwash.operators.csv_checks import parse_lines
from tillwash.operators.filters import filter_without_pushdown
from tillwash.schema import CLEAN_SCHEMA, RAW_COLUMNS, RAW_SCHEMA
from tillwash.sources import storage

_DIALECT = {"header": True, "escape": '"', "timeZone": "UTC"}
WRITER_OPTIONS = {
    **_DIALECT,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "emptyValue": "",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX",
}

# Gzip files are not splittable, so cap the number of records per file.
GZIP_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": 100_000,
}

PLAIN_FILES = "*.csv"
GZIP_FILES = "*.csv.gz"
MANIFEST_FILE = "_seal.json"

# Matches everything left by a completed or interrupted ``write_csv`` run, plus its manifest.
_OUTPUT_FILE_GLOB = (
    f"{{part-*.csv,part-*.csv.gz,_SUCCESS,_temporary,{MANIFEST_FILE}*,.*.crc}}"
)


def raw_columns(fields: Column, positions: Sequence[int | Column]) -> list[Column]:
    """Parse the eight raw columns from the fields at the given zero-based positions."""
    return [
        parse_field(field_at(fields, index), field.dataType, non_finite=True).alias(
            field.name
        )
        for field, index in zip(RAW_SCHEMA, positions, strict=True)
    ]


def header_names(line: Column) -> Column:
    """Split a header line into lowercase column names."""
    return split_fields(ascii_lower(line))


def source_file_name() -> Column:
    """Return the decoded source file name. Spark URI-encodes it, so ``+`` is not a space."""
    name = col("_metadata.file_name")
    decoded = url_decode(replace(name, lit("+"), lit("%2B")))
    return when(name.contains("%"), decoded).otherwise(name)


def flag_header_lines(text_df: DataFrame) -> DataFrame:
    """Return ``file_path``, ``file_name``, ``line_text`` and ``is_header`` for each text line.

    A task reads its splits sequentially, so the header is the first row of a file's first split.
    No built-in function can access the previous row without a shuffle, so a UDF detects split
    boundaries. It receives only one hash per line.
    """

    @arrow_udf("boolean")
    def differs_from_previous(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        previous = None
        for batch in batches:
            values = batch.to_numpy()
            yield pa.array(
                np.concatenate([[values[0] != previous], values[1:] != values[:-1]])
            )
            previous = values[-1]

    path = col("_metadata.file_path")
    offset = col("_metadata.file_block_start")
    is_split_start = differs_from_previous.asNondeterministic()(xxhash64(path, offset))
    return text_df.select(
        path,
        source_file_name().alias("file_name"),
        col("value").alias("line_text"),
        (is_split_start & (offset == 0)).alias("is_header"),
    )


def filter_record_lines(lines_df: DataFrame) -> DataFrame:
    """Drop headers and empty lines from the output of ``flag_header_lines``."""
    return lines_df.filter(~col("is_header") & (col("line_text") != ""))


def _parse_raw_records(
    lines_df: DataFrame, positions: Sequence[int], *passthrough_cols: str
) -> DataFrame:
    fields_df = filter_record_lines(lines_df).withColumn(
        "fields", split_fields(col("line_text"))
    )
    return fields_df.select(*raw_columns(col("fields"), positions), *passthrough_cols)


def read_first_header(spark: SparkSession, path: str) -> list[str] | None:
    """Return the ``header_names`` of an arbitrary file, or None if all files are empty."""
    first_row = spark.read.text(path).select(header_names(col("value"))).first()
    return first_row and first_row[0]


def read_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV with schema inference for exploration. Costs an extra scan and skips blank lines."""
    return spark.read.options(**_DIALECT, inferSchema=True).csv(path)


def read_extract(spark: SparkSession, path: str, by_name: bool = False) -> DataFrame:
    """Read raw invoice lines without dropping any records.

    Missing fields and numbers that do not fit their type become null; extra fields are ignored.
    Columns are resolved by position or, with ``by_name``, by header name in any case and order.
    In that mode, mismatched headers across files fail the read rather than misalign columns.
    """
    lines_df = flag_header_lines(spark.read.text(path))
    header = by_name and read_first_header(spark, path)
    if not header:
        return _parse_raw_records(lines_df, range(len(RAW_COLUMNS)))
    if missing_cols := [name for name in RAW_COLUMNS if name not in header]:
        raise ValueError(f"the header in {path} lacks {', '.join(missing_cols)}")
    is_mismatch = col("is_header") & (header_names(col("line_text")) != lit(header))
    error = raise_error(
        format_string("the header of %s differs from another", "file_name")
    )
    validated_df = lines_df.withColumn(
        "is_header", when(is_mismatch, error).otherwise(col("is_header"))
    )
    return _parse_raw_records(
        validated_df, [header.index(name) for name in RAW_COLUMNS]
    )


def file_stream_options(max_files: int) -> dict[str, object]:
    """Return file stream options. By default Spark skips files a week older than the newest."""
    return {"maxFilesPerTrigger": max_files, "maxFileAge": "36500d"}


def read_extract_stream(
    spark: SparkSession, path: str, file_glob: str = "*.csv", max_files: int = 1_000
) -> DataFrame:
    """Stream incoming raw CSV files, parsing them like ``read_extract`` and adding ``file_name``."""
    text_df = spark.readStream.options(
        **file_stream_options(max_files), pathGlobFilter=file_glob
    ).text(path)
    return _parse_raw_records(
        flag_header_lines(text_df), range(len(RAW_COLUMNS)), "file_name"
    )


def read_export(
    spark: SparkSession,
    paths: str | list[str],
    schema: StructType = CLEAN_SCHEMA,
    non_finite: bool = False,
    files: str = PLAIN_FILES,
) -> DataFrame:
    """Read CSV files matching ``files`` in ``paths`` by column position, ignoring header names.

    Appends two columns to ``schema``: ``file_name`` and ``fault``. The latter is null for a valid
    record, and otherwise ``field_count`` or the name of the first column that failed to parse.
    """
    lines_df = flag_header_lines(spark.read.text(paths, pathGlobFilter=files))
    records_df = parse_lines(filter_record_lines(lines_df), schema, non_finite)
    return records_df.select(*schema.names, "file_name", col("reason").alias("fault"))


def read_cleaned(
    spark: SparkSession, path: str, schema: StructType = CLEAN_SCHEMA
) -> DataFrame:
    """Read a directory of cleaned lines written by ``write_csv``, failing on malformed records."""
    error = raise_error(format_string("bad %s in %s", "fault", "file_name"))
    is_valid = when(isnull("fault"), True).otherwise(error)
    file_glob = f"{{{PLAIN_FILES},part-{GZIP_FILES}}}"
    records_df = read_export(spark, path, schema, non_finite=True, files=file_glob)
    return filter_without_pushdown(records_df, is_valid).select(*schema.names)


def _require_safe_overwrite(spark: SparkSession, path: str) -> None:
    """Raise ``ValueError`` if ``path`` contains anything but prior CSV output, e.g. after a typo."""
    output_entry_count = storage.count_entries(spark, path, _OUTPUT_FILE_GLOB)
    if storage.is_file(spark, path) or output_entry_count < storage.count_entries(
        spark, path
    ):
        raise ValueError(
            f"{path} is not replaced, because it holds more than earlier CSV output"
        )


def write_csv(
    df: DataFrame,
    path: str,
    overwrite: bool = False,
    single_file: bool = False,
    compress: bool = False,
) -> None:
    """Write a CSV directory. Without ``overwrite``, an existing path raises and is left unchanged.

    ``overwrite`` only replaces previous CSV output. By default, each task writes its own file.
    Use ``single_file`` for small exports: rows are still computed in parallel, but written by one
    task. ``compress`` enables gzip compression.
    """
    options = WRITER_OPTIONS | (GZIP_OPTIONS if compress else {})
    if overwrite:
        _require_safe_overwrite(df.sparkSession, path)
    if single_file:
        df = df.repartition(1)
        options.pop("maxRecordsPerFile", None)
    mode = "overwrite" if overwrite else "errorifexists"
    df.write.options(**options).mode(mode).csv(path)
