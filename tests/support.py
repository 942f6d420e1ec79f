"""Shared test helpers for building small DataFrames and comparing results."""

import io
import math
import os
from collections.abc import Iterable
from contextlib import redirect_stdout
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import raise_error
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwash.schema import RAW_SCHEMA

# The default ``make_raw_line()`` record in the raw and exported CSV formats.
RAW_CSV_HEADER = (
    "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"
)
RAW_CSV_RECORD = "200001,10001,OAK TRAY,2,3/4/2024 9:05,2.5,20001.0,Veldmark"
EXPORTED_CSV_RECORD = (
    "OAK TRAY,20001,Veldmark,2024-03-04T09:05:00.000Z,200001,2,2.5,10001"
)

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def data_dir(scale: str) -> str:
    """Return the shared test data directory for a scale factor such as ``sf0.001``."""
    if not os.environ.get("TEST_DATA_DIR"):
        raise RuntimeError(
            f"set TEST_DATA_DIR to the folder that holds the tables of {scale}"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def make_raw_line(**overrides) -> dict:
    """Build a synthetic raw invoice line from valid defaults and the given overrides."""
    defaults = {
        "invoiceno": "200001",
        "stockcode": "10001",
        "description": "OAK TRAY",
        "quantity": 2,
        "invoicedate": "3/4/2024 9:05",
        "unitprice": 2.5,
        "customerid": 20001.0,
        "country": "Veldmark",
    }
    return defaults | overrides


def make_df(spark: SparkSession, rows: Iterable, schema=RAW_SCHEMA) -> DataFrame:
    """Create a DataFrame from dicts or tuples, using the raw schema by default."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def write_lines(path: Path, *lines: str) -> None:
    """Write lines to a text file, creating parent directories as needed."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")


def with_failing_last_task(df: DataFrame) -> DataFrame:
    """The rows, followed by a task that fails with ``made-up outage``."""
    error_column = raise_error("made-up outage").cast("string").alias("country")
    failing_df = df.sparkSession.range(1, numPartitions=1).select(error_column)
    return df.unionByName(failing_df, allowMissingColumns=True)


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return "NaN" if isinstance(value, float) and math.isnan(value) else value


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first so that floating-point error does not reorder rows."""
    exact_values = [
        repr(value) if not isinstance(value, float) else "" for value in row
    ]
    return exact_values, [value for value in row if isinstance(value, float)]


def normalize_and_sort_rows(rows: Iterable[Iterable]) -> list[tuple]:
    """Sort rows for comparison, normalizing timestamps to naive UTC and NaN to a string."""
    return sorted((tuple(map(_normalize_value, row)) for row in rows), key=_sort_key)


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows of a DataFrame and apply ``normalize_and_sort_rows``."""
    return normalize_and_sort_rows(
        zip(*[column.to_pylist() for column in df.toArrow().columns])
    )


def assert_rows_equal(df: DataFrame, expected: Iterable[Iterable]) -> None:
    """Assert that rows match in any order, counting duplicates and allowing float tolerance."""
    actual = collect_sorted_rows(df)
    expected = normalize_and_sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert got == wanted or all(
            map(_approx_equal, got, wanted)
        ), f"{got} != {wanted}"
        assert len(got) == len(wanted)
    assert len(actual) == len(expected)


def _approx_equal(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in ``folder``."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def assert_matches_sql(df: DataFrame, query: str, folder: str) -> None:
    """Assert that a DataFrame matches the column names, types and rows of a DuckDB query."""
    with connect_duckdb(folder) as connection:
        expected = connection.sql(query)
        types = [
            _SPARK_TYPES.get(str(name), str(name).lower()) for name in expected.types
        ]
        assert df.dtypes == list(zip(expected.columns, types))
        assert_rows_equal(df, expected.fetchall())
