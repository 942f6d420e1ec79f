"""Cleansing of the current extract, with rules applied together or individually."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwash.functions import repairs
from tillwash.operators import cleanse
from tillwash.plans.sql_parts import CLEANED_LINES, RAW_AND_CLEANED_LINES
from tillwash.schema import RAW_COLUMNS
from tillwash.sources.tables import retail_lines


def _with_column_sql(column: str, value: str, name: str | None = None) -> str:
    columns = [
        f'{value} AS "{name or column}"' if col == column else col
        for col in RAW_COLUMNS
    ]
    return f"SELECT {', '.join(columns)} FROM {RAW_AND_CLEANED_LINES}"


def clean_retail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all cleansing rules and return every row in the warehouse schema."""
    return cleanse.clean_retail(retail_lines(spark, data_dir))


CLEAN_RETAIL_SQL = f"SELECT * FROM {CLEANED_LINES}"


def clean_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw rows with the invoice date replaced by a parsed timestamp."""
    return cleanse.clean_column(retail_lines(spark, data_dir), "timestamp")


CLEAN_TIMESTAMP_SQL = _with_column_sql("invoicedate", "c_timestamp", name="timestamp")


def clean_invoice_no(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw rows with the invoice number's cancellation prefix and padding removed."""
    return cleanse.clean_column(retail_lines(spark, data_dir), "invoiceno")


CLEAN_INVOICE_NO_SQL = _with_column_sql("invoiceno", "c_invoiceno")


def clean_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw rows with the quantity replaced by its absolute value."""
    return cleanse.clean_column(retail_lines(spark, data_dir), "quantity")


CLEAN_QUANTITY_SQL = _with_column_sql("quantity", "c_quantity")


def clean_unit_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw rows with the unit price replaced by its absolute value."""
    return cleanse.clean_column(retail_lines(spark, data_dir), "unitprice")


CLEAN_UNIT_PRICE_SQL = _with_column_sql("unitprice", "c_unitprice")


def clean_stock_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw rows with the stock code repaired or set to the default."""
    return cleanse.clean_column(retail_lines(spark, data_dir), "stockcode")


CLEAN_STOCK_CODE_SQL = _with_column_sql("stockcode", "c_stockcode")


def clean_customer_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw rows with the customer ID cast to a string, using ``00000`` for guests."""
    return cleanse.clean_column(retail_lines(spark, data_dir), "customerid")


CLEAN_CUSTOMER_ID_SQL = _with_column_sql("customerid", "c_customerid")


def clean_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw rows with missing descriptions set to the default and quotes removed."""
    return cleanse.clean_column(retail_lines(spark, data_dir), "description")


CLEAN_DESCRIPTION_SQL = _with_column_sql("description", "c_description")


def stock_code_truncate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply only the first stock code repair to raw rows: truncate extra letters."""
    stock_code = repairs.truncate_stock_code(F.col("stockcode"))
    return retail_lines(spark, data_dir).withColumn("stockcode", stock_code)


STOCK_CODE_TRUNCATE_SQL = _with_column_sql("stockcode", "truncated")


def stock_code_uppercase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply only the second stock code repair to raw rows: uppercase the suffix."""
    stock_code = repairs.uppercase_stock_code(F.col("stockcode"))
    return retail_lines(spark, data_dir).withColumn("stockcode", stock_code)


STOCK_CODE_UPPERCASE_SQL = _with_column_sql(
    "stockcode",
    r"""if(regexp_matches(stockcode, '\d{5}[a-z]$'),
        stockcode[:5] || upper(stockcode[-1]), stockcode)""",
)


def stock_code_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply only the third stock code repair to raw rows: set invalid codes to the default."""
    stock_code = repairs.default_stock_code(F.col("stockcode"))
    return retail_lines(spark, data_dir).withColumn("stockcode", stock_code)


STOCK_CODE_DEFAULT_SQL = _with_column_sql(
    "stockcode",
    r"if(NOT regexp_matches(stockcode, '\d{5}[A-Z]?$'), '00000', stockcode)",
)
