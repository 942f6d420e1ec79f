"""Row-level queries for manual inspection."""

from pyspark.sql import DataFrame, SparkSession

from tillwash.functions import formats
from tillwash.functions.checks import flag
from tillwash.operators import audit, cleanse, filters, profile
from tillwash.plans.sql_parts import CONDITIONS, CLEANED_LINES
from tillwash.schema import RAW_COLUMNS
from tillwash.sources.tables import retail_lines
from tillwash.sources.views import CLEAN_VIEW, RAW_VIEW, query_view


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 raw rows, ordered by all columns for a deterministic preview."""
    return filters.get_first_rows(retail_lines(spark, data_dir), 20)


PREVIEW_ROWS_SQL = f"""
    SELECT (row_number() OVER (ORDER BY {" NULLS FIRST, ".join(RAW_COLUMNS)} NULLS FIRST))::INTEGER
        AS position, *
    FROM retail_lines QUALIFY position <= 20
"""


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the raw columns with an expected format: invoice number, stock code and date."""
    return retail_lines(spark, data_dir).select("invoiceno", "stockcode", "invoicedate")


PROJECT_COLUMNS_SQL = "SELECT invoiceno, stockcode, invoicedate FROM retail_lines"


def missing_value_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw rows with a null customer ID or description, with a flag for each."""
    conditions = {
        "customerid_missing": flag("customerid_null"),
        "description_missing": flag("description_null"),
    }
    return filters.filter_any_condition(retail_lines(spark, data_dir), conditions)


MISSING_VALUE_ROWS_SQL = """
    SELECT *, customerid IS NULL AS customerid_missing, description IS NULL AS description_missing
    FROM retail_lines WHERE customerid_missing OR description_missing
"""


def filter_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw rows with a null customer ID (guest purchases)."""
    return filters.filter_null_rows(retail_lines(spark, data_dir), "customerid")


FILTER_NULL_SQL = "SELECT * FROM retail_lines WHERE customerid IS NULL"


def negative_value_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw rows with a negative quantity or price, with a flag for each."""
    conditions = {
        name: flag(name) for name in ("quantity_negative", "unitprice_negative")
    }
    return filters.filter_any_condition(retail_lines(spark, data_dir), conditions)


NEGATIVE_VALUE_ROWS_SQL = """
    SELECT *, (quantity < 0) IS TRUE AS quantity_negative,
        (unitprice < 0) IS TRUE AS unitprice_negative
    FROM retail_lines WHERE quantity_negative OR unitprice_negative
"""


def filter_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw rows with a negative quantity."""
    return filters.filter_negative_rows(retail_lines(spark, data_dir), "quantity")


FILTER_NEGATIVE_SQL = "SELECT * FROM retail_lines WHERE quantity < 0"


def placeholder_description_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw rows whose description is the ``?`` placeholder."""
    return filters.filter_placeholder_rows(retail_lines(spark, data_dir), "description")


PLACEHOLDER_DESCRIPTION_ROWS_SQL = "SELECT * FROM retail_lines WHERE description = '?'"


def filter_placeholder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned rows whose description is still ``?`` because the raw value was quoted."""
    cleaned_df = cleanse.clean_retail(retail_lines(spark, data_dir))
    return filters.filter_placeholder_rows(cleaned_df, "description")


FILTER_PLACEHOLDER_SQL = f"SELECT * FROM {CLEANED_LINES} WHERE description = '?'"


def valid_invoice_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invoice number, stock code and date of raw rows with a valid invoice number."""
    projected_df = project_columns(spark, data_dir)
    return filters.filter_matching_rows(
        projected_df, "invoiceno", formats.INVOICE_NUMBER_PATTERN
    )


VALID_INVOICE_ROWS_SQL = (
    f"{PROJECT_COLUMNS_SQL} WHERE NOT ({CONDITIONS['invoice_invalid']})"
)


def invalid_invoice_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw rows with a malformed invoice number; ``c_prefixed`` flags cancellations."""
    raw_df = retail_lines(spark, data_dir)
    invalid_df = filters.filter_mismatching_rows(
        raw_df, "invoiceno", formats.INVOICE_NUMBER_PATTERN
    )
    return invalid_df.withColumn("c_prefixed", flag("invoice_c_prefix"))


INVALID_INVOICE_ROWS_SQL = f"""
    SELECT *, {CONDITIONS["invoice_c_prefix"]} AS c_prefixed
    FROM retail_lines WHERE {CONDITIONS["invoice_invalid"]}
"""


def filter_regex_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw rows whose stock code ends in five digits and a letter (product variants)."""
    return filters.filter_matching_rows(
        retail_lines(spark, data_dir), "stockcode", formats.ENDS_IN_SUFFIX
    )


FILTER_REGEX_MATCH_SQL = r"""
    SELECT * FROM retail_lines WHERE regexp_matches(stockcode, '\d{5}[a-zA-Z]$')
"""


def filter_regex_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw rows whose stock code is not exactly five digits."""
    return filters.filter_mismatching_rows(
        retail_lines(spark, data_dir), "stockcode", formats.NUMERIC_CODE_PATTERN
    )


FILTER_REGEX_MISMATCH_SQL = (
    f"SELECT * FROM retail_lines WHERE {CONDITIONS['stockcode_not_plain']}"
)


def stock_code_no_format_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw rows whose stock code matches none of the allowed formats."""
    patterns = formats.RAW_CODE_FORMATS.values()
    return filters.filter_mismatching_rows(
        retail_lines(spark, data_dir), "stockcode", *patterns
    )


STOCK_CODE_NO_FORMAT_ROWS_SQL = f"""
    SELECT * FROM retail_lines WHERE {CONDITIONS["stockcode_no_format"]}
"""


def filter_no_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw rows whose invoice number matches neither the sale nor the cancellation format."""
    patterns = [formats.INVOICE_NUMBER_PATTERN, formats.CANCELLATION_NUMBER_PATTERN]
    return filters.filter_mismatching_rows(
        retail_lines(spark, data_dir), "invoiceno", *patterns
    )


FILTER_NO_FORMAT_SQL = r"""
    SELECT * FROM retail_lines WHERE NOT regexp_full_match(invoiceno, 'C?\d{6}')
"""


def two_letter_stock_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct raw stock codes with a two-letter suffix and their row counts."""
    code_counts_df = profile.value_counts(retail_lines(spark, data_dir), "stockcode")
    return filters.filter_without_pushdown(
        code_counts_df, flag("stockcode_two_letters")
    )


TWO_LETTER_STOCK_CODES_SQL = f"""
    SELECT stockcode, count(*) AS row_count
    FROM retail_lines WHERE {CONDITIONS["stockcode_two_letters"]} GROUP BY stockcode
"""


def sql_view_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw rows through the ``data`` temporary view."""
    return query_view(retail_lines(spark, data_dir), f"SELECT * FROM {RAW_VIEW}")


SQL_VIEW_SCAN_SQL = "SELECT * FROM retail_lines"


def sql_view_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the ``data`` view, returning each raw row once per identifier format it violates."""
    return audit.find_format_violations(retail_lines(spark, data_dir))


SQL_VIEW_VIOLATIONS_SQL = f"""
    SELECT 'invoice_format' AS rule_name, * FROM retail_lines WHERE {CONDITIONS["invoice_invalid"]}
    UNION ALL
    SELECT 'stockcode_format', * FROM retail_lines WHERE {CONDITIONS["stockcode_not_plain"]}
"""


def sql_regex_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the ``cleaned_data`` view for rows whose invoice number is still malformed."""
    return query_view(
        cleanse.clean_retail(retail_lines(spark, data_dir)),
        f"SELECT * FROM {CLEAN_VIEW} WHERE invoiceno NOT REGEXP :invoice_format",
        view=CLEAN_VIEW,
        invoice_format=formats.INVOICE_NUMBER_PATTERN,
    )


SQL_REGEX_VIOLATIONS_SQL = (
    f"SELECT * FROM {CLEANED_LINES} WHERE {CONDITIONS['invoice_invalid']}"
)
