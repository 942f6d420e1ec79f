"""Reports on how cleansing affects the current extract."""

from pyspark.sql import DataFrame, SparkSession

from tillwash.operators import repair_effects
from tillwash.plans.sql_parts import (
    CONDITIONS,
    RAW_AND_CLEANED_LINES,
    cleaned_subquery,
    union_all,
)
from tillwash.schema import RAW_COLUMNS
from tillwash.sources.tables import retail_lines
from tillwash.sources.warehouse import TableLayout, WarehouseTable


def distinct_invoice_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each distinct raw invoice date to its parsed timestamp."""
    return repair_effects.build_invoice_date_map(retail_lines(spark, data_dir))


DISTINCT_INVOICE_DATES_SQL = f"""
    SELECT invoicedate, c_timestamp AS "timestamp", count(*) AS row_count
    FROM {RAW_AND_CLEANED_LINES} GROUP BY ALL
"""


def stock_code_repair_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each distinct raw stock code to its value after each of the three repair steps."""
    return repair_effects.build_stock_code_map(retail_lines(spark, data_dir))


STOCK_CODE_REPAIR_MAP_SQL = f"""
    SELECT stockcode AS raw_code, truncated AS after_truncate, uppercased AS after_uppercase,
        defaulted AS after_default, c_stockcode AS cleaned_code, count(*) AS row_count
    FROM {RAW_AND_CLEANED_LINES} GROUP BY ALL
"""


def stock_code_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cleaned stock codes that multiple raw codes map to."""
    return repair_effects.find_stock_code_collisions(retail_lines(spark, data_dir))


STOCK_CODE_COLLISIONS_SQL = f"""
    SELECT cleaned_code AS stockcode, count(*) AS raw_code_count,
        sum(codes.row_count)::BIGINT AS row_count,
        sum(if(raw_code = cleaned_code, 0, codes.row_count))::BIGINT AS changed_rows,
        first(raw_code ORDER BY codes.row_count DESC, raw_code) AS main_raw_code
    FROM ({STOCK_CODE_REPAIR_MAP_SQL}) codes GROUP BY cleaned_code HAVING count(raw_code) > 1
"""


def invoice_number_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoice numbers shared by cancellations and other lines once the prefix is stripped."""
    return repair_effects.find_invoice_number_collisions(retail_lines(spark, data_dir))


INVOICE_NUMBER_COLLISIONS_SQL = f"""
    SELECT c_invoiceno AS invoiceno, count(*) FILTER (cancelled) AS cancelled_rows,
        count(*) FILTER (NOT cancelled) AS other_rows,
        coalesce(sum(c_quantity) FILTER (cancelled), 0)::BIGINT AS cancelled_quantity,
        coalesce(sum(c_quantity) FILTER (NOT cancelled), 0)::BIGINT AS other_quantity
    FROM (SELECT *, {CONDITIONS["invoice_c_prefix"]} AS cancelled FROM {RAW_AND_CLEANED_LINES})
    GROUP BY c_invoiceno HAVING cancelled_rows > 0 AND other_rows > 0
"""


def repair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines changed by each cleansing rule per month."""
    return repair_effects.count_repairs(retail_lines(spark, data_dir))


REPAIR_COUNTS_SQL = f"""
    SELECT strftime(c_timestamp, '%Y-%m') AS month, count(*) AS row_count,
        count(invoicedate) - count(c_timestamp) AS dates_lost,
        count(*) FILTER (invoiceno <> c_invoiceno) AS invoices_changed,
        count(*) FILTER (stockcode <> c_stockcode) AS stock_codes_changed,
        count(*) FILTER (stockcode <> '00000' AND c_stockcode = '00000') AS stock_codes_defaulted,
        count(*) FILTER (description IS DISTINCT FROM c_description) AS descriptions_changed,
        count(*) FILTER (quantity < 0) AS quantities_flipped,
        count(*) FILTER (unitprice < 0) AS prices_flipped,
        count(*) FILTER (c_customerid = '00000') AS customers_defaulted
    FROM {RAW_AND_CLEANED_LINES} GROUP BY 1
"""


def repair_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return an audit table of every distinct value that cleansing changes or nulls."""
    changes_df = repair_effects.build_change_log(retail_lines(spark, data_dir))
    table = WarehouseTable.scratch(spark, "change_log", TableLayout(changes_df.schema))
    table.replace(changes_df)
    return table.read()


REPAIR_CHANGE_LOG_SQL = union_all(
    f"""SELECT '{col_name}' AS column_name, {old_text}::VARCHAR AS old_text,
        {old_number}::DOUBLE AS old_number, {new_text}::VARCHAR AS new_text,
        {new_number}::DOUBLE AS new_number, count(*) AS row_count
    FROM {RAW_AND_CLEANED_LINES} WHERE {change_condition} GROUP BY ALL"""
    for col_name, old_text, old_number, new_text, new_number, change_condition in [
        *[
            (
                text_col,
                text_col,
                "NULL",
                f"c_{text_col}",
                "NULL",
                f"{text_col} IS DISTINCT FROM c_{text_col}",
            )
            for text_col in ("invoiceno", "stockcode", "description")
        ],
        ("quantity", "NULL", "quantity", "NULL", "c_quantity", "quantity < 0"),
        ("unitprice", "NULL", "unitprice", "NULL", "c_unitprice", "unitprice < 0"),
        (
            *("customerid", "NULL", "customerid", "c_customerid", "NULL"),
            "c_customerid = '00000' OR customerid <> trunc(customerid)",
        ),
        (
            *("invoicedate", "invoicedate", "NULL", "NULL", "NULL"),
            "invoicedate IS NOT NULL AND c_timestamp IS NULL",
        ),
    ]
)


def recleanse_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values for which cleansing is not idempotent."""
    return repair_effects.find_non_idempotent_values(retail_lines(spark, data_dir))


RECLEANSE_DIFFERENCES_SQL = union_all(
    f"""SELECT '{col_name}' AS column_name, {col_name} AS raw_value, c_{col_name} AS cleaned_once,
        {second_pass_expr} AS cleaned_twice, count(*) AS row_count
    FROM {RAW_AND_CLEANED_LINES} WHERE cleaned_once <> cleaned_twice GROUP BY ALL"""
    for col_name, second_pass_expr in [
        ("invoiceno", r"regexp_replace(c_invoiceno, '^C(\d{6})$', '\1')"),
        ("description", "if(c_description = '?', 'No Description', c_description)"),
    ]
)


def sign_repair_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly sales overstatement from flipping negatives, if they are real returns."""
    return repair_effects.compute_sign_impact(retail_lines(spark, data_dir))


SIGN_REPAIR_IMPACT_SQL = f"""
    SELECT strftime(c_timestamp, '%Y-%m') AS month, count(*) AS row_count,
        count(*) FILTER (amount < 0) AS negative_rows, sum(greatest(amount, 0)) AS positive_amount,
        sum(greatest(-amount, 0)) AS negative_amount, sum(abs(amount)) AS cleaned_amount,
        2 * negative_amount AS overstatement
    FROM (SELECT *, quantity * unitprice AS amount FROM {RAW_AND_CLEANED_LINES})
    WHERE quantity IS NOT NULL AND isfinite(unitprice) GROUP BY 1
"""


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate lines after cleansing and count their distinct raw variants."""
    return repair_effects.find_duplicates_after_cleansing(retail_lines(spark, data_dir))


REPEATED_LINES_SQL = f"""
    SELECT * EXCLUDE (raw), count(*) AS copies, count(DISTINCT raw) AS raw_variants
    FROM {cleaned_subquery("retail_lines", keep=f", struct_pack({', '.join(RAW_COLUMNS)}) AS raw")}
    GROUP BY ALL HAVING copies > 1
"""
