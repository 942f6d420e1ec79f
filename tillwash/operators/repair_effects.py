"""Report the changes, collisions and data loss from cleansing that the cleaned table cannot show.

Reports on distinct values compute value counts first, so each value is repaired only once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    replace,
    rint,
    trim,
    when,
)

from tillwash.functions import repairs
from tillwash.functions.checks import flag
from tillwash.functions.numbers import finite_or_null, total
from tillwash.functions.rows import explode_rows, most_frequent
from tillwash.functions.times import parse_invoice_time
from tillwash.operators.cleanse import (
    CLEAN_PREFIX,
    RULES,
    clean_retail,
    cleaned_value,
    with_cleaned,
)
from tillwash.operators.copies import COPIES, SHARE, count_row_occurrences
from tillwash.operators.filters import filter_without_pushdown
from tillwash.operators.periods import aggregate_by_period
from tillwash.operators.profile import summarize, value_counts, typed_value_columns
from tillwash.schema import CLEAN_COLUMNS, MEASURES, RAW_COLUMNS, RAW_SCHEMA, UNKNOWN_ID


def _is_changed(column_name: str) -> Column:
    return ~col(column_name).eqNullSafe(col(CLEAN_PREFIX + column_name))


def summarize_before_and_after(raw_df: DataFrame) -> DataFrame:
    """Compute exact statistics for the raw numeric columns and the cleaned quantity and price."""
    columns = [*MEASURES, "customerid", *[CLEAN_PREFIX + name for name in MEASURES]]
    summary_df = summarize(with_cleaned(raw_df, *MEASURES), columns)
    name = col("column_name")
    return summary_df.select(
        when(name.startswith(CLEAN_PREFIX), "cleaned").otherwise("raw").alias("stage"),
        "*",
    ).withColumn("column_name", replace(name, lit(CLEAN_PREFIX)))


def build_invoice_date_map(raw_df: DataFrame) -> DataFrame:
    """Map each distinct raw invoice date to its parsed timestamp."""
    return value_counts(raw_df, "invoicedate").select(
        "invoicedate", cleaned_value("timestamp").alias("timestamp"), "row_count"
    )


def build_stock_code_map(raw_df: DataFrame) -> DataFrame:
    """Map each distinct raw stock code to its value after each repair step."""
    steps_df = (
        value_counts(raw_df, "stockcode")
        .withColumnRenamed("stockcode", "raw_code")
        .withColumn("after_truncate", repairs.truncate_stock_code(col("raw_code")))
        .withColumn(
            "after_uppercase", repairs.uppercase_stock_code(col("after_truncate"))
        )
        .withColumn("after_default", repairs.default_stock_code(col("after_uppercase")))
        .withColumn("cleaned_code", trim("after_default"))
    )
    return steps_df.select(*steps_df.drop("row_count").columns, "row_count")


def find_stock_code_collisions(raw_df: DataFrame) -> DataFrame:
    """Find cleaned stock codes that two or more raw codes map to."""
    code_map_df = filter_without_pushdown(
        build_stock_code_map(raw_df), isnotnull("cleaned_code")
    )
    changed_row_count = when(col("raw_code") != col("cleaned_code"), col("row_count"))
    return (
        code_map_df.groupBy(col("cleaned_code").alias("stockcode"))
        .agg(
            count("*").alias("raw_code_count"),
            F.sum("row_count").alias("row_count"),
            total(changed_row_count).alias("changed_rows"),
            most_frequent("raw_code", "row_count").alias("main_raw_code"),
        )
        .filter(col("raw_code_count") > 1)
    )


def find_invoice_number_collisions(raw_df: DataFrame) -> DataFrame:
    """Find cleaned invoice numbers shared by cancellation and non-cancellation rows."""
    lines_df = raw_df.filter(isnotnull("invoiceno")).select(
        cleaned_value("invoiceno").alias("invoiceno"),
        cleaned_value("quantity").alias("quantity"),
        flag("invoice_c_prefix").alias("cancelled"),
    )
    is_cancelled = col("cancelled")
    quantity = col("quantity")
    return (
        lines_df.groupBy("invoiceno")
        .agg(
            count_if(is_cancelled).alias("cancelled_rows"),
            count_if(~is_cancelled).alias("other_rows"),
            total(when(is_cancelled, quantity)).alias("cancelled_quantity"),
            total(when(~is_cancelled, quantity)).alias("other_quantity"),
        )
        .filter((col("cancelled_rows") > 0) & (col("other_rows") > 0))
    )


def count_repairs(raw_df: DataFrame) -> DataFrame:
    """Count the rows changed by each cleansing rule per month."""
    conditions = {
        "row_count": lit(True),
        "dates_given": isnotnull("invoicedate"),
        "invoices_changed": _is_changed("invoiceno"),
        "stock_codes_changed": _is_changed("stockcode"),
        "stock_codes_defaulted": _is_changed("stockcode")
        & (col("clean_stockcode") == UNKNOWN_ID),
        "descriptions_changed": _is_changed("description"),
        "quantities_flipped": flag("quantity_negative"),
        "prices_flipped": flag("unitprice_negative"),
        "customers_defaulted": col("clean_customerid") == UNKNOWN_ID,
    }
    aggregates = {name: count_if(condition) for name, condition in conditions.items()}
    monthly_df = aggregate_by_period(with_cleaned(raw_df), "month", aggregates)
    unparsed_date_count = when(isnull("month"), col("dates_given")).otherwise(0)
    return monthly_df.withColumn("dates_given", unparsed_date_count).withColumnRenamed(
        "dates_given", "dates_lost"
    )


def build_change_log(raw_df: DataFrame) -> DataFrame:
    """List each distinct raw value that cleansing changes or discards, with its replacement."""
    fields = [field for field in RAW_SCHEMA if field.name != "country"]
    values_df = raw_df.select(
        explode_rows(
            {"column_name": field.name, **typed_value_columns(field, "old_")}
            for field in fields
        )
    )
    column_name = col("column_name")
    old_text = col("old_text")
    old_number = col("old_number")
    new_text = (
        when(column_name == "invoiceno", repairs.repair_invoice_no(old_text))
        .when(column_name == "stockcode", repairs.repair_stock_code(old_text))
        .when(column_name == "description", repairs.repair_description(old_text))
        .when(column_name == "customerid", repairs.repair_customer_id(old_number))
    )
    new_number = when(column_name.isin(*MEASURES), F.abs(old_number))
    is_customer_id_changed = (col("new_text") == UNKNOWN_ID) | (
        old_number != rint(old_number)
    )
    is_changed = (
        when(column_name.isin(*MEASURES), old_number < 0)
        .when(column_name == "customerid", is_customer_id_changed)
        .when(
            column_name == "invoicedate",
            old_text.isNotNull() & parse_invoice_time(old_text).isNull(),
        )
        .otherwise(~col("new_text").eqNullSafe(old_text))
    )
    repaired_df = value_counts(values_df, *values_df.columns).select(
        *values_df.columns,
        new_text.alias("new_text"),
        new_number.alias("new_number"),
        "row_count"
    )
    return filter_without_pushdown(repaired_df, is_changed)


def find_non_idempotent_values(raw_df: DataFrame) -> DataFrame:
    """Find invoice numbers and descriptions that a second cleansing pass would change again."""
    columns = ["invoiceno", "description"]

    def apply_repair(value_column: str) -> Column:
        return coalesce(
            *[
                when(col("column_name") == name, RULES[name][1](col(value_column)))
                for name in columns
            ]
        )

    values_df = raw_df.select(*columns).unpivot([], columns, "column_name", "raw_value")
    repaired_df = (
        value_counts(values_df, "column_name", "raw_value")
        .withColumn("cleaned_once", apply_repair("raw_value"))
        .withColumn("cleaned_twice", apply_repair("cleaned_once"))
    )
    is_non_idempotent = col("cleaned_once") != col("cleaned_twice")
    return filter_without_pushdown(repaired_df, is_non_idempotent).select(
        "column_name", "raw_value", "cleaned_once", "cleaned_twice", "row_count"
    )


def compute_sign_impact(raw_df: DataFrame) -> DataFrame:
    """Compute how much taking absolute values overstates monthly sales if negatives are returns."""
    amount = col("quantity") * finite_or_null(col("unitprice"))
    aggregates = {
        "row_count": count("*"),
        "negative_rows": count_if(amount < 0),
        "positive_amount": total(when(amount > 0, amount)),
        "negative_amount": total(when(amount < 0, -amount)),
    }
    positive_amount = col("positive_amount")
    negative_amount = col("negative_amount")
    return aggregate_by_period(
        raw_df.filter(amount.isNotNull()), "month", aggregates
    ).withColumns(
        {
            "cleaned_amount": positive_amount + negative_amount,
            "overstatement": 2 * negative_amount,
        }
    )


def find_duplicates_after_cleansing(raw_df: DataFrame) -> DataFrame:
    """Find rows that are duplicates after cleansing.

    ``raw_variants`` is 1 for exact duplicates in the raw data, and greater when cleansing makes
    distinct rows identical, such as a sale and its cancellation.
    """
    variants_df = count_row_occurrences(
        raw_df.select(*RAW_COLUMNS), [cleaned_value(name) for name in RULES]
    )
    return (
        clean_retail(variants_df, keep=[SHARE, COPIES])
        .groupBy(SHARE, *CLEAN_COLUMNS)
        .agg(F.sum(COPIES).alias("copies"), count("*").alias("raw_variants"))
        .filter(col("copies") > 1)
        .drop(SHARE)
    )
