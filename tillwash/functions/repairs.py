"""Cleansing rules, one function per raw column. Nulls are preserved unless noted otherwise.

Step order matters within each rule. Trimming runs last and quotes are removed after placeholders
are replaced, so cleansing is not idempotent.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    nullif,
    replace,
    substring,
    trim,
    upper,
    when,
)

from tillwash.functions import formats
from tillwash.schema import DESCRIPTION_PLACEHOLDER, NO_DESCRIPTION, UNKNOWN_ID


def repair_invoice_no(number: Column) -> Column:
    """Strip the ``C`` from a well-formed cancellation number. Other values are only trimmed."""
    is_cancellation = number.startswith("C") & number.rlike(
        formats.CANCELLATION_NUMBER_PATTERN
    )
    return when(is_cancellation, substring(number, 2, 6)).otherwise(trim(number))


def repair_quantity(quantity: Column) -> Column:
    """Return the absolute quantity as a bigint, so the minimum 32-bit integer does not overflow.

    Negative quantities are treated as data entry errors. If they are returns, sums over cleaned
    lines overstate sales; ``operators.repair_effects.compute_sign_impact`` measures by how much.
    """
    return F.abs(quantity.try_cast("bigint"))


def repair_unit_price(price: Column) -> Column:
    """Return the absolute unit price as a double."""
    return F.abs(price.try_cast("double"))


def truncate_stock_code(code: Column) -> Column:
    """Truncate a code that ends in two letters to its first six characters."""
    return when(
        code.rlike(formats.ENDS_IN_TWO_LETTERS), substring(code, 1, 6)
    ).otherwise(code)


def uppercase_stock_code(code: Column) -> Column:
    """Uppercase a code's lowercase suffix letter and append it to the first five characters."""
    repaired = concat(substring(code, 1, 5), upper(substring(code, -1, 1)))
    return when(code.rlike(formats.ENDS_IN_LOWER_SUFFIX), repaired).otherwise(code)


def default_stock_code(code: Column, unknown: str = UNKNOWN_ID) -> Column:
    """Return ``unknown`` for a code not ending in five digits and an optional uppercase letter."""
    return when(~code.rlike(formats.ENDS_IN_CATALOGUE_CODE), unknown).otherwise(code)


def repair_stock_code(code: Column, unknown: str = UNKNOWN_ID) -> Column:
    """Truncate, uppercase, default and trim a code. Most are valid and need only one regex match."""
    repaired = default_stock_code(
        uppercase_stock_code(truncate_stock_code(code)), unknown
    )
    return when(code.rlike(formats.CATALOGUE_CODE_PATTERN), code).otherwise(
        trim(repaired)
    )


def repair_customer_id(customer: Column, unknown: str = UNKNOWN_ID) -> Column:
    """Return the integer part as a string, or ``unknown`` if null, zero, NaN or outside int32."""
    numeric_id = customer.try_cast("double")
    is_valid_id = (
        (numeric_id > -(2**31) - 1) & (numeric_id < 2**31) & (F.abs(numeric_id) >= 1)
    )
    return when(is_valid_id, numeric_id.cast("int").cast("string")).otherwise(unknown)


def is_missing_description(description: Column) -> Column:
    """Return whether a raw description is null or equals the placeholder."""
    return description.isNull() | (description == DESCRIPTION_PLACEHOLDER)


def has_quotes(text: Column) -> Column:
    """Return whether the text contains a single or double quote."""
    return text.contains("'") | text.contains('"')


def repair_description(description: Column, default: str = NO_DESCRIPTION) -> Column:
    """Fill missing descriptions with ``default`` and remove quotes from the rest."""
    unquoted = replace(replace(description, lit("'")), lit('"'))
    return (
        when(is_missing_description(description), default)
        .when(has_quotes(description), unquoted)
        .otherwise(description)
    )


def null_if_unknown(column_name: str) -> Column:
    """Replace ``UNKNOWN_ID`` with null in a cleaned customer ID or stock code column."""
    return nullif(col(column_name), lit(UNKNOWN_ID))


def is_known(column_name: str) -> Column:
    """Return a filter for cleaned customer IDs or stock codes that are neither null nor unknown."""
    return col(column_name) != UNKNOWN_ID
