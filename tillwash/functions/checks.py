"""Registry of named data quality checks shared by audits, samples, alerts and streams."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import col, octet_length

from tillwash.functions import formats
from tillwash.functions.repairs import has_quotes, is_missing_description
from tillwash.schema import DESCRIPTION_PLACEHOLDER

Test = Callable[[Column], Column]


@dataclass(frozen=True)
class Check:
    """A single-column predicate that flags a row when true. Null results are not flagged."""

    column: str
    test: Test

    def flag(self, prefix: str = "") -> Column:
        """Apply the predicate to the column, optionally prepending ``prefix`` to its name."""
        return self.test(col(prefix + self.column))


def is_null(value: Column) -> Column:
    """Return whether the value is null. Zero, NaN and empty strings do not count as missing."""
    return value.isNull()


def is_negative(value: Column) -> Column:
    """Return whether the value is negative. False for zero and NaN."""
    return value < 0


def matches(*patterns: str) -> Test:
    """Build a predicate for values that match any of the patterns."""
    return lambda value: reduce(or_, [value.rlike(pattern) for pattern in patterns])


def matches_none(*patterns: str) -> Test:
    """Build a predicate for non-null values that match none of the patterns."""
    return lambda value: ~matches(*patterns)(value)


def _matches_if_longer(length: int, pattern: str) -> Test:
    """Like ``matches``, but skip the regex for values too short to match (at most ``length`` bytes)."""
    return lambda value: (octet_length(value) > length) & value.rlike(pattern)


CHECKS = {
    "customerid_null": Check("customerid", is_null),
    "description_null": Check("description", is_null),
    "description_placeholder": Check(
        "description", lambda text: text == DESCRIPTION_PLACEHOLDER
    ),
    "description_missing": Check("description", is_missing_description),
    "description_quotes": Check("description", has_quotes),
    "quantity_negative": Check("quantity", is_negative),
    "unitprice_negative": Check("unitprice", is_negative),
    "unitprice_not_positive": Check("unitprice", lambda price: price <= 0),
    "invoice_invalid": Check("invoiceno", matches_none(formats.INVOICE_NUMBER_PATTERN)),
    "invoice_c_prefix": Check(
        "invoiceno", _matches_if_longer(6, formats.CANCELLATION_NUMBER_PATTERN)
    ),
    "stockcode_not_plain": Check(
        "stockcode", matches_none(formats.NUMERIC_CODE_PATTERN)
    ),
    "stockcode_no_format": Check(
        "stockcode", matches_none(*formats.RAW_CODE_FORMATS.values())
    ),
    "stockcode_two_letters": Check(
        "stockcode", _matches_if_longer(6, formats.ENDS_IN_DOUBLE_SUFFIX)
    ),
    "stockcode_lower_suffix": Check(
        "stockcode", _matches_if_longer(5, formats.ENDS_IN_LOWER_SUFFIX)
    ),
    "stockcode_invalid": Check(
        "stockcode", matches_none(formats.ENDS_IN_CATALOGUE_CODE)
    ),
}


def flag(name: str) -> Column:
    """Return the violation condition for the named check."""
    return CHECKS[name].flag()


def select_checks(names: Iterable[str]) -> dict[str, Check]:
    """Return the named checks in the given order."""
    return {name: CHECKS[name] for name in names}
