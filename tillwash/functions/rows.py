"""Expressions over multiple columns or rows."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, xxhash64


def column(name: str) -> Column:
    """Reference a column by its backtick-quoted name, since CSV headers may contain dots."""
    return col("`" + name.replace("`", "``") + "`")


def unique_column_name(name: str, columns: Iterable[str]) -> str:
    """Append underscores to ``name`` until it is unique among ``columns``, ignoring case."""
    existing_names = {column_name.lower() for column_name in columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def alias_columns(values: Mapping[str, object]) -> list[Column]:
    """Alias each column or literal with its key."""
    return [lit(value).alias(name) for name, value in values.items()]


def explode_rows(rows: Iterable[Mapping[str, object]]) -> Column:
    """Generate one output row per mapping. All mappings must have the same keys in the same order."""
    return inline(array(*[struct(*alias_columns(row)) for row in rows]))


def row_hash(columns: Iterable[str], seed: int = 0) -> Column:
    """Compute a 64-bit row hash, including null indicators because Spark's hash skips nulls."""
    values = [column(name) for name in columns]
    return xxhash64(lit(seed), *values, *[value.isNull() for value in values])


def most_frequent(value_column: str, count_column: str) -> Column:
    """Return the mode from precomputed counts, breaking ties by the smallest value."""
    return F.min(
        struct((-col(count_column)).alias("rarity"), col(value_column).alias("value"))
    )["value"]
