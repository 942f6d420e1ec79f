"""Row filters for data inspection. Values are returned unchanged and duplicates are preserved."""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from tillwash.functions import checks
from tillwash.functions.rows import alias_columns
from tillwash.schema import DESCRIPTION_PLACEHOLDER


def filter_null_rows(df: DataFrame, column: str) -> DataFrame:
    """Return rows where the column is null."""
    return df.filter(checks.is_null(col(column)))


def filter_negative_rows(df: DataFrame, column: str) -> DataFrame:
    """Return rows where the column is negative."""
    return df.filter(checks.is_negative(col(column)))


def filter_placeholder_rows(
    df: DataFrame, column: str, placeholder: str = DESCRIPTION_PLACEHOLDER
) -> DataFrame:
    """Return rows where the column exactly equals the placeholder."""
    return df.filter(col(column) == placeholder)


def filter_matching_rows(df: DataFrame, column: str, *patterns: str) -> DataFrame:
    """Return rows where the column matches any of the patterns."""
    return df.filter(checks.matches(*patterns)(col(column)))


def filter_mismatching_rows(df: DataFrame, column: str, *patterns: str) -> DataFrame:
    """Return rows where the column matches no pattern. Nulls neither match nor mismatch."""
    return df.filter(checks.matches_none(*patterns)(col(column)))


def flag_columns(conditions: Mapping[str, Column]) -> list[Column]:
    """Return one boolean column per condition, treating null as false."""
    return alias_columns(
        {name: coalesce(cond, lit(False)) for name, cond in conditions.items()}
    )


def filter_any_condition(df: DataFrame, conditions: Mapping[str, Column]) -> DataFrame:
    """Return each row that meets any condition once, with a flag column per condition."""
    return df.filter(reduce(or_, conditions.values())).select(
        "*", *flag_columns(conditions)
    )


def explode_by_condition(
    df: DataFrame, conditions: Mapping[str, Column], label_col: str
) -> DataFrame:
    """Emit each row once per condition it meets, in one pass. ``label_col`` names the condition."""
    labels = array(*[when(cond, name) for name, cond in conditions.items()])
    return df.select(explode(labels).alias(label_col), "*").filter(
        col(label_col).isNotNull()
    )


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on expensive derived columns, such as cleaned values, without predicate pushdown.

    The optimizer pushes a regular filter below the projection, which evaluates the cleansing rules
    twice per row. A generator that emits zero or one row is not pushed down.
    """
    return df.select("*", explode(when(condition, array(lit(0)))).alias("_kept")).drop(
        "_kept"
    )


def get_first_rows(df: DataFrame, num_rows: int) -> DataFrame:
    """Return the first ``num_rows`` rows sorted by all columns, with a 1-based ``position``.

    Nulls sort first. Unlike a plain limit, the result does not depend on the physical row order.
    """
    top_df = df.orderBy(*df.columns).limit(num_rows)
    sorted_df = top_df.agg(sort_array(collect_list(struct(*df.columns))).alias("rows"))
    indexed_df = sorted_df.select(posexplode("rows").alias("index", "row"))
    return indexed_df.select((col("index") + 1).alias("position"), "row.*")
