"""Profile any flat table: dimensions, completeness, statistics, cardinality and value patterns.

Each profile processes all of its columns in a single pass instead of running one job per column.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    element_at,
    inline_outer,
    isnotnull,
    lit,
    signum,
    stddev_samp,
    struct,
    when,
)
from pyspark.sql.types import (
    DecimalType,
    LongType,
    NumericType,
    StringType,
    StructField,
)

from tillwash.functions.numbers import finite_or_null
from tillwash.functions.rows import column, explode_rows, alias_columns
from tillwash.functions.text import shape
from tillwash.operators.filters import get_first_rows
from tillwash.operators.frames import create_literal_df, fill_missing_keys
from tillwash.operators.quantiles import (
    count_values,
    discrete_quantile,
    unpivot_finite_values,
    rank_values,
)

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

# Lower bounds of the absolute-value histogram bins. The strings also serve as output labels.
MAGNITUDES = ("0", "0.01", "0.1", "1", "10", "100", "1000", "10000")

_TEXT_AGGREGATES = {"min_text": F.min, "max_text": F.max}
_NUMERIC_AGGREGATES = {
    "min_number": F.min,
    "max_number": F.max,
    "mean": avg,
    "stddev": stddev_samp,
}


def _schema_rows(df: DataFrame) -> list[dict]:
    return [
        {"column_name": name, "position": position, "data_type": data_type}
        for position, (name, data_type) in enumerate(df.dtypes, start=1)
    ]


def column_types(df: DataFrame) -> DataFrame:
    """Return the name, position and data type of each column."""
    return create_literal_df(df.sparkSession, _schema_rows(df))


def table_shape(df: DataFrame) -> DataFrame:
    """Return a single row with the row count and column count."""
    return df.agg(
        count("*").alias("row_count"), lit(len(df.columns)).alias("column_count")
    )


def aggregate_rows(
    df: DataFrame, row_specs: Sequence[Mapping[str, object]]
) -> DataFrame:
    """Aggregate ``df`` in a single pass, returning one row per mapping of aggregates and labels."""
    aggregated_df = df.agg(
        array(*[struct(*alias_columns(spec)) for spec in row_specs]).alias("figures")
    )
    return aggregated_df.select(inline_outer("figures"))


def _completeness_aggregates(name: str) -> dict[str, object]:
    non_null_count = count(column(name))
    return {
        "column_name": name,
        "non_null_count": non_null_count,
        "null_count": count("*") - non_null_count,
    }


def compute_completeness(df: DataFrame) -> DataFrame:
    """Count the null and non-null values in each column."""
    return aggregate_rows(df, [_completeness_aggregates(name) for name in df.columns])


def _text_statistics(field: StructField) -> dict[str, Column]:
    if not isinstance(field.dataType, StringType):
        return dict.fromkeys(_TEXT_AGGREGATES, lit(None).cast("string"))
    return {
        name: agg_func(column(field.name))
        for name, agg_func in _TEXT_AGGREGATES.items()
    }


def _numeric_statistics(field: StructField) -> dict[str, Column]:
    if not isinstance(field.dataType, NumericType):
        return dict.fromkeys(_NUMERIC_AGGREGATES, lit(None).cast("double"))
    return {
        name: agg_func(finite_or_null(column(field.name)))
        for name, agg_func in _NUMERIC_AGGREGATES.items()
    }


def describe(df: DataFrame) -> DataFrame:
    """Compute completeness and basic statistics per column of a batch or streaming DataFrame.

    String columns report their min and max. Numeric columns report the min, max, mean and sample
    standard deviation of their finite values.
    """
    row_specs = [
        _completeness_aggregates(field.name)
        | _text_statistics(field)
        | _numeric_statistics(field)
        for field in df.schema
    ]
    return aggregate_rows(df, row_specs)


def typed_value_columns(field: StructField, prefix: str = "") -> dict[str, Column]:
    """Cast a field losslessly to ``text`` or ``number`` so mixed-type columns can be unpivoted."""
    fits_double = isinstance(field.dataType, NumericType) and not isinstance(
        field.dataType, (LongType, DecimalType)
    )
    value = column(field.name)
    null_value = lit(None)
    return {
        f"{prefix}text": (null_value if fits_double else value).cast("string"),
        f"{prefix}number": (value if fits_double else null_value).cast("double"),
    }


def unpivot_cells(df: DataFrame) -> DataFrame:
    """Unpivot to one row per cell, with its column ``position`` and its ``text`` or ``number``."""
    fields = enumerate(df.schema, start=1)
    return df.select(
        explode_rows(
            {"position": position, **typed_value_columns(field)}
            for position, field in fields
        )
    )


def with_column_names(
    stats_df: DataFrame, source_df: DataFrame, zeros: Sequence[str]
) -> DataFrame:
    """Replace ``position`` with ``column_name``, adding a row for each missing source column."""
    positions = [
        {"position": position} for position in range(1, len(source_df.columns) + 1)
    ]
    column_name = element_at(lit(source_df.columns), col("position")).alias(
        "column_name"
    )
    return (
        fill_missing_keys(stats_df, positions, zeros)
        .select(column_name, "*")
        .drop("position")
    )


def distinct_counts(df: DataFrame) -> DataFrame:
    """Return the exact distinct count of each column. Null counts as a distinct value."""
    counts_df = (
        unpivot_cells(df)
        .distinct()
        .groupBy("position")
        .agg(count("*").alias("distinct_count"))
    )
    return with_column_names(counts_df, df, zeros=["distinct_count"])


def profile_table(df: DataFrame) -> DataFrame:
    """Return one row per column: schema, dimensions, completeness, cardinality and statistics."""
    # Counts and string min/max are cheap to derive once the distinct values have been counted.
    is_non_null = isnotnull("text") | isnotnull("number")
    count_aggregates = {
        "row_count": F.sum("row_count"),
        "non_null_count": F.sum(when(is_non_null, col("row_count"))),
        "distinct_count": count("*"),
    }
    text_aggregates = {
        name: agg_func("text") for name, agg_func in _TEXT_AGGREGATES.items()
    }
    value_stats_df = (
        value_counts(unpivot_cells(df), "position", "text", "number")
        .groupBy("position")
        .agg(*alias_columns(count_aggregates | text_aggregates))
    )
    numeric_stats_df = aggregate_rows(
        df,
        [
            {"column_name": field.name, **_numeric_statistics(field)}
            for field in df.schema
        ],
    )
    is_text = col("data_type").startswith("string")
    return (
        column_types(df)
        .join(
            with_column_names(value_stats_df, df, zeros=list(count_aggregates)),
            "column_name",
        )
        .join(numeric_stats_df, "column_name")
        .select(
            *["column_name", "position", "data_type", "row_count"],
            lit(len(df.columns)).alias("column_count"),
            *["non_null_count", "distinct_count"],
            *[when(is_text, col(name)).alias(name) for name in text_aggregates],
            *_NUMERIC_AGGREGATES,
        )
    )


def build_summary_from_quartiles(
    quartiles_df: DataFrame, source_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Join each column's precomputed ``QUARTILES`` with its count, mean, stddev, min and max."""
    aggregates = {
        "value_count": count,
        "mean": avg,
        "stddev": stddev_samp,
        "min_value": F.min,
        "max_value": F.max,
    }
    row_specs = [
        {
            "column_name": name,
            **{
                key: agg_func(finite_or_null(column(name)))
                for key, agg_func in aggregates.items()
            },
        }
        for name in columns
    ]
    summary_df = aggregate_rows(source_df, row_specs).join(
        broadcast(quartiles_df), "column_name", "left"
    )
    return summary_df.select(
        "column_name",
        "value_count",
        "mean",
        "stddev",
        "min_value",
        *QUARTILES,
        "max_value",
    )


def summarize(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact quartiles of each column's finite values.

    The quartiles are discrete: they are actual column values and are never interpolated.
    """
    keys = ["column_name"]
    ranked_df = rank_values(
        count_values(unpivot_finite_values(df, columns), keys), keys
    )
    quartiles = [
        discrete_quantile(probability).alias(name)
        for name, probability in QUARTILES.items()
    ]
    return build_summary_from_quartiles(
        ranked_df.groupBy(*keys).agg(*quartiles), df, columns
    )


def value_counts(df: DataFrame, *columns: str) -> DataFrame:
    """Return the ``row_count`` of each distinct combination of ``columns``, including nulls."""
    return df.groupBy(*columns).agg(count("*").alias("row_count"))


def distinct_values(df: DataFrame, column_name: str) -> DataFrame:
    """Return the distinct values of a column, including null."""
    return df.select(column(column_name)).distinct()


def first_distinct_values(df: DataFrame, column_name: str, limit: int) -> DataFrame:
    """Return the ``limit`` smallest distinct values, nulls first, with their ``position``."""
    return get_first_rows(distinct_values(df, column_name), limit)


def magnitude_histogram(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count each column's finite values by sign and order of magnitude."""
    value = col("value")
    magnitude = coalesce(
        *[when(F.abs(value) >= float(bound), bound) for bound in reversed(MAGNITUDES)]
    )
    return (
        unpivot_finite_values(df, columns)
        .groupBy(
            "column_name",
            signum(value).cast("int").alias("sign"),
            magnitude.alias("magnitude_from"),
        )
        .agg(
            count("*").alias("row_count"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )
    )


def text_value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ``row_count`` and ``shape`` of each distinct ``value`` per ``column_name``."""
    values_df = df.select(*columns).unpivot([], list(columns), "column_name", "value")
    return value_counts(values_df, "column_name", "value").withColumn(
        "shape", shape(col("value"))
    )


def value_shapes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the format patterns found in string columns, each with counts and an example value."""
    return (
        text_value_counts(df, columns)
        .groupBy("column_name", "shape")
        .agg(
            F.sum("row_count").alias("row_count"),
            count("value").alias("distinct_values"),
            F.min("value").alias("example"),
        )
    )
