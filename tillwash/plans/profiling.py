"""Exact profiles of the current extract."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField

from tillwash.operators import outliers, profile, repair_effects
from tillwash.operators.cleanse import clean_retail
from tillwash.plans.sql_parts import (
    BOX_PLOT_AGGREGATES,
    CLEANED_LINES,
    MEASURE_BOX_PLOT_STATS,
    MEASURE_VALUES,
    is_finite,
    union_all,
)
from tillwash.schema import MEASURES, RAW_COLUMNS, RAW_NUMBERS, RAW_SCHEMA
from tillwash.sources.tables import retail_lines


def _statistics_sql(field: StructField) -> str:
    text_expr = field.name
    numeric_expr = "NULL::DOUBLE"
    if field.dataType != StringType():
        text_expr = "NULL::VARCHAR"
        numeric_expr = f"if({is_finite(field.name)}, {field.name}::DOUBLE, NULL)"
    return f"""min({text_expr}) AS min_text, max({text_expr}) AS max_text, min({numeric_expr}) AS min_number,
        max({numeric_expr}) AS max_number, avg({numeric_expr}) AS mean, stddev_samp({numeric_expr}) AS stddev"""


def describe_sql(table: str) -> str:
    """Build the DuckDB equivalent of ``operators.profile.describe`` for a table's raw columns."""
    return union_all(
        f"""SELECT '{field.name}' AS column_name, count({field.name}) AS non_null_count,
            count(*) - count({field.name}) AS null_count, {_statistics_sql(field)} FROM {table}"""
        for field in RAW_SCHEMA
    )


def _summary_sql(table: str, columns: tuple[str, ...]) -> str:
    return union_all(
        f"""SELECT '{name}' AS column_name, count(x) AS value_count, avg(x) AS mean,
            stddev_samp(x) AS stddev, min(x) AS min_value, quantile_disc(x, 0.25) AS p25,
            quantile_disc(x, 0.5) AS p50, quantile_disc(x, 0.75) AS p75, max(x) AS max_value
        FROM (SELECT {name}::DOUBLE AS x FROM {table} WHERE {is_finite(name)})"""
        for name in columns
    )


def profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema, shape, completeness, cardinality and basic statistics for each raw column."""
    return profile.profile_table(retail_lines(spark, data_dir))


PROFILE_REPORT_SQL = union_all(
    f"""SELECT '{field.name}' AS column_name, {position} AS position,
        '{field.dataType.simpleString()}' AS data_type, count(*) AS row_count, 8 AS column_count,
        count({field.name}) AS non_null_count, count(DISTINCT [{field.name}]) AS distinct_count,
        {_statistics_sql(field)} FROM retail_lines"""
    for position, field in enumerate(RAW_SCHEMA, start=1)
)


def profile_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts."""
    return profile.table_shape(retail_lines(spark, data_dir))


PROFILE_SHAPE_SQL = "SELECT count(*) AS row_count, 8 AS column_count FROM retail_lines"


def profile_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute basic statistics for each raw column, skipping expensive distinct counts."""
    return profile.describe(retail_lines(spark, data_dir))


PROFILE_DESCRIBE_SQL = describe_sql("retail_lines")


def profile_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the non-null and null values in each raw column."""
    return profile.compute_completeness(retail_lines(spark, data_dir))


PROFILE_COMPLETENESS_SQL = f"""
    SELECT column_name, non_null_count, null_count FROM ({PROFILE_DESCRIBE_SQL})
"""


def profile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute statistics and exact quartiles for the raw numeric columns."""
    return profile.summarize(retail_lines(spark, data_dir), RAW_NUMBERS)


PROFILE_SUMMARY_SQL = _summary_sql("retail_lines", RAW_NUMBERS)


def summary_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute statistics and exact quartiles for numeric columns before and after cleansing."""
    return repair_effects.summarize_before_and_after(retail_lines(spark, data_dir))


SUMMARY_BEFORE_AFTER_SQL = f"""
    SELECT 'raw' AS stage, * FROM ({PROFILE_SUMMARY_SQL})
    UNION ALL SELECT 'cleaned', * FROM ({_summary_sql(CLEANED_LINES, MEASURES)})
"""


def distinct_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact distinct counts of countries and descriptions, counting null as a value."""
    return profile.distinct_counts(
        retail_lines(spark, data_dir).select("country", "description")
    )


DISTINCT_COUNT_SQL = union_all(
    f"""SELECT '{name}' AS column_name, count(*) AS distinct_count
    FROM (SELECT DISTINCT {name} FROM retail_lines)"""
    for name in ("country", "description")
)


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct raw invoice dates."""
    return profile.distinct_values(retail_lines(spark, data_dir), "invoicedate")


DISTINCT_VALUES_SQL = "SELECT DISTINCT invoicedate FROM retail_lines"


def first_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 38 distinct countries in ascending order."""
    return profile.first_distinct_values(retail_lines(spark, data_dir), "country", 38)


FIRST_COUNTRIES_SQL = """
    SELECT (row_number() OVER (ORDER BY country NULLS FIRST))::INTEGER AS position, country
    FROM (SELECT DISTINCT country FROM retail_lines) QUALIFY position <= 38
"""


def description_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows per description."""
    return profile.value_counts(retail_lines(spark, data_dir), "description")


DESCRIPTION_COUNTS_SQL = (
    "SELECT description, count(*) AS row_count FROM retail_lines GROUP BY ALL"
)


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows per country."""
    return profile.value_counts(retail_lines(spark, data_dir), "country")


VALUE_COUNTS_SQL = (
    "SELECT country, count(*) AS row_count FROM retail_lines GROUP BY ALL"
)


def numeric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build histograms of raw quantity and price, bucketed by sign and order of magnitude."""
    return profile.magnitude_histogram(retail_lines(spark, data_dir), MEASURES)


NUMERIC_HISTOGRAMS_SQL = f"""
    SELECT column_name, sign(value)::INTEGER AS sign,
        [m FOR m IN ['0', '0.01', '0.1', '1', '10', '100', '1000', '10000']
           IF m::DOUBLE <= abs(value)][-1] AS magnitude_from,
        count(*) AS row_count, min(value) AS min_value, max(value) AS max_value
    FROM {MEASURE_VALUES} GROUP BY ALL
"""


def value_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the format patterns of raw invoice numbers, stock codes and dates."""
    columns = ["invoiceno", "stockcode", "invoicedate"]
    return profile.value_shapes(retail_lines(spark, data_dir), columns)


VALUE_SHAPES_SQL = """
    SELECT column_name,
        value.regexp_replace('[0-9]', '9', 'g').regexp_replace('[A-Z]', 'A', 'g')
            .regexp_replace('[a-z]', 'a', 'g') AS shape,
        count(*) AS row_count, count(DISTINCT value) AS distinct_values, min(value) AS example
    FROM retail_lines UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (invoiceno, stockcode, invoicedate))
    GROUP BY ALL
"""


def boxplot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quartiles, fences, whiskers and outlier counts for raw quantity and price."""
    return outliers.compute_box_plots(retail_lines(spark, data_dir), MEASURES)


BOXPLOT_STATS_SQL = f"""
    SELECT column_name, count(value) AS value_count, q1, median, q3, lower_fence, upper_fence,
        min(value) FILTER (value BETWEEN lower_fence AND upper_fence) AS lower_whisker,
        max(value) FILTER (value BETWEEN lower_fence AND upper_fence) AS upper_whisker,
        count(*) FILTER (value < lower_fence) AS low_outliers,
        count(*) FILTER (value > upper_fence) AS high_outliers
    FROM (VALUES ('quantity'), ('unitprice')) measures(column_name)
    LEFT JOIN {MEASURE_BOX_PLOT_STATS} USING (column_name) LEFT JOIN {MEASURE_VALUES} USING (column_name)
    GROUP BY ALL
"""


def boxplot_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw row once per quantity or price outside the box plot fences."""
    raw_df = retail_lines(spark, data_dir)
    return outliers.find_outlier_rows(
        raw_df, outliers.learn_fences(raw_df, MEASURES)
    ).drop("raw_value")


BOXPLOT_OUTLIERS_SQL = f"""
    SELECT column_name, if(value < lower_fence, 'low', 'high') AS side, {", ".join(RAW_COLUMNS)}
    FROM {MEASURE_VALUES} JOIN {MEASURE_BOX_PLOT_STATS} USING (column_name)
    WHERE value NOT BETWEEN lower_fence AND upper_fence
"""


def price_outliers_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned prices outside their product's box plot fences."""
    return outliers.find_product_price_outliers(
        clean_retail(retail_lines(spark, data_dir))
    )


PRICE_OUTLIERS_BY_PRODUCT_SQL = f"""
    WITH prices AS (
        SELECT stockcode, unitprice AS value FROM {CLEANED_LINES}
        WHERE stockcode <> '00000' AND unitprice > 0 AND isfinite(unitprice)
    )
    SELECT stockcode, value AS unitprice, count(*) AS row_count, median AS median_price,
        lower_fence, upper_fence
    FROM prices JOIN (SELECT stockcode, {BOX_PLOT_AGGREGATES} FROM prices GROUP BY stockcode) USING (stockcode)
    WHERE value NOT BETWEEN lower_fence AND upper_fence GROUP BY ALL
"""


def iterative_outlier_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim cleaned quantity and price outliers until none remain, returning each round's fences."""
    return outliers.trim_until_stable(
        clean_retail(retail_lines(spark, data_dir)), MEASURES
    )


ITERATIVE_OUTLIER_TRIM_SQL = f"""
    WITH RECURSIVE remaining AS (
        SELECT column_name, 1 AS round_no, abs(value) AS value FROM {MEASURE_VALUES}
        UNION ALL
        SELECT column_name, round_no + 1, value
        FROM remaining JOIN (SELECT column_name, {BOX_PLOT_AGGREGATES} FROM remaining GROUP BY column_name)
            USING (column_name)
        QUALIFY value BETWEEN lower_fence AND upper_fence AND bool_or(
            value NOT BETWEEN lower_fence AND upper_fence) OVER (PARTITION BY column_name)
    )
    SELECT column_name, round_no, value_count, lower_fence, upper_fence,
        count(*) FILTER (value NOT BETWEEN lower_fence AND upper_fence) AS removed_count
    FROM remaining
    JOIN (SELECT column_name, round_no, {BOX_PLOT_AGGREGATES} FROM remaining GROUP BY column_name, round_no)
        USING (column_name, round_no)
    GROUP BY ALL
"""
