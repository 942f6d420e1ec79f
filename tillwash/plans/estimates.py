"""Approximate profiles of the current extract, cheap enough to compute on every run."""

from pyspark.sql import DataFrame, SparkSession

from tillwash.operators import sketches
from tillwash.operators.cleanse import clean_retail
from tillwash.operators.merging import estimate_frequent_values
from tillwash.schema import MEASURES, RAW_NUMBERS
from tillwash.sources.tables import retail_lines


def approx_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the raw numeric columns, with at most 0.1% quartile rank error."""
    return sketches.approximate_summary(retail_lines(spark, data_dir), RAW_NUMBERS)


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's distinct count before and after cleansing."""
    return sketches.cardinality_before_and_after(retail_lines(spark, data_dir))


def approx_frequent_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw descriptions that occur in at least 0.2% of rows, with estimated counts."""
    return estimate_frequent_values(retail_lines(spark, data_dir), "description").drop(
        "estimated_share"
    )


def approx_rolling_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customer and product counts over a trailing 30-day window."""
    return sketches.rolling_cardinality(clean_retail(retail_lines(spark, data_dir)))


def approx_boxplot_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute raw quantity and price box plots per country, with at most 1% quartile rank error."""
    return sketches.approximate_box_plots(
        retail_lines(spark, data_dir), MEASURES, by="country"
    )
