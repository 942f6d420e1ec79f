"""Model training and scoring on the current extract."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring

from tillwash.models import (
    format_rules,
    junk,
    prices,
    recommendations,
    segments,
    stock_codes,
)
from tillwash.models.anomalies import AnomalyModel
from tillwash.plans.cleansing import clean_retail
from tillwash.sources.tables import description_labels, retail_lines

PURCHASES_HELD_OUT_FROM = datetime(2024, 12, 1, tzinfo=UTC)


def junk_description_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each description by its likelihood of being a staff note or a placeholder.

    Labels whose ID is divisible by five are held out for evaluation.
    """
    labels_df = description_labels(spark, data_dir)
    model = junk.fit_junk_model(labels_df.filter(col("label_id") % 5 != 0))
    return junk.score_junk(
        model, junk.count_descriptions(retail_lines(spark, data_dir), labels_df)
    )


def stock_code_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a stock code for each description in rows whose code is missing or defaulted."""
    return stock_codes.suggest_stock_codes(retail_lines(spark, data_dir))


def price_estimate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's median price and the price predicted from its description alone.

    Products whose stock code has 0 or 5 as its fifth digit are marked ``held_out`` for evaluation.
    """
    is_held_out = substring("stockcode", 5, 1).isin("0", "5")
    products_df = prices.compute_median_prices(
        retail_lines(spark, data_dir)
    ).withColumn("held_out", is_held_out)
    return prices.PriceModel.fit(products_df.filter(~col("held_out"))).estimate(
        products_df
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign known customers to five segments by recency, frequency and monetary value (RFM)."""
    return segments.segment_customers(
        segments.compute_customer_features(clean_retail(spark, data_dir))
    )


def line_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each raw row by how likely its quantity or price is to be a data entry error."""
    raw_df = retail_lines(spark, data_dir)
    return AnomalyModel.fit(raw_df).score(raw_df)


def format_rule_learning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn invoice number and stock code formats, and repair rules for nonconforming patterns."""
    code_columns = ["invoiceno", "stockcode"]
    return format_rules.learn_format_rules(retail_lines(spark, data_dir), code_columns)


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend to each known customer ten products they have not yet purchased.

    Purchases first made in December 2024 or later are held out for evaluation.
    """
    purchases_df = recommendations.get_first_purchases(retail_lines(spark, data_dir))
    return recommendations.recommend(
        purchases_df.filter(col("timestamp") < PURCHASES_HELD_OUT_FROM)
    )
