"""Estimate a product's price from its name, for products that have no price history.

Material, product type and size affect price multiplicatively, so the model is a ridge regression
of log price on the words in the description.
"""

import logging
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_distinct,
    col,
    count,
    exp,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    split,
    trim,
    upper,
)

from tillwash.functions import formats
from tillwash.functions.numbers import is_positive
from tillwash.functions.rows import most_frequent
from tillwash.operators.filters import filter_without_pushdown
from tillwash.operators.frames import create_literal_df
from tillwash.operators.profile import value_counts
from tillwash.operators.quantiles import discrete_quantile, rank_values
from tillwash.session import checkpoint, checkpoint_with_metrics

log = logging.getLogger(__name__)

# Hash buckets per vocabulary word. At this ratio, about one word in thirty has a hash collision.
_COEFFICIENTS_PER_WORD = 32
_MAX_COEFFICIENTS = 2**24
_MAX_ITERATIONS = 200


def compute_median_prices(raw_df: DataFrame) -> DataFrame:
    """Return the most frequent ``description`` and median ``usual_price`` per valid raw stock code."""
    priced_df = raw_df.filter(isnotnull("description") & is_positive(col("unitprice")))
    counts_df = value_counts(priced_df, "stockcode", "description", "unitprice")
    valid_counts_df = checkpoint(
        filter_without_pushdown(
            counts_df, col("stockcode").rlike(formats.CATALOGUE_CODE_PATTERN)
        )
    )
    row_count = F.sum("row_count").alias("row_count")
    descriptions_df = (
        valid_counts_df.groupBy("stockcode", "description")
        .agg(row_count)
        .groupBy("stockcode")
        .agg(most_frequent("description", "row_count").alias("description"))
    )
    prices_df = valid_counts_df.groupBy(
        "stockcode", col("unitprice").alias("value")
    ).agg(row_count)
    medians_df = (
        rank_values(prices_df, ["stockcode"])
        .groupBy("stockcode")
        .agg(discrete_quantile(0.5).alias("usual_price"))
    )
    return checkpoint(descriptions_df.join(medians_df, "stockcode"))


def _extract_words(description: Column) -> Column:
    """Tokenize into distinct words. Text with no words yields a single empty token."""
    return array_distinct(split(upper(trim(description)), r"[^\p{L}\p{N}]+"))


@dataclass(frozen=True)
class PriceModel:
    """A fitted regression and the training log-price range that its predictions are clipped to."""

    regression: PipelineModel
    lowest: float
    highest: float

    @classmethod
    def fit(cls, products_df: DataFrame, penalty: float = 0.3) -> "PriceModel":
        """Fit on ``description`` and ``usual_price``. With empty input, every estimate is 1.

        Rare words are not filtered out. ``penalty`` is the L2 regularization strength: the weight,
        as a number of products, of the prior that a word does not affect the price.
        """
        training_df, metrics = checkpoint_with_metrics(
            products_df.select(
                _extract_words(col("description")).alias("words"),
                F.log("usual_price").alias("label"),
            ),
            count=count("*"),
            lowest=F.min("label"),
            highest=F.max("label"),
        )
        if not metrics["count"]:
            placeholder_row = {"description": "", "usual_price": 1}
            return cls.fit(
                create_literal_df(products_df.sparkSession, [placeholder_row])
            )
        words_df = training_df.select(explode("words").alias("word"))
        (vocab_size,) = words_df.agg(approx_count_distinct("word")).first()
        num_features = min(
            2 ** (_COEFFICIENTS_PER_WORD * vocab_size).bit_length(), _MAX_COEFFICIENTS
        )
        stages = [
            HashingTF(
                inputCol="words",
                outputCol="features",
                numFeatures=num_features,
                binary=True,
            ),
            LinearRegression(
                solver="l-bfgs",
                regParam=penalty / metrics["count"],
                standardization=False,
                maxIter=_MAX_ITERATIONS,
                tol=1e-4,
            ),
        ]
        model = Pipeline(stages=stages).fit(training_df)
        if model.stages[-1].summary.totalIterations >= _MAX_ITERATIONS:
            log.warning(
                "the price model has not converged in %d iterations", _MAX_ITERATIONS
            )
        return cls(model, metrics["lowest"], metrics["highest"])

    def estimate(self, df: DataFrame) -> DataFrame:
        """Add ``estimated_price`` to rows with a non-null ``description``."""
        tokenized_df = df.withColumn("words", _extract_words(col("description")))
        predictions_df = self.regression.transform(tokenized_df)
        clipped_log_price = least(
            greatest("prediction", lit(self.lowest)), lit(self.highest)
        )
        return predictions_df.select(
            *df.columns, exp(clipped_log_price).alias("estimated_price")
        )
