"""Classify descriptions as junk (staff notes, placeholders) or product names from text alone.

The model is a logistic regression over hashed words, character trigrams and letter case. Trigrams
help it generalize to typos and unseen notes; regularization limits overfitting to noisy labels.
"""

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count_if,
    lit,
    lower,
    regexp_extract_all,
    trim,
    upper,
    when,
)

from tillwash.operators.frames import create_literal_df
from tillwash.session import checkpoint_with_metrics, work_folder

log = logging.getLogger(__name__)

JUNK_THRESHOLD = 0.5


def _extract_terms(description: Column) -> Column:
    text = lower(trim(description))
    words = regexp_extract_all(text, lit(r"(\p{L}+|[^\p{L}\s\d])"))
    padded = concat(lit(" "), text, lit(" "))
    trigrams = regexp_extract_all(padded, lit("(?s)(?=(...))"))
    case_token = (
        when(~description.rlike(r"\p{L}"), "<no letters>")
        .when(description == upper(description), "<upper case>")
        .when(description == lower(description), "<lower case>")
        .otherwise("<mixed case>")
    )
    return coalesce(concat(words, trigrams, array(case_token)), array())


def fit_junk_model(labels_df: DataFrame, reg_param: float = 0.001) -> PipelineModel:
    """Fit the classifier on ``description`` and ``is_junk`` with balanced class weights."""
    # Add one featureless example per class so the fit is defined even if a class has no labels.
    placeholder_df = create_literal_df(
        labels_df.sparkSession, [{"is_junk": True}, {"is_junk": False}]
    )
    valid_labels_df = labels_df.select("description", "is_junk").dropna()
    examples_df, class_counts = checkpoint_with_metrics(
        valid_labels_df.unionByName(placeholder_df, allowMissingColumns=True).select(
            _extract_terms(col("description")).alias("terms"), "is_junk"
        ),
        junk=count_if("is_junk"),
        other=count_if(~col("is_junk")),
    )
    weight = when(
        col("is_junk"), class_counts["other"] / class_counts["junk"]
    ).otherwise(1.0)
    stages = [
        HashingTF(inputCol="terms", outputCol="hashed", numFeatures=2**15, binary=True),
        Normalizer(inputCol="hashed", outputCol="features"),
        LogisticRegression(
            weightCol="weight",
            regParam=reg_param,
            standardization=False,
            maxIter=100,
            tol=0.01,
        ),
    ]
    training_df = examples_df.withColumns(
        {"label": col("is_junk").cast("double"), "weight": weight}
    )
    *featurizers, classifier = Pipeline(stages=stages).fit(training_df).stages
    if classifier.summary.totalIterations >= classifier.getMaxIter():
        log.warning(
            "the junk model has not converged in %d iterations", classifier.getMaxIter()
        )
    # A newly fitted model references its training summary and session, which Spark 4.1 cannot
    # always serialize to executors. Saving and reloading it keeps only the coefficients.
    path = work_folder(labels_df.sparkSession, "junk_model")
    classifier.save(path)
    return PipelineModel([*featurizers, LogisticRegressionModel.load(path)])


def score_junk(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``junk_score``, from 0 to 1, and ``predicted_junk`` to rows with a ``description``."""
    scored_df = model.transform(
        df.withColumn("terms", _extract_terms(col("description")))
    )
    return scored_df.select(
        *df.columns, vector_to_array(col("probability"))[1].alias("junk_score")
    ).withColumn("predicted_junk", col("junk_score") >= JUNK_THRESHOLD)


def count_descriptions(raw_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Return each distinct description in either input with its ``row_count`` in ``raw_df``."""
    descriptions_df = raw_df.select("description", lit(1).alias("lines")).unionByName(
        labels_df.select("description", lit(0).alias("lines"))
    )
    return (
        descriptions_df.dropna()
        .groupBy("description")
        .agg(F.sum("lines").alias("row_count"))
    )
