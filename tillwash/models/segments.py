"""Customer segmentation by recency, frequency and monetary value (RFM)."""

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    lit,
    log1p,
    stddev_pop,
)

from tillwash.functions.numbers import is_positive, line_amount, total
from tillwash.functions.times import utc_day
from tillwash.operators.sales import filter_dated_customer_lines, with_recency

log = logging.getLogger(__name__)

RFM_FEATURES = ("recency_days", "active_days", "revenue")


def compute_customer_features(lines: DataFrame) -> DataFrame:
    """Compute RFM features per known customer from dated lines with positive quantity and price."""
    sales = lines.filter((col("quantity") > 0) & is_positive(col("unitprice")))
    customers = (
        filter_dated_customer_lines(sales)
        .groupBy("customerid", utc_day(col("timestamp")).alias("day"))
        .agg(F.sum(line_amount()).alias("amount"))
        .groupBy("customerid")
        .agg(
            F.max("day").alias("last_day"),
            F.count("*").alias("active_days"),
            total(col("amount")).alias("revenue"),
        )
    )
    return with_recency(customers, col("last_day")).select("customerid", *RFM_FEATURES)


def segment_customers(
    customers: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Add a k-means ``segment`` column to the output of ``compute_customer_features``.

    Segments are numbered by ascending revenue. All features are long-tailed, so they are
    log-transformed and standardized before clustering.
    """
    log_features = [log1p(name) for name in RFM_FEATURES]
    count, means, stddevs = customers.agg(
        F.count("*"),
        array(*map(avg, log_features)),
        array(*map(stddev_pop, log_features)),
    ).first()
    if not count:
        return customers.withColumn("segment", lit(0))
    scaled = [
        (value - mean) / stddev if stddev else lit(0.0)
        for value, mean, stddev in zip(log_features, means, stddevs)
    ]
    features = customers.withColumn("features", array_to_vector(array(*scaled)))
    # If most customers are similar, each initialization step may find only one new centroid.
    model = KMeans(
        k=num_segments, initSteps=num_segments, seed=seed, maxIter=50, tol=0.01
    ).fit(features)
    if model.summary.numIter >= model.getMaxIter():
        log.warning(
            "the segments have not converged in %d iterations", model.getMaxIter()
        )

    revenues = [
        centroid[RFM_FEATURES.index("revenue")] for centroid in model.clusterCenters()
    ]
    clusters_by_revenue = sorted(range(len(revenues)), key=revenues.__getitem__)
    segment = array_position(lit(clusters_by_revenue), col("prediction")) - 1
    return model.transform(features).select(
        *customers.columns, segment.cast("int").alias("segment")
    )
