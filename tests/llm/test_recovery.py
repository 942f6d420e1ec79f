"""Tests that queries with a shuffle return the same rows after executor loss."""

import pytest

from tests.support import collect_sorted_rows
from tillwash.llm import queries

QUERIES = [
    queries.packed_sequences,
    queries.nearest_vectors,
    queries.document_shards,
    queries.url_verdicts,
    queries.simhash_groups,
    queries.benchmark_leaks,
    queries.archived_pages,
]


def simulate_executor_loss(spark) -> None:
    """Unregister all shuffle outputs and drop cached blocks, as Spark does when an executor is lost."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_lost_shuffle_outputs_are_recomputed_with_same_result(
    spark, unfriendly, small_dir, query
):
    result = query(spark, small_dir)
    rows_before_loss = collect_sorted_rows(result)
    simulate_executor_loss(spark)
    assert rows_before_loss and collect_sorted_rows(result) == rows_before_loss
