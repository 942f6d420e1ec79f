"""Test that row diffs scale by adding partitions while keeping partition size bounded."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tests.support import assert_rows_equal, get_physical_plan
from tillwash.operators import copies
from tillwash.operators.compare import diff_rows


@pytest.mark.parametrize("size", [1_000, 4_000])
def test_partition_size_stays_bounded_as_tables_grow(spark, monkeypatch, size):
    monkeypatch.setattr(copies, "ROWS_PER_TASK", 200)
    diff_df = diff_rows(spark.range(size + 5), spark.range(size, 2 * size))
    assert "Aggregate" not in get_physical_plan(diff_df).partition("Exchange")[2]
    partition_sizes_df = diff_df.groupBy(spark_partition_id()).count()
    assert partition_sizes_df.agg(F.max("count")).first()[0] <= 300
    removed = [(row_id, 1, 0, "removed") for row_id in range(size)]
    added = [(row_id, 0, 1, "added") for row_id in range(size + 5, 2 * size)]
    assert_rows_equal(diff_df, removed + added)
