"""Exact row occurrence counts for tables where nearly every row is distinct.

A plain ``groupBy`` holds all distinct rows in memory twice: per input split, for a partial
aggregation that saves almost nothing, and again per shuffle partition. This module pre-aggregates
only heavily duplicated rows and scales the number of tasks with the table size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod

from tillwash.functions.rows import column, row_hash
from tillwash.session import get_task_count

ROWS_PER_TASK = 250_000

COPIES = "_copies"
SHARE = "_share"

# Expected sample count for a row that occurs ROWS_PER_TASK times.
_SIGHTINGS = 100


def _find_skewed_row_hashes(rows: DataFrame) -> list[int]:
    """Return hashes of rows estimated to fill at least half a task (at most about two per task)."""
    fraction = min(1.0, _SIGHTINGS / ROWS_PER_TASK)
    counts = rows.sample(fraction, seed=0).groupBy(row_hash(rows.columns)).count()
    return [
        row[0]
        for row in counts.filter(col("count") >= fraction * ROWS_PER_TASK / 2).collect()
    ]


def count_row_occurrences(
    rows: DataFrame, partition_cols: Sequence[Column]
) -> DataFrame:
    """Return each distinct row with its count (``COPIES``) and partition ID (``SHARE``).

    Rows with equal ``partition_cols`` are co-located, and any later grouping that includes
    ``SHARE`` needs no shuffle. To balance tasks, ``rows`` is first counted and, if large, sampled,
    so call ``materialize_to_parquet`` on inputs that are expensive to recompute.
    """
    row_count = rows.count()
    columns = [column(name) for name in rows.columns]
    weighted = rows.withColumn(COPIES, lit(1).cast("long"))
    if row_count > ROWS_PER_TASK and (skewed_hashes := _find_skewed_row_hashes(rows)):
        is_skewed = row_hash(rows.columns).isin(skewed_hashes)
        pre_aggregated = (
            rows.filter(is_skewed).groupBy(*columns).agg(count("*").alias(COPIES))
        )
        weighted = weighted.filter(~is_skewed).union(pre_aggregated)
    num_partitions = get_task_count(rows.sparkSession, row_count, ROWS_PER_TASK)
    return (
        weighted.withColumn(SHARE, pmod(F.hash(*partition_cols), lit(num_partitions)))
        .repartitionById(num_partitions, col(SHARE))
        .groupBy(SHARE, *columns)
        .agg(F.sum(COPIES).alias(COPIES))
    )
