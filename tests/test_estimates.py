"""Test that approximate profiles stay within their documented error bounds."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tests.support import (
    assert_matches_sql,
    connect_duckdb,
    make_df,
    normalize_and_sort_rows,
    make_raw_line,
    collect_sorted_rows,
)
from tillwash.functions.checks import select_checks
from tillwash.operators.audit import SAMPLED_CHECKS, sample_violations
from tillwash.operators.merging import estimate_frequent_values
from tillwash.operators.sketches import approximate_quartiles
from tillwash.plans import estimates
from tillwash.plans.auditing import violation_sample
from tillwash.plans.profiling import PROFILE_SUMMARY_SQL
from tillwash.plans.sql_parts import CONDITIONS, CLEANED_LINES, MEASURE_VALUES
from tillwash.sources.tables import retail_lines

QUARTILE_PROBABILITIES = (0.25, 0.5, 0.75)


@pytest.fixture(params=["medium_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def exact(folder):
    with connect_duckdb(folder) as connection:
        yield lambda statement: connection.sql(statement).fetchall()


def assert_approx_quantiles(quartiles, values, error):
    sorted_values = np.sort(values)
    rank_tolerance = error * len(values) + 1
    assert list(quartiles) == sorted(quartiles)
    for quartile, probability in zip(quartiles, QUARTILE_PROBABILITIES, strict=True):
        left, right = (
            np.searchsorted(sorted_values, quartile, side) for side in ("left", "right")
        )
        assert left < right
        assert (
            left + 1 - rank_tolerance
            <= probability * len(values)
            <= right + rank_tolerance
        )


def assert_approx_count(estimate, exact_count):
    assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_approx_summary(spark, folder, exact):
    summary_df = estimates.approx_summary(spark, folder)
    exact_stats_sql = f"SELECT * EXCLUDE (p25, p50, p75) FROM ({PROFILE_SUMMARY_SQL})"
    assert_matches_sql(summary_df.drop("p25", "p50", "p75"), exact_stats_sql, folder)
    for row in summary_df.collect():
        non_null = exact(
            f"SELECT {row.column_name} AS x FROM retail_lines WHERE x IS NOT NULL"
        )
        values = [value for (value,) in non_null if math.isfinite(value)]
        assert_approx_quantiles((row.p25, row.p50, row.p75), values, error=0.001)


def test_approx_quartiles_of_distinct_values_across_partitions(spark):
    df = spark.range(400_000, numPartitions=40).selectExpr(
        "0 AS key", "double(id) AS value"
    )
    (result,) = approximate_quartiles(df, ["key"], rank_error=0.001).collect()
    assert_approx_quantiles(result[1:], np.arange(400_000), error=0.001)


def test_approx_boxplot_by_country(spark, either_join, folder, exact):
    rows = exact(
        f"SELECT country, column_name, list(value) FROM {MEASURE_VALUES} GROUP BY ALL"
    )
    groups = {(country, column): values for country, column, values in rows}
    for stats in estimates.approx_boxplot_by_country(spark, folder).collect():
        values = groups.pop((stats.country, stats.column_name))
        assert_approx_quantiles((stats.q1, stats.median, stats.q3), values, error=0.01)
        iqr_margin = 1.5 * (stats.q3 - stats.q1)
        lower, upper = round(stats.q1 - iqr_margin, 8), round(stats.q3 + iqr_margin, 8)
        assert stats.value_count == len(values)
        assert stats.outlier_count == sum(
            not lower <= value <= upper for value in values
        )
    assert not groups


def test_approx_distinct_counts(spark, folder, exact):
    rows = estimates.approx_distinct_counts(spark, folder).collect()
    assert len(rows) == 16
    for stage, column, estimate, has_null in rows:
        table = {"raw": "retail_lines", "cleaned": CLEANED_LINES}[stage]
        values = exact(f'SELECT DISTINCT "{column}" FROM {table}')
        assert_approx_count(estimate, len(values))
        assert has_null == ((None,) in values)


def test_approx_rolling_customers(spark, folder, exact):
    expected = exact(f"""
        WITH lines AS (SELECT *, "timestamp"::DATE AS sold FROM {CLEANED_LINES})
        SELECT day, count(*), count(DISTINCT nullif(customerid, '00000')),
            count(DISTINCT nullif(stockcode, '00000'))
        FROM (SELECT DISTINCT sold AS day FROM lines) JOIN lines ON day - sold BETWEEN 0 AND 29
        GROUP BY day ORDER BY day
    """)
    rows = sorted(estimates.approx_rolling_customers(spark, folder).collect())
    for row, (day, row_count, customer_count, product_count) in zip(
        rows, expected, strict=True
    ):
        assert (row.day, row.row_count) == (day, row_count)
        assert_approx_count(row.customer_estimate, customer_count)
        assert_approx_count(row.product_estimate, product_count)


def assert_frequent_values(estimated, exact_counts):
    tolerance = 0.001 * sum(exact_counts.values())
    assert {
        value for value, count in exact_counts.items() if count >= 2 * tolerance
    } <= estimated.keys()
    for value, estimate in estimated.items():
        assert exact_counts[value] >= tolerance
        assert abs(estimate - exact_counts[value]) <= tolerance


def test_approx_frequent_descriptions(spark, folder, exact):
    exact_counts = dict(
        exact("SELECT description, count(*) FROM retail_lines GROUP BY ALL")
    )
    estimated = dict(estimates.approx_frequent_descriptions(spark, folder).collect())
    assert_frequent_values(estimated, exact_counts)


def test_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    value = (
        when(row_id % 500 == 0, None).when(row_id % 1_100 == 1, -1).otherwise(row_id)
    )
    df = spark.range(300_000, numPartitions=8).select(value.alias("value"))
    exact_counts = Counter(df.toArrow()["value"].to_pylist())
    estimated_df = estimate_frequent_values(df, "value").select(
        "value", "estimated_rows"
    )
    assert_frequent_values(dict(estimated_df.collect()), exact_counts)


def test_sample_has_up_to_twenty_distinct_violations_per_check(spark, folder, exact):
    sample = collect_sorted_rows(violation_sample(spark, folder))
    for check in SAMPLED_CHECKS:
        violations = set(
            normalize_and_sort_rows(
                exact(f"FROM retail_lines WHERE {CONDITIONS[check]}")
            )
        )
        sampled_rows = [row[1:] for row in sample if row[0] == check]
        assert len(sampled_rows) == len(set(sampled_rows)) == min(20, len(violations))
        assert set(sampled_rows) <= violations


def test_sample_depends_on_seed_but_not_partitioning_or_duplicates(spark, small_dir):
    raw_df = retail_lines(spark, small_dir)
    sample = collect_sorted_rows(sample_violations(raw_df))
    assert (
        collect_sorted_rows(sample_violations(raw_df.union(raw_df).repartition(5)))
        == sample
    )
    assert collect_sorted_rows(sample_violations(raw_df, seed=1)) != sample


def test_duplicate_rows_are_not_oversampled(spark):
    raw_df = make_df(
        spark,
        [make_raw_line(quantity=-n) for n in range(1, 9)]
        + [make_raw_line(quantity=-1)] * 500,
    )
    checks = select_checks(["quantity_negative"])
    samples = [
        sample_violations(raw_df, checks, size=4, seed=seed).collect()
        for seed in range(24)
    ]
    sample_counts = Counter(row.quantity for sample in samples for row in sample)
    assert len(sample_counts) == 8
    assert all(4 <= count <= 20 for count in sample_counts.values())
