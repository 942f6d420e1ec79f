"""Test that duplicate detection uses a single shuffle regardless of the duplicate count."""

from pyspark.sql.functions import col, when

from tests.support import assert_rows_equal, make_df, make_raw_line, get_physical_plan
from tillwash.operators import copies
from tillwash.operators.repair_effects import find_duplicates_after_cleansing


def test_duplicate_detection_uses_single_shuffle(spark, unfriendly):
    raw_lines = [
        make_raw_line(),
        make_raw_line(),
        make_raw_line(invoiceno="C200001", quantity=-2),
        make_raw_line(quantity=5),
    ]
    raw_lines += [
        make_raw_line(unitprice=price)
        for price in (0.0, -0.0, float("nan"), -float("nan"))
    ]
    duplicates_df = find_duplicates_after_cleansing(make_df(spark, raw_lines))
    assert get_physical_plan(duplicates_df).count("Exchange") == 1
    assert_rows_equal(
        duplicates_df.select("unitprice", "copies", "raw_variants"),
        [(2.5, 3, 2), (0.0, 2, 1), (float("nan"), 2, 1)],
    )


def test_heavily_duplicated_row_is_pre_aggregated(spark, unfriendly, monkeypatch):
    monkeypatch.setattr(copies, "ROWS_PER_TASK", 200)
    skewed_df = spark.range(3_000).select(
        when(col("id") < 2_000, col("id")).alias("number")
    )
    counts_df = copies.count_row_occurrences(skewed_df, [col("number")])
    assert "partial_count" in get_physical_plan(counts_df)
    assert_rows_equal(
        counts_df.drop(copies.SHARE), [(None, 1_000), *[(n, 1) for n in range(2_000)]]
    )
