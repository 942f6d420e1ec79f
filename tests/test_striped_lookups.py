"""Test that joining two lookup tables too large to broadcast shuffles the input only once."""

from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when

from tests.conftest import NO_BROADCAST
from tests.support import (
    assert_rows_equal,
    make_df,
    make_raw_line,
    get_physical_plan,
    collect_sorted_rows,
)
from tillwash.models.anomalies import AnomalyModel
from tillwash.operators import lookup
from tillwash.session import temporary_settings


def count_left_side_shuffles(df):
    return get_physical_plan(df).partition("Scan")[0].count("Exchange")


def test_anomaly_scoring_shuffles_input_once(spark):
    lines = [
        make_raw_line(
            stockcode=str(10_001 + n % 70),
            customerid=float(n % 61),
            quantity=1 + n % 13,
        )
        for n in range(9_000)
    ]
    raw_df = make_df(
        spark,
        [
            *lines,
            make_raw_line(stockcode=None),
            make_raw_line(stockcode="SHIP", customerid=None),
        ],
    )
    expected = collect_sorted_rows(AnomalyModel.fit(raw_df).score(raw_df))
    with temporary_settings(spark, NO_BROADCAST):
        scored_df = AnomalyModel.fit(raw_df).score(raw_df)
        assert count_left_side_shuffles(scored_df) == 1
        assert collect_sorted_rows(scored_df) == expected


def test_join_handles_hot_null_and_unmatched_keys_without_skew(
    spark, unfriendly, monkeypatch
):
    monkeypatch.setattr(lookup, "STRIPE_ROWS", 25)

    def make_lookup_table(name, size):
        rows = [(None, -1, 1_000_000), *[(key, key, 1) for key in range(size)]]
        schema = f"key long, {name} long, {name}_uses long"
        return lookup.LookupTable(make_df(spark, rows, schema), ["key"])

    id_col = col("id")
    joined_df = lookup.join_two_lookups(
        spark.range(2_000, numPartitions=16),
        (make_lookup_table("a", 100), make_lookup_table("b", 200)),
        on=(when(id_col % 2 == 1, id_col % 111), when(id_col % 2 == 1, id_col % 223)),
        uses=("a_uses", "b_uses"),
    )
    expected_keyed_rows = [
        (n, n % 111 if n % 111 < 100 else None, n % 223 if n % 223 < 200 else None)
        for n in range(1, 2_000, 2)
    ]
    assert_rows_equal(
        joined_df.select("id", "a", "b"),
        [*expected_keyed_rows, *[(n, -1, -1) for n in range(0, 2_000, 2)]],
    )
    assert (
        joined_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 600
    )
