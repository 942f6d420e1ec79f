"""Test report boundary conditions with synthetic data."""

import random
from collections import Counter
from datetime import date, datetime
from itertools import combinations

from tests.odd_tables import write_dataset
from tests.support import assert_matches_sql, assert_rows_equal, make_df, make_raw_line
from tillwash import clean_retail
from tillwash.functions.checks import select_checks
from tillwash.operators import (
    audit,
    compare,
    consistency,
    identity,
    outliers,
    profile,
    recovery,
)
from tillwash.operators.baskets import find_frequent_itemsets
from tillwash.operators.dates import recover_dates
from tillwash.plans.auditing import audit_report
from tillwash.plans.profiling import ITERATIVE_OUTLIER_TRIM_SQL, iterative_outlier_trim
from tillwash.sources.views import query_view


def test_audit_registers_violations_view_for_each_check(spark, odd_dir):
    for check in audit_report(spark, odd_dir).collect():
        assert (
            spark.table(f"violations_{check.check_name}").count()
            == check.flagged_rows
            > 0
        )


def test_view_is_replaced_and_remains_queryable(spark):
    audit.find_format_violations(make_df(spark, [make_raw_line()] * 3))
    assert spark.sql("SELECT * FROM data").count() == 3
    statement = "SELECT count(*) FROM data WHERE country = :name"
    assert_rows_equal(
        query_view(
            make_df(spark, [make_raw_line(country="it's")]), statement, name="it's"
        ),
        [(1,)],
    )
    assert spark.sql("SELECT * FROM data").count() == 1


def test_profile_table_supports_arbitrary_schema(spark):
    rows = [(2**60, datetime(2024, 1, 1), "a"), (2**60 + 1, None, "a")]
    df = make_df(spark, rows, "`Order No.` long, value timestamp, position string")
    report_df = profile.profile_table(df)
    assert_rows_equal(
        report_df.select("column_name", "data_type", "distinct_count", "max_text"),
        [
            ("Order No.", "bigint", 2, None),
            ("value", "timestamp", 2, None),
            ("position", "string", 1, "a"),
        ],
    )


def test_value_equal_to_iqr_fence_is_not_an_outlier(spark):
    df = make_df(
        spark,
        [(x,) for x in (-0.21, 0.1, 0.1, 0.1, 0.2, 0.3, 0.3, 0.3, 0.6)],
        "x double",
    )
    expected_stats = ("x", 9, 0.1, 0.2, 0.3, -0.2, 0.6, 0.1, 0.6, 1, 0)
    assert_rows_equal(outliers.compute_box_plots(df, ["x"]), [expected_stats])


def test_outlier_trimming_iterates_until_convergence(spark, tmp_path):
    data_dir = write_dataset(
        tmp_path, retail_lines=[make_raw_line(unitprice=1.05**n) for n in range(900)]
    )
    iterations_df = iterative_outlier_trim(spark, data_dir)
    assert iterations_df.count() > 12
    assert_matches_sql(iterations_df, ITERATIVE_OUTLIER_TRIM_SQL, data_dir)


def test_alert_requires_rate_above_twice_the_seven_day_baseline(spark):
    def make_daily_lines(day, negative_count):
        return [
            make_raw_line(invoicedate=f"3/{day}/2024 9:00", quantity=n - negative_count)
            for n in range(10)
        ]

    raw_df = make_df(
        spark,
        make_daily_lines(1, 1)
        + make_daily_lines(8, 2)
        + make_daily_lines(15, 5)
        + make_daily_lines(23, 9),
    )
    alerts_df = consistency.compute_daily_alerts(
        raw_df, select_checks(["quantity_negative"])
    )
    assert_rows_equal(
        alerts_df.select("day", "baseline_share", "alert"),
        [
            (date(2024, 3, 1), None, False),
            (date(2024, 3, 8), 0.1, False),
            (date(2024, 3, 15), 0.2, True),
            (date(2024, 3, 23), None, False),
        ],
    )


def test_daily_reconciliation_is_order_independent_with_large_amounts(spark):
    lines = [make_raw_line(quantity=2**31 - 1, unitprice=9_999.99)] + [
        make_raw_line(unitprice=0.011)
    ] * 2_000
    loaded_df, source_df = (
        clean_retail(make_df(spark, rows)) for rows in (lines, lines[::-1])
    )
    assert_rows_equal(
        compare.reconcile_days(loaded_df, source_df).select("status"), [("balanced",)]
    )


def test_cancellation_matches_latest_prior_sale(spark):
    raw_lines = [
        make_raw_line(invoiceno="200009", invoicedate="1/1/2024 9:00"),
        make_raw_line(invoiceno="200002", invoicedate="2/1/2024 9:00", quantity=9),
        make_raw_line(invoiceno="200003", invoicedate="2/1/2024 9:00", quantity=4),
        make_raw_line(invoiceno="200004", invoicedate="9/1/2024 9:01"),
        make_raw_line(invoiceno="C200005", invoicedate="9/1/2024 9:00", quantity=-1),
        make_raw_line(
            invoiceno="C200006",
            invoicedate="9/1/2024 9:00",
            quantity=-1,
            customerid=5.0,
        ),
    ]
    matches_df = recovery.match_cancellations(make_df(spark, raw_lines))
    assert_rows_equal(
        matches_df.select("invoiceno", "sale_invoiceno", "sale_quantity"),
        [("200005", "200003", 4), ("200006", None, None)],
    )


def test_unparsed_and_misparsed_dates_are_recovered(spark, unfriendly):
    morning = datetime(2024, 3, 14, 9, 5)
    cases = {
        "3/14/2024 9:05 PM": (datetime(2024, 3, 14, 21, 5), "afternoon"),
        "3/14/2024 12:05 AM": (datetime(2024, 3, 14, 0, 5), "after_midnight"),
        "12/31/2024 24:00": (datetime(2025, 1, 1), "end_of_day"),
        "2024-03-14 09:05:00": (morning, "iso"),
        "3/14/2024 9:05:00.25": (morning, "fraction"),
        "14/3/2024 9:05": (morning, "day_first"),
        "3/14/24 9:05": (morning, "two_digit_year"),
        "3/14/2024": (datetime(2024, 3, 14), "date_only"),
        " 3/14/2024  9:05": (morning, "extra_spaces"),
        "2/30/2024 9:05": (None, None),
        "": (None, None),
    }
    valid_dates = [
        "3/14/2024 9:05",
        "3/14/2024 9:05 AM",
        "3/14/2024 12:05 PM",
        "3/14/2024 21:05 PM",
    ]
    raw_df = make_df(
        spark,
        [make_raw_line(invoicedate=text) for text in [*cases, *valid_dates, None]],
    )
    recovered_df = recover_dates(raw_df)
    assert_rows_equal(
        recovered_df.select("invoicedate", "recovered_timestamp", "reading"),
        [(text, *expected) for text, expected in cases.items()],
    )


def test_spellings_are_grouped_transitively_only_within_stock_code(spark):
    variants = ["OAK TRAY", "OAK TRAY", " oak tray", "OAK TRAYXX", "OAK TRAYXXXX"]
    raw_lines = [
        make_raw_line(description=text) for text in [*variants, "OAK TRAYXXXXXXX"]
    ]
    raw_lines.append(make_raw_line(stockcode="10002", description="OAK TRAYXXXXXX"))
    assert_rows_equal(
        identity.group_spellings(make_df(spark, raw_lines)).select(
            "standard_description", "group_size"
        ),
        [*[("OAK TRAY", 4)] * 4, ("OAK TRAYXXXXXXX", 1), ("OAK TRAYXXXXXX", 1)],
    )


def test_frequent_itemsets_match_brute_force_counts(spark, either_join, monkeypatch):
    monkeypatch.setattr("tillwash.operators.baskets.LANE_BASKETS", 35)
    rng = random.Random(9)
    codes = [str(10_001 + i) for i in range(10)]
    baskets = [sorted(rng.sample(codes, rng.randint(1, 6))) for _ in range(94)]
    baskets += [codes[:7]] * 6
    counts = Counter()
    for basket in baskets:
        counts.update(
            subset for size in range(1, 8) for subset in combinations(basket, size)
        )
    raw_lines = [
        make_raw_line(invoiceno=str(200_000 + i), stockcode=code)
        for i, basket in enumerate(baskets)
        for code in basket
    ]
    assert_rows_equal(
        find_frequent_itemsets(
            clean_retail(make_df(spark, raw_lines + raw_lines[:50])),
            min_baskets=2,
            min_support=0.06,
        ),
        [
            (",".join(itemset), len(itemset), n, n / 100)
            for itemset, n in counts.items()
            if n >= 6
        ],
    )


def test_large_baskets_are_not_truncated(spark):
    shared_codes = ["10001", "10002", "10003"]
    baskets = [
        [str(code) for code in range(start, start + 450)] for start in (20_000, 30_000)
    ]
    baskets = [basket + shared_codes for basket in baskets] + [
        [c] for basket in baskets for c in basket
    ]
    raw_lines = [
        make_raw_line(invoiceno=str(200_000 + i), stockcode=code)
        for i, basket in enumerate(baskets)
        for code in basket
    ]
    itemsets_df = find_frequent_itemsets(
        clean_retail(make_df(spark, raw_lines)), min_baskets=2
    )
    assert_rows_equal(
        itemsets_df.groupBy("set_size").count(), [(1, 903), (2, 3), (3, 1)]
    )
    assert_rows_equal(itemsets_df.select("basket_count").distinct(), [(2,)])


def test_drift_distance_is_one_for_disjoint_extracts(spark):
    assert (
        compare.compute_column_drift(spark.range(9), spark.range(9, 18))
        .first()
        .distance
        == 1
    )
