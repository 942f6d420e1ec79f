"""Test reports against hand-computed results on small datasets with ties, nulls and edge cases."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.support import assert_rows_equal, make_df, make_raw_line
from tillwash import clean_retail
from tillwash.functions import formats
from tillwash.operators import (
    compare,
    consistency,
    filters,
    recovery,
    repair_effects,
    sales,
)
from tillwash.operators.invoice_numbers import find_missing_invoice_numbers

DEFAULT_TIMESTAMP = datetime(2024, 3, 4, 9, 5)


@pytest.fixture
def raw(spark):
    """Factory for valid raw lines with the named columns overridden, one row per tuple or scalar."""

    def make_raw_df(column_names, *rows):
        columns = column_names.split()
        tuples = rows if len(columns) > 1 else [(value,) for value in rows]
        return make_df(
            spark,
            [make_raw_line(**dict(zip(columns, row, strict=True))) for row in tuples],
        )

    return make_raw_df


def make_invoice_date(month, day=1):
    return f"{month}/{day}/2024 9:05"


def test_value_filters_match_exactly_and_keep_duplicates(raw):
    descriptions_df = raw("description", None, None, "", "?", "??", " ?")
    assert_rows_equal(
        filters.filter_null_rows(descriptions_df, "description").select("description"),
        [(None,)] * 2,
    )
    assert_rows_equal(
        filters.filter_placeholder_rows(descriptions_df, "description").select(
            "description"
        ),
        [("?",)],
    )
    prices_df = raw("unitprice", -0.01, -0.0, 0.0, math.nan, -math.inf, None)
    negative_df = filters.filter_negative_rows(prices_df, "unitprice").select(
        "unitprice"
    )
    assert_rows_equal(negative_df, [(-0.01,), (-math.inf,)])


def test_match_and_mismatch_filters_exclude_nulls(raw):
    codes_df = raw("stockcode", "10001", "X10001a", "100011", "", None).select(
        "stockcode"
    )
    patterns = formats.RAW_CODE_FORMATS.values()
    assert_rows_equal(
        filters.filter_matching_rows(codes_df, "stockcode", *patterns),
        [("10001",), ("X10001a",)],
    )
    assert_rows_equal(
        filters.filter_mismatching_rows(codes_df, "stockcode", *patterns),
        [("100011",), ("",)],
    )


def test_filter_returns_row_once_and_explode_once_per_matching_condition(raw):
    raw_df = raw("quantity unitprice", (-1, -1.0), (-2, None), (0, None))
    conditions = {"few": col("quantity") < 0, "cheap": col("unitprice") < 0}
    filtered_df = filters.filter_any_condition(raw_df, conditions).select(
        "quantity", *conditions
    )
    assert_rows_equal(filtered_df, [(-1, True, True), (-2, True, False)])
    exploded_df = filters.explode_by_condition(raw_df, conditions, "fault").select(
        "quantity", "fault"
    )
    assert_rows_equal(exploded_df, [(-1, "few"), (-1, "cheap"), (-2, "few")])


def test_summarizes_values_before_and_after_cleansing(raw):
    summary_df = repair_effects.summarize_before_and_after(
        raw("quantity", -9, 1, 2, None)
    )
    medians_df = summary_df.filter("column_name = 'quantity'").select(
        "stage", "value_count", "p50"
    )
    assert_rows_equal(medians_df, [("raw", 3, 1.0), ("cleaned", 3, 2.0)])


def test_invoice_date_map_has_one_row_per_distinct_date(raw):
    dates_df = raw(
        "invoicedate",
        make_invoice_date(3, 4),
        make_invoice_date(3, 4),
        f"{make_invoice_date(3, 4)} PM",
        make_invoice_date(2, 30),
        None,
    )
    assert_rows_equal(
        repair_effects.build_invoice_date_map(dates_df),
        [
            (make_invoice_date(3, 4), DEFAULT_TIMESTAMP, 2),
            (f"{make_invoice_date(3, 4)} PM", DEFAULT_TIMESTAMP, 1),
            (make_invoice_date(2, 30), None, 1),
            (None, None, 1),
        ],
    )


def test_reports_stock_code_repair_steps_and_collisions(raw):
    codes_df = raw("stockcode", "10001ab", "10001A", "SHIP", None)
    assert_rows_equal(
        repair_effects.build_stock_code_map(codes_df),
        [
            ("10001ab", "10001a", "10001A", "10001A", "10001A", 1),
            (*["10001A"] * 5, 1),
            ("SHIP", "SHIP", "SHIP", "00000", "00000", 1),
            (*[None] * 5, 1),
        ],
    )
    assert_rows_equal(
        repair_effects.find_stock_code_collisions(codes_df),
        [("10001A", 2, 2, 1, "10001A")],
    )


def test_invoice_number_collision_requires_sale_and_cancellation(raw):
    rows = [
        ("C200001", -3),
        ("200001", None),
        (" 200001", 5),
        ("C200002", -1),
        ("c200002", -1),
    ]
    collisions_df = repair_effects.find_invoice_number_collisions(
        raw("invoiceno quantity", *rows)
    )
    assert_rows_equal(collisions_df, [("200001", 1, 2, 3, 5)])


def test_existing_default_stock_code_is_not_counted_as_repair(raw):
    rows = [
        (make_invoice_date(3), "00000", 0),
        (make_invoice_date(3), "SHIP", -1),
        ("soon", None, 1),
        (None, "10001a", 1),
    ]
    counts_df = repair_effects.count_repairs(
        raw("invoicedate stockcode quantity", *rows)
    )
    metrics = (
        "dates_lost",
        "stock_codes_changed",
        "stock_codes_defaulted",
        "quantities_flipped",
    )
    assert_rows_equal(
        counts_df.select("month", *metrics),
        [("2024-03", 0, 1, 1, 1), (None, 1, 1, 0, 0)],
    )


def test_change_log_excludes_unchanged_values(raw):
    rows = [(None, 20001.5, -0.0), (None, 20001.0, -2.5), ("A", None, 2.5)]
    assert_rows_equal(
        repair_effects.build_change_log(raw("description customerid unitprice", *rows)),
        [
            ("description", None, None, "No Description", None, 2),
            ("customerid", None, 20001.5, "20001", None, 1),
            ("customerid", None, None, "00000", None, 1),
            ("unitprice", None, -2.5, None, 2.5, 1),
        ],
    )


def test_finds_non_idempotent_values(raw):
    raw_df = raw("invoiceno description", (" C200001", "'?'"), ("C200001", "?"))
    assert_rows_equal(
        repair_effects.find_non_idempotent_values(raw_df),
        [
            ("invoiceno", " C200001", "C200001", "200001", 1),
            ("description", "'?'", "?", "No Description", 1),
        ],
    )


def test_negative_quantity_with_negative_price_does_not_overstate_revenue(raw):
    raw_df = raw(
        "quantity unitprice", (2, 5.0), (-1, 3.0), (-1, -4.0), (0, 1.0), (1, math.nan)
    )
    assert_rows_equal(
        repair_effects.compute_sign_impact(raw_df),
        [("2024-03", 4, 1, 14.0, 3.0, 17.0, 6.0)],
    )


def test_distinguishes_raw_duplicates_from_duplicates_created_by_cleansing(raw):
    duplicates_df = repair_effects.find_duplicates_after_cleansing(
        raw("quantity", None, None, 3, 3, -3, 4)
    )
    assert_rows_equal(
        duplicates_df.select("quantity", "copies", "raw_variants"),
        [(None, 2, 1), (3, 3, 2)],
    )


def test_fill_descriptions_uses_mode_and_breaks_ties_alphabetically(raw):
    rows = [("10001", text) for text in ("B", "A", "", "", "?")] + [
        (None, "C"),
        (None, None),
    ]
    filled_df = recovery.fill_descriptions(raw("stockcode description", *rows))
    assert_rows_equal(
        filled_df.select("stockcode", "filled_description", "donor_rows"),
        [("10001", "A", 1), (None, "No Description", 0)],
    )


def test_fill_customers_requires_exactly_one_known_customer_per_invoice(raw):
    rows = [("1", 7.0), ("1", 7.5), ("1", 0.0), ("2", 7.0), ("2", 8.0), ("2", None)]
    filled_df = recovery.fill_customers(
        raw("invoiceno customerid", *rows, (None, 7.0), (None, None))
    )
    assert_rows_equal(
        filled_df.select("invoiceno", "known_customers", "filled_customerid"),
        [("1", 1, "7"), ("2", 2, "00000"), (None, 0, "00000")],
    )


def test_fill_prices_uses_only_same_or_earlier_timestamps(raw):
    rows = [
        (make_invoice_date(1), 0.0),
        (make_invoice_date(3, 4), 3.0),
        (make_invoice_date(3, 4), 2.0),
        (make_invoice_date(3, 4), None),
        (make_invoice_date(9), 0.0),
    ]
    filled_df = recovery.fill_prices(clean_retail(raw("invoicedate unitprice", *rows)))
    assert_rows_equal(
        filled_df.select(F.month("timestamp"), "filled_unitprice", "price_timestamp"),
        [(1, None, None), (3, 2.0, DEFAULT_TIMESTAMP), (9, 2.0, DEFAULT_TIMESTAMP)],
    )


def test_invoice_conflicts_ignore_guests_and_nulls(raw):
    rows = [("1", 7.0, "A"), ("1", None, None), ("2", 7.0, "A"), ("2", 7.0, "a")]
    raw_df = raw(
        "invoiceno customerid country", *rows, (None, 1.0, "A"), (None, 2.0, "A")
    )
    assert_rows_equal(
        consistency.find_conflicting_invoices(raw_df),
        [("2", make_invoice_date(3, 4), 2, 1, 2)],
    )


def test_dependency_violations_report_minimum_rows_to_change(raw):
    rows = [
        ("1", "A"),
        ("1", "A"),
        ("1", "B"),
        ("1", "C"),
        ("1", None),
        ("2", "A"),
        (None, "A"),
    ]
    dependency = ("stockcode", "description")
    report_df = consistency.count_dependency_violations(
        raw("stockcode description", *rows), [dependency]
    )
    assert_rows_equal(report_df, [(*dependency, 5, 2, 1, 2)])


def test_completeness_cube_distinguishes_null_country_from_subtotal(raw):
    cube_df = consistency.build_completeness_cube(
        raw("country customerid", (None, 0.0), ("A", None))
    )
    assert_rows_equal(
        cube_df.filter("month IS NOT NULL").drop("month"),
        [
            ("country_month", None, 1, 1, 1, 0),
            ("country_month", "A", 1, 0, 1, 0),
            ("month", None, 2, 1, 2, 0),
        ],
    )


def test_detects_missing_invoice_number_used_in_earlier_cycle(raw):
    january_rows = [(f"20000{n}", make_invoice_date(1, 1 + n)) for n in (1, 2, 3, 4, 5)]
    september_rows = [(f"20000{n}", make_invoice_date(9, 1 + n)) for n in (1, 2, 5)] + [
        (" C200004", make_invoice_date(9, 5))
    ]
    single_use_rows = [
        ("300001", make_invoice_date(5)),
        ("300002", None),
        ("300005", make_invoice_date(5)),
        ("12345", make_invoice_date(5)),
    ]
    assert_rows_equal(
        find_missing_invoice_numbers(
            raw(
                "invoiceno invoicedate",
                *january_rows,
                *september_rows,
                *single_use_rows,
            )
        ),
        [
            (200_003, 200_003, 1, datetime(2024, 9, 3, 9, 5)),
            (200_006, 300_000, 99_995, None),
            (300_003, 300_004, 2, None),
        ],
    )


def test_sequence_wraparound_and_misdated_invoice_are_not_reported_as_gaps(raw):
    days = [date.fromordinal(date(2024, 1, 1).toordinal() + n // 2) for n in range(600)]
    rows = [
        (f"{200_000 + n % 200}", make_invoice_date(day.month, day.day))
        for n, day in enumerate(days)
    ]
    raw_df = raw("invoiceno invoicedate", *rows, ("200150", make_invoice_date(1, 10)))
    assert find_missing_invoice_numbers(raw_df).collect() == []


def test_diff_rows_compares_occurrence_counts(raw):
    changes_df = compare.diff_rows(
        raw("quantity", None, 1, 1, 2), raw("quantity", None, 1, 3)
    )
    assert_rows_equal(
        changes_df.select("quantity", "earlier_copies", "current_copies", "change"),
        [(1, 2, 1, "removed"), (2, 1, 0, "removed"), (3, 0, 1, "added")],
    )


def test_revenue_counts_returns_as_sales_and_excludes_guests_from_customer_count(raw):
    rows = [
        ("200001", 2, 2.5, 7.0),
        ("C200001", -1, 2.5, None),
        (None, 4, math.nan, 7.0),
    ]
    cleaned_df = clean_retail(raw("invoiceno quantity unitprice customerid", *rows))
    assert_rows_equal(
        sales.compute_monthly_revenue(cleaned_df),
        [("Veldmark", "2024-03", 3, 1, 1, 7, 7.5)],
    )


def test_best_sellers_break_ties_by_stock_code_and_exclude_zero_price_lines(raw):
    rows = [("10003", 4, 1.0), ("10002", 4, 1.0), ("10001", 9, 0.0), ("SHIP", 9, 1.0)]
    cleaned_df = clean_retail(raw("stockcode quantity unitprice", *rows))
    assert_rows_equal(
        sales.find_best_sellers(cleaned_df, count=1), [("Veldmark", 1, "10002", 4, 1)]
    )


def test_recency_uses_calendar_days_and_reused_invoice_numbers_count_separately(raw):
    rows = [
        (1.0, make_invoice_date(1)),
        (1.0, "3/3/2024 23:59"),
        (2.0, "3/4/2024 0:00"),
        (None, make_invoice_date(9)),
    ]
    customers_df = sales.summarize_customers(
        clean_retail(raw("customerid invoicedate", *rows))
    )
    assert_rows_equal(
        customers_df.drop("first_timestamp", "last_timestamp"),
        [("1", 1, 2, 1, 10.0), ("2", 0, 1, 1, 5.0)],
    )


def test_cohort_retention_omits_inactive_months(raw):
    rows = [
        (1.0, make_invoice_date(1, 31)),
        (2.0, make_invoice_date(1)),
        (1.0, make_invoice_date(3)),
        (1.0, make_invoice_date(3, 2)),
        (3.0, make_invoice_date(3)),
    ]
    assert_rows_equal(
        sales.compute_cohort_retention(
            clean_retail(raw("customerid invoicedate", *rows))
        ),
        [
            ("2024-01", 0, 2, 2, 1.0),
            ("2024-01", 2, 1, 2, 0.5),
            ("2024-03", 0, 1, 1, 1.0),
        ],
    )


def test_distinguishes_decimal_point_error_from_sustained_price_increase(raw):
    monthly_prices = [
        (5.95, 3),
        (595.0, 1),
        (5.95, 2),
        (5.0, 1),
        (5.95, 1),
        (7.0, 2),
        (7.0, 1),
        (8.0, 9),
    ]
    rows = [
        (make_invoice_date(month), price)
        for month, (price, n) in enumerate(monthly_prices, 1)
        for _ in range(n)
    ]
    changes_df = sales.detect_price_changes(
        clean_retail(raw("invoicedate unitprice", *rows))
    )
    assert_rows_equal(
        changes_df.drop("stockcode", "change"),
        [
            ("2024-02", 5.95, 595.0, 3, 1, 1, "decimal_slip"),
            ("2024-03", 595.0, 5.95, 1, 2, 1, "restored"),
            ("2024-04", 5.95, 5.0, 2, 1, 1, "temporary"),
            ("2024-05", 5.0, 5.95, 1, 1, 1, "restored"),
            ("2024-06", 5.95, 7.0, 1, 3, 2, "lasting"),
            ("2024-08", 7.0, 8.0, 3, 9, 1, "unconfirmed"),
        ],
    )


def test_net_sales_counts_every_cancellation_line_as_return(raw):
    rows = [("200001", 19), (None, 1), ("200002", -7), ("C200003", 1), (" c200004", -4)]
    assert_rows_equal(
        sales.compute_net_sales(raw("invoiceno quantity", *rows)),
        [("10001", 20, 5, 0.25, 37.5)],
    )
