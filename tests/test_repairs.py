"""Test the cleansing rules on synthetic dirty data with hand-computed expected values."""

import math
import re
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tests.odd_tables import generate_edge_case_lines
from tests.support import assert_rows_equal, make_df, make_raw_line, collect_sorted_rows
from tillwash import clean_column, clean_retail
from tillwash.functions.repairs import (
    repair_customer_id,
    repair_description,
    repair_stock_code,
)
from tillwash.operators.cleanse import RULES
from tillwash.schema import CLEAN_SCHEMA, RAW_COLUMNS
from tillwash.session import temporary_settings


def identity_mapping(*values):
    return {value: value for value in values}


EXAMPLES = {
    "timestamp": {
        "12/1/2010 8:26": datetime(2010, 12, 1, 8, 26),
        "01/13/2011 17:05:09": datetime(2011, 1, 13, 17, 5, 9),
        "12/1/2010 8:26 PM": datetime(2010, 12, 1, 8, 26),
        "2/29/2024 0:0:0": datetime(2024, 2, 29),
        "3/10/2024 2:30": datetime(2024, 3, 10, 2, 30),
        "10/10/1582 1:00": datetime(1582, 10, 10, 1),
        **dict.fromkeys(
            ["12/1/2010", "13/1/2010 8:26", "12/1/2010 24:00", "2/30/2024 1:00", ""]
        ),
        **dict.fromkeys(
            ["12/1/10 8:26", "12/1/2010  8:26", " 12/1/2010 8:26", "2/29/1500 1:00"]
        ),
        **dict.fromkeys(
            ["2010-12-01 08:26:00", "12/1/2010 8:26:60", "12/1/2010 8:26PM", None]
        ),
    },
    "invoiceno": {
        **dict.fromkeys(["536379", "C536379", " 536379 "], "536379"),
        **dict.fromkeys([" C536379", "C536379 "], "C536379"),
        **identity_mapping(
            "A563185", "c536379", "C12345", "536379\t", "C536379\u2028", None
        ),
    },
    "quantity": {-6: 6, -(2**31): 2**31, **identity_mapping(6, 0, None)},
    "unitprice": {
        -2.55: 2.55,
        -math.inf: math.inf,
        **identity_mapping(2.55, 0.0, math.nan, None),
    },
    "stockcode": {
        "85123a": "85123A",
        "123456AB": "123456",
        " 12345": "12345",
        **dict.fromkeys(["15056BL", "15056bl"], "15056B"),
        **dict.fromkeys(["123456a", "12345ABC"], "12345A"),
        **dict.fromkeys(
            ["SHIP", "CARD FEE", "1234", "47503J ", "X12345a", "１２３４５", ""],
            "00000",
        ),
        **identity_mapping("71053", "85123A", "123456", "X12345", None),
    },
    "customerid": {
        **dict.fromkeys([17850.0, 17850.9], "17850"),
        42.0: "42",
        -1.5: "-1",
        2147483647.9: "2147483647",
        -2147483648.9: "-2147483648",
        **dict.fromkeys(
            [0.0, 0.4, -0.4, 2147483648.0, -2147483649.0, math.nan, None], "00000"
        ),
    },
    "description": {
        **dict.fromkeys(["?", None], "No Description"),
        "'?'": "?",
        "POPPY'S 7\" FRAME": "POPPYS 7 FRAME",
        **identity_mapping("??", " ?", "red mug ", "", "PILOT’S HOOK L\\R"),
    },
    "country": identity_mapping(" veldmark ", "", None),
}


def clean_with_raw_column(spark, name, values):
    source_column, _ = RULES[name]
    raw_df = make_df(
        spark, [make_raw_line(**{source_column: value}) for value in values]
    )
    return clean_retail(raw_df, keep=[col(source_column).alias("raw")]).select(
        "raw", name
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("name", EXAMPLES)
def test_rule_returns_expected_values(spark, unfriendly, name, ansi):
    with temporary_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_rows_equal(
            clean_with_raw_column(spark, name, EXAMPLES[name]), EXAMPLES[name].items()
        )


def reference_parse_timestamp(text):
    match = re.match(
        r"(\d\d?)/(\d\d?)/(\d{4}) (\d\d?):(\d\d?)(?::(\d\d?))?(?: |$)", text
    )
    try:
        month, day, year, *time = (int(number or 0) for number in match.groups())
        return datetime(year, month, day, *time)
    except (AttributeError, ValueError):
        return None


DATE_LIKE_STRINGS = st.from_regex(
    r"[01]?[0-9]/[0-3]?[0-9]/[0-2][09][0-9]{1,2} {1,2}[0-2]?[0-9](:[0-6]?[0-9]){1,3}( PM|Z)?",
    fullmatch=True,
)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(texts=st.lists(DATE_LIKE_STRINGS, min_size=20, max_size=60))
def test_timestamps_match_reference_parser(spark, texts):
    assert_rows_equal(
        clean_with_raw_column(spark, "timestamp", texts),
        [(t, reference_parse_timestamp(t)) for t in texts],
    )


def test_output_matches_clean_schema_for_non_nullable_input(spark):
    non_nullable_df = spark.range(1).select(
        *[lit(value).alias(name) for name, value in make_raw_line().items()]
    )
    assert clean_retail(non_nullable_df).schema == CLEAN_SCHEMA


def test_column_resolution_ignores_case_and_order(spark):
    raw_df = make_df(spark, generate_edge_case_lines(100))
    reordered_df = raw_df.select(
        *[col(name).alias(name.title()) for name in reversed(RAW_COLUMNS)]
    )
    with temporary_settings(spark, {"spark.sql.caseSensitive": "true"}):
        assert collect_sorted_rows(clean_retail(reordered_df)) == collect_sorted_rows(
            clean_retail(raw_df)
        )


def test_inferred_types_are_accepted(spark):
    raw_df = make_df(spark, [make_raw_line()])
    types = {
        "invoiceno": "int",
        "stockcode": "int",
        "quantity": "string",
        "customerid": "string",
    }
    inferred_df = raw_df.withColumns(
        {name: col(name).cast(dtype) for name, dtype in types.items()}
    )
    assert clean_retail(inferred_df).schema == CLEAN_SCHEMA
    assert collect_sorted_rows(clean_retail(inferred_df)) == collect_sorted_rows(
        clean_retail(raw_df)
    )


def test_applying_rules_individually_matches_clean_retail(spark):
    stepwise_df = raw_df = make_df(spark, generate_edge_case_lines(200))
    for name in RULES:
        stepwise_df = clean_column(stepwise_df, name)
    assert collect_sorted_rows(stepwise_df.select(*RULES)) == collect_sorted_rows(
        clean_retail(raw_df)
    )


def test_default_values_are_configurable(spark):
    raw_df = make_df(
        spark, [make_raw_line(stockcode="SHIP", customerid=None, description="?")]
    )
    repaired_df = raw_df.select(
        repair_stock_code(col("stockcode"), unknown="none"),
        repair_customer_id(col("customerid"), unknown="guest"),
        repair_description(col("description"), default="n/a"),
    )
    assert_rows_equal(repaired_df, [("none", "guest", "n/a")])
