"""Test that all pairs in a basket are counted and tasks emit only each product's top-k pairs."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql.functions import greatest, least

from tests.support import assert_rows_equal, make_df
from tillwash.operators import baskets, pair_counts
from tillwash.session import temporary_settings


@pytest.mark.parametrize("lane_baskets", [baskets.LANE_BASKETS, 25])
def test_keeps_top_k_pairs_including_ties(spark, unfriendly, monkeypatch, lane_baskets):
    monkeypatch.setattr(baskets, "LANE_BASKETS", lane_baskets)
    monkeypatch.setattr(pair_counts, "_HELD_PAIRS", 60)
    rng = random.Random(2)
    codes = [str(code) for code in range(10_000, 10_060)]
    invoices = [sorted(rng.sample(codes, rng.randint(1, 15))) for _ in range(150)]
    invoices += invoices[:20]
    item_counts = Counter(code for invoice in invoices for code in invoice)
    candidates_by_code = defaultdict(list)
    for (a, b), count in Counter(
        p for invoice in invoices for p in combinations(invoice, 2)
    ).items():
        for code in (a, b) if count >= 2 else ():
            candidates_by_code[code].append(
                (-count / math.sqrt(item_counts[a] * item_counts[b]), (a, b, count))
            )
    expected = {
        pair
        for candidates in candidates_by_code.values()
        for neg_score, pair in candidates
        if neg_score <= sorted(candidates)[:3][-1][0]
    }

    rows = [
        (invoice_id, code)
        for invoice_id, invoice in enumerate(invoices)
        for code in invoice
    ]
    items_df = make_df(spark, rows, "invoice long, stockcode string")
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    ):
        pairs_df = baskets.find_frequent_pairs(
            items_df, ["invoice"], min_count=2, strongest=3
        )
        pair_cols = least("stockcode", "other"), greatest("stockcode", "other")
        assert_rows_equal(pairs_df.select(*pair_cols, "basket_count"), expected)


def test_empty_input_returns_no_pairs(spark):
    items_df = make_df(spark, [], "invoice long, stockcode string")
    assert (
        baskets.find_frequent_pairs(
            items_df, ["invoice"], min_count=2, strongest=3
        ).collect()
        == []
    )
