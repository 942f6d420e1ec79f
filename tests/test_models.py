"""Evaluate the models on held-out data and injected errors."""

import math
import random
from collections import Counter, defaultdict
from datetime import datetime
from itertools import permutations

import numpy as np
import pytest
import regex
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    exp,
    inline,
    lit,
    pmod,
    when,
    xxhash64,
)

from tests.odd_tables import write_dataset
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    connect_duckdb,
    make_df,
    make_raw_line,
    collect_sorted_rows,
)
from tillwash import clean_retail
from tillwash.models.anomalies import AnomalyModel
from tillwash.models.format_rules import learn_format_rules
from tillwash.models.prices import PriceModel
from tillwash.models.recommendations import (
    _find_similar_products,
    get_first_purchases,
    recommend,
)
from tillwash.models.segments import (
    RFM_FEATURES,
    compute_customer_features,
    segment_customers,
)
from tillwash.models.stock_codes import suggest_stock_codes
from tillwash.operators import baskets
from tillwash.operators.lookup import LookupTable
from tillwash.plans import learning
from tillwash.plans.sql_parts import CLEANED_LINES, cleaned_subquery
from tillwash.schema import RAW_COLUMNS
from tillwash.sources.tables import description_labels, retail_lines

VALID_PRICE_FILTER = "unitprice > 0 AND isfinite(unitprice)"


def test_junk_classifier_recall_on_held_out_labels(spark, small_dir):
    scores_df = learning.junk_description_classifier(spark, small_dir)
    held_out_df = (
        description_labels(spark, small_dir).dropna().where("label_id % 5 = 0")
    )
    is_correct = (col("is_junk") == col("predicted_junk")).cast("int")
    by_label = held_out_df.join(scores_df, "description").groupBy("is_junk")
    recalls = dict(by_label.agg(avg(is_correct)).collect())
    assert min(recalls[True], recalls[False]) >= 0.95
    assert_matches_sql(
        scores_df.select("description", "row_count"),
        """SELECT description, count(in_use) AS row_count
        FROM (SELECT description, true AS in_use FROM retail_lines
              UNION ALL SELECT description, NULL FROM description_labels)
        WHERE description IS NOT NULL GROUP BY description""",
        small_dir,
    )


def test_held_out_rows_do_not_leak_into_training(spark, tmp_path):
    def fit_and_predict(name, held_out_label, held_out_price):
        examples = {
            1: ("OAK TRAY", False),
            2: ("dented?", True),
            5: ("ELM TRAY", held_out_label),
        }
        data_dir = write_dataset(
            tmp_path / name,
            description_labels=[
                {"label_id": label_id, "description": text, "is_junk": is_junk}
                for label_id, (text, is_junk) in examples.items()
            ],
            retail_lines=[
                make_raw_line(),
                make_raw_line(stockcode="10002", description="ELM BOWL", unitprice=9.0),
                make_raw_line(stockcode="10003", description="", unitprice=4.0),
                make_raw_line(
                    stockcode="10005", description="ELM TRAY", unitprice=held_out_price
                ),
            ],
        )
        estimates_df = learning.price_estimate_model(spark, data_dir).drop(
            "usual_price"
        )
        return learning.junk_description_classifier(spark, data_dir), estimates_df

    for first_df, second_df in zip(
        fit_and_predict("one", True, 1.0), fit_and_predict("other", False, 500.0)
    ):
        assert first_df.dropna().count() == first_df.count()
        assert_rows_equal(first_df, collect_sorted_rows(second_df))


def test_price_model_beats_mean_baseline_on_held_out_products(spark, medium_dir):
    products_pdf = learning.price_estimate_model(spark, medium_dir).toPandas()
    log_price = np.log(products_pdf.usual_price)
    held_out = products_pdf.held_out
    mae = (np.log(products_pdf.estimated_price) - log_price)[held_out].abs().mean()
    assert mae <= 0.5 * (log_price[~held_out].mean() - log_price[held_out]).abs().mean()


def test_price_model_handles_large_vocabulary(spark):
    # Synthetic catalogue of 64,000 products, each with a price determined by one of 8,000 words.
    word_id = col("id") % 8_000
    products_df = spark.range(64_000).select(
        concat(lit("PLAIN W"), word_id).alias("description"),
        exp(pmod(xxhash64(word_id), lit(500)) / 100).alias("usual_price"),
        (xxhash64("id", lit("fold")) % 5 == 0).alias("held_out"),
    )
    estimates_pdf = (
        PriceModel.fit(products_df.where("NOT held_out"))
        .estimate(products_df)
        .toPandas()
    )
    log_price = np.log(estimates_pdf.usual_price)
    held_out = estimates_pdf.held_out
    mae = (np.log(estimates_pdf.estimated_price) - log_price)[held_out].abs().mean()
    assert mae <= 0.3 * (log_price[~held_out].mean() - log_price[held_out]).abs().mean()


def test_median_prices_are_exact_and_estimates_finite_on_edge_cases(spark, odd_dir):
    products_df = learning.price_estimate_model(spark, odd_dir)
    assert all(0 < row.estimated_price < math.inf for row in products_df.collect())
    assert_matches_sql(
        products_df.drop("estimated_price"),
        rf"""SELECT stockcode, first(description ORDER BY uses DESC, description) AS description,
            quantile_disc(unitprice, 0.5) AS usual_price, stockcode[5] IN ('0', '5') AS held_out
        FROM (SELECT *, count(*) OVER (PARTITION BY stockcode, description) AS uses
              FROM retail_lines WHERE regexp_full_match(stockcode, '\d{{5}}[A-Z]?')
                  AND description IS NOT NULL AND {VALID_PRICE_FILTER})
        GROUP BY stockcode""",
        odd_dir,
    )


def test_segments_are_compact_and_ordered_by_revenue(spark, medium_dir):
    customers_pdf = learning.customer_segments(spark, medium_dir).toPandas()
    log_features = np.log1p(customers_pdf[list(RFM_FEATURES)].astype(float))
    scaled = (log_features - log_features.mean()) / log_features.std()
    centroids = scaled.groupby(customers_pdf.segment).mean()
    sq_distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert centroids.revenue.is_monotonic_increasing
    assert (sq_distances.argmin(axis=1) == customers_pdf.segment).mean() >= 0.95
    assert (
        sq_distances[customers_pdf.index, customers_pdf.segment].sum()
        <= 0.5 * (scaled**2).sum().sum()
    )


def test_rfm_features_are_exact_on_edge_cases(spark, odd_dir):
    assert_matches_sql(
        learning.customer_segments(spark, odd_dir).drop("segment"),
        f"""SELECT customerid, (max(max(day)) OVER () - max(day))::INTEGER AS recency_days,
            count(DISTINCT day) AS active_days, sum(quantity * unitprice) AS revenue
        FROM (SELECT *, "timestamp"::DATE AS day FROM {CLEANED_LINES})
        WHERE day IS NOT NULL AND customerid <> '00000' AND quantity > 0 AND {VALID_PRICE_FILTER}
        GROUP BY customerid""",
        odd_dir,
    )


def test_all_segments_are_populated_with_skewed_features(spark):
    features = [(0, 1, 10.0)] * 5_000 + [(30, 2, 50.0)] * 4_000 + [(10, 1, 20.0)] * 100
    features += [(0, 1, 10 + cents / 100) for cents in range(1, 31)]
    customers_df = make_df(
        spark, features, "recency_days int, active_days long, revenue double"
    )
    assert segment_customers(customers_df).select("segment").distinct().count() == 5


def test_identical_customers_share_one_segment(spark):
    cleaned_df = clean_retail(
        make_df(spark, [make_raw_line(customerid=float(n)) for n in range(1, 4)])
    )
    assert_rows_equal(
        segment_customers(compute_customer_features(cleaned_df)).select("segment"),
        [(0,)] * 3,
    )


def test_stock_codes_are_suggested_by_exact_then_fuzzy_match(spark, either_join):
    known = [make_raw_line()] * 8 + [make_raw_line(stockcode="10002")]
    missing = [
        make_raw_line(stockcode=None, description=t)
        for t in (" oak tray", "OAK TARY", "POSTAGE", "?")
    ]
    invalid_price = [
        make_raw_line(unitprice=-2.5),
        make_raw_line(stockcode=None, unitprice=-2.5),
        make_raw_line(unitprice=0.0),
    ]
    assert_rows_equal(
        suggest_stock_codes(
            make_df(
                spark,
                known + missing + [make_raw_line(stockcode="X")] * 2 + invalid_price,
            )
        ),
        [
            ("OAK TRAY", 2, "10001", 0.8),
            (" oak tray", 1, "10001", 0.8),
            ("OAK TARY", 1, "10001", 8 / 13),
            ("POSTAGE", 1, None, None),
        ],
    )


def test_stock_code_recovery_suggests_majority_code(spark, medium_dir):
    with connect_duckdb(medium_dir) as connection:
        lines = cleaned_subquery(f"(FROM retail_lines WHERE {VALID_PRICE_FILTER})")
        rows = connection.sql(f"SELECT description, stockcode FROM {lines}").fetchall()
    codes_by_description = defaultdict(Counter)
    missing_counts = Counter()
    for description, code in rows:
        if code in (None, "00000"):
            missing_counts[description] += description not in ("", "No Description")
        else:
            codes_by_description[description.strip(" ").encode().upper()][code] += 1
    suggestions = learning.stock_code_recovery(spark, medium_dir).collect()
    assert {row.description: row.lost_rows for row in suggestions} == +missing_counts
    for row in suggestions:
        code_counts = codes_by_description[row.description.strip(" ").encode().upper()]
        for code, count in code_counts.items():
            assert count <= 0.5 * code_counts.total() or row.suggested_code == code


def test_anomaly_model_detects_injected_errors(spark, medium_dir):
    bucket = pmod(xxhash64(*RAW_COLUMNS), lit(300))
    valid_filter = "abs(bigint(quantity)) BETWEEN 1 AND 1000 AND unitprice > 0"
    raw_df = retail_lines(spark, medium_dir).where(valid_filter)
    corrupted_df = raw_df.withColumns(
        {
            "planted": when(bucket < 2, "unitprice").when(bucket == 2, "quantity"),
            "unitprice": col("unitprice")
            * when(bucket == 0, 10).when(bucket == 1, 0.1).otherwise(1),
            "quantity": col("quantity") * when(bucket == 2, 1_000).otherwise(1),
        }
    )
    scored_df = AnomalyModel.fit(corrupted_df).score(corrupted_df)
    is_correct = col("planted").eqNullSafe(col("suspect_column")).cast("int")
    recalls = dict(scored_df.groupBy("planted").agg(avg(is_correct)).collect())
    assert recalls["unitprice"] >= 0.95
    assert recalls["quantity"] >= 0.9
    assert recalls[None] >= 0.99


def test_bulk_order_is_anomalous_except_for_wholesalers(spark):
    retail_rows = [
        make_raw_line(quantity=1 + n % 3, customerid=float(100 + n % 20))
        for n in range(400)
    ]
    bulk_rows = [make_raw_line(quantity=400, customerid=7.0)] * 40 + [
        make_raw_line(quantity=400, customerid=100.0)
    ]
    raw_df = make_df(spark, retail_rows + bulk_rows)
    anomalies_df = AnomalyModel.fit(raw_df).score(raw_df).where("anomaly_score >= 0.5")
    assert_rows_equal(
        anomalies_df.select("customerid", "suspect_column"), [(100.0, "quantity")]
    )


def test_unknown_products_are_scored_against_global_baseline(spark):
    known = [
        make_raw_line(stockcode=str(10_001 + n % 9), unitprice=2.0 + n % 9)
        for n in range(90)
    ]
    model = AnomalyModel.fit(make_df(spark, known))
    codes = (None, "SHIP", "99999")
    expected_by_price = {6.0: None, 6_000.0: "unitprice"}
    unknown = [
        make_raw_line(stockcode=code, unitprice=price)
        for code in codes
        for price in expected_by_price
    ]
    assert_rows_equal(
        model.score(make_df(spark, unknown)).select(
            "stockcode", "unitprice", "suspect_column"
        ),
        [(code, *expected) for code in codes for expected in expected_by_price.items()],
    )


def test_edge_case_rows_are_preserved_and_scored_within_bounds(
    spark, unfriendly, odd_dir
):
    scored_df = learning.line_anomaly_scores(spark, odd_dir)
    assert collect_sorted_rows(scored_df.select(*RAW_COLUMNS)) == collect_sorted_rows(
        retail_lines(spark, odd_dir)
    )
    assert scored_df.where("anomaly_score NOT BETWEEN 0 AND 1").count() == 0
    scorable_df = scored_df.where(
        "quantity <> 0 OR (unitprice <> 0 AND abs(unitprice) < double('inf'))"
    )
    assert scorable_df.where("anomaly_score IS NULL").count() == 0


def test_formats_and_repairs_are_learned_for_unseen_code_pattern(spark):
    rng = random.Random(8)
    valid = [
        f"{rng.choice(['AB', 'XY'])}.{rng.randrange(100, 200)}" for _ in range(3_000)
    ]
    malformed = [
        variant
        for code in valid[:9]
        for variant in (code.lower(), f" {code}", f"{code}7")
    ]
    codes = [*valid, *malformed, *["N/A"] * 99, "*", None]
    df = make_df(spark, [(code,) for code in codes], "code string")
    assert_rows_equal(
        learn_format_rules(df, ["code"]).select("pattern", "verdict", "repair"),
        [
            (r"^[A-Z]{2}\.[0-9]{3}$", "format", None),
            (r"^[a-z]{2}\.[0-9]{3}$", "repairable", "uppercase"),
            (r"^ [A-Z]{2}\.[0-9]{3}$", "repairable", "strip_whitespace"),
            (r"^[A-Z]{2}\.[0-9]{4}$", "repairable", "drop_last"),
            (r"^[A-Z]\/[A-Z]$", "special_value", None),
            (r"^\*$", "unexplained", None),
        ],
    )


def test_known_invoice_and_stock_code_formats_are_learned(spark, medium_dir):
    rules = learning.format_rule_learning(spark, medium_dir).collect()
    assert all(regex.search(rule.pattern, rule.example) for rule in rules)
    assert {
        (rule.column_name, rule.pattern) for rule in rules if rule.verdict == "format"
    } == {
        ("invoiceno", "^[0-9]{6}$"),
        ("invoiceno", "^C[0-9]{6}$"),
        ("stockcode", "^[0-9]{5}$"),
        ("stockcode", "^[0-9]{5}[A-Z]$"),
    }


def test_dominant_letter_becomes_literal_and_fullwidth_digits_share_pattern(spark):
    codes = [f"C{100 + n % 50}" for n in range(1_000)] + [
        "A101",
        "c102",
        "C１０３",
        "C１２４",
    ]
    df = make_df(spark, [(code,) for code in codes], "code string")
    assert_rows_equal(
        learn_format_rules(df, ["code"]).select("pattern", "verdict", "repair"),
        [
            ("^C[0-9]{3}$", "format", None),
            ("^[A-Z][0-9]{3}$", "unexplained", None),
            ("^[a-z][0-9]{3}$", "repairable", "uppercase"),
            (r"^[A-Z]\p{Nd}{3}$", "repairable", "ascii_digits"),
        ],
    )


def test_recommendations_combine_similar_and_popular_products(spark, either_join):
    def make_purchases(customer, day, *codes):
        invoice_fields = {
            "customerid": float(customer),
            "invoicedate": f"3/{day}/2024 9:00",
        }
        return [make_raw_line(stockcode=str(code), **invoice_fields) for code in codes]

    popular = [str(code) for code in range(10_001, 10_007)]
    rows = [
        row for customer in range(1, 6) for row in make_purchases(customer, 1, *popular)
    ]
    rows += (
        make_purchases(1, 2, 20_001, 20_002)
        + make_purchases(2, 2, 20_001, 20_002)
        + make_purchases(9, 2, 20_001) * 2
    )
    recommendations_df = recommend(get_first_purchases(make_df(spark, rows)), count=5)
    assert_rows_equal(
        recommendations_df.where("customerid IN ('1', '3', '9')").drop("score"),
        [
            *[("3", 1, "20001"), ("3", 2, "20002")],
            *[("9", *ranked) for ranked in enumerate([*popular[:4], "20002"], start=1)],
        ],
    )


@pytest.mark.parametrize("lane_baskets", [baskets.LANE_BASKETS, 3])
def test_product_similarity_counts_every_pair_in_an_invoice(
    spark, unfriendly, monkeypatch, lane_baskets
):
    monkeypatch.setattr(baskets, "LANE_BASKETS", lane_baskets)
    rng = random.Random(5)
    codes = [str(code) for code in range(10_000, 10_260)]
    invoices = [rng.sample(codes[:40], rng.randint(1, 12)) for _ in range(60)]
    invoices += [*invoices[:5], codes[:230], codes[10:]]
    buyer_counts = Counter(code for invoice in invoices for code in invoice)
    pair_counts = Counter(
        pair for invoice in invoices for pair in permutations(invoice, 2)
    )
    candidates_by_code = defaultdict(list)
    for (code, other), count in pair_counts.items():
        if count >= 2:
            candidates_by_code[code].append(
                (-count / math.sqrt(buyer_counts[code] * buyer_counts[other]), other)
            )

    day = datetime(2024, 3, 1)
    rows = [
        (str(buyer), code, day)
        for buyer, invoice in enumerate(invoices)
        for code in invoice
    ]
    similar_df = _find_similar_products(
        make_df(
            spark, rows, "customerid string, stockcode string, timestamp timestamp"
        ),
        LookupTable(
            make_df(spark, buyer_counts.items(), "stockcode string, buyers long"),
            ["stockcode"],
        ),
    )
    assert_rows_equal(
        similar_df.select("stockcode", inline("companions")),
        [
            (code, other, -neg_score)
            for code, candidates in candidates_by_code.items()
            for neg_score, other in sorted(candidates)[:3]
        ],
    )


def test_recommendations_are_comparable_to_popularity_baseline_on_holdout(
    spark, medium_dir
):
    with connect_duckdb(medium_dir) as connection:
        purchases = connection.sql(
            f"""SELECT customerid, stockcode, min("timestamp") >= '2024-12-01'
            FROM {cleaned_subquery("(FROM retail_lines WHERE quantity > 0)")}
            WHERE "timestamp" IS NOT NULL AND customerid <> '00000' AND stockcode <> '00000'
            GROUP BY 1, 2"""
        ).fetchall()
    held_out = {
        (customer, code) for customer, code, is_held_out in purchases if is_held_out
    }
    train = {purchase[:2] for purchase in purchases} - held_out
    buyer_counts = Counter(code for _, code in train)
    ranking = sorted(buyer_counts, key=lambda code: (-buyer_counts[code], code))
    baseline = {
        (customer, code)
        for customer in {customer for customer, _ in train}
        for code in [code for code in ranking if (customer, code) not in train][:10]
    }
    rows = learning.product_recommendations(spark, medium_dir).collect()
    recommendations = {(row.customerid, row.stockcode) for row in rows}
    assert Counter(row.customerid for row in rows) == Counter(
        customer for customer, _ in baseline
    )
    assert len(recommendations) == len(rows) and not recommendations & train
    assert len(recommendations & held_out) >= 0.75 * len(baseline & held_out)
    assert len(recommendations - baseline) >= 0.1 * len(recommendations)
