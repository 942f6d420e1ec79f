"""Test the generic operators against brute-force references on synthetic data with skewed keys."""

import random
from collections import defaultdict
from datetime import datetime, timedelta
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    lit,
    repeat,
    spark_partition_id,
    struct,
    when,
)

from tests.support import assert_rows_equal, make_df, get_physical_plan
from tillwash.operators.as_of import as_of_join
from tillwash.operators.components import label_components, build_edges_by_shared_key
from tillwash.operators.lookup import LookupTable, lookup
from tillwash.operators.near_links import build_fuzzy_match_edges
from tillwash.operators.near_text import build_edit_patterns
from tillwash.operators.quantiles import (
    count_values,
    discrete_quantile,
    quartiles,
    rank_values,
)
from tillwash.session import temporary_settings


def test_lookup_preserves_all_rows_and_matches_null_keys(spark, either_join):
    keys = ["hot"] * 50 + [None] * 20 + ["cold", "absent"]
    values = {"hot": 1, None: 2, "cold": 3, "unused": 4}
    df = make_df(spark, [(key,) for key in keys], "key string")
    joined = lookup(
        df, make_df(spark, values.items(), "key string, value int"), ["key"]
    )
    assert_rows_equal(joined, [(key, values.get(key)) for key in keys])


def test_lookup_handles_empty_input(spark, either_join):
    assert lookup(spark.range(5).filter("id < 0"), spark.range(5), ["id"]).count() == 0


def test_lookup_broadcasts_only_when_measured_size_is_below_threshold(spark):
    def make_lookup_table(width):
        texts = array(struct(repeat(lit("x"), width).alias("text")))
        return LookupTable(spark.range(100).withColumn("texts", texts), ["id"])

    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "64KB"}):
        assert make_lookup_table(10).fits_broadcast
        assert not make_lookup_table(1_000).fits_broadcast
        assert "hashpartitioning" not in get_physical_plan(
            make_lookup_table(10).attach_to(spark.range(10**6))
        )


def test_lookup_filters_rows_and_preserves_input_columns(spark, either_join):
    df = make_df(
        spark, [(1, 7, 8), (2, 7, 8), (None, 7, 8)], "key int, _KEY_key int, `a.b` int"
    )
    table = LookupTable(make_df(spark, [(1,), (None,)], "key int"), ["key"])
    assert table.attach_to(df).columns == df.columns
    assert_rows_equal(table.matched(df), [(1, 7, 8), (None, 7, 8)])
    assert_rows_equal(table.unmatched(df), [(2, 7, 8)])
    assert_rows_equal(table.unmatched(df, on=[col("key") - 1]), [(1, 7, 8)])


@pytest.mark.parametrize("copies", [False, True], ids=["hot key", "exact copies"])
def test_lookup_scans_input_once_and_splits_skewed_key_across_tasks(
    spark, unfriendly, copies
):
    key = when(col("id") % 2 == 0, 0).otherwise(col("id"))
    detail = key if copies else col("id")
    df = spark.range(80_000, numPartitions=16).select(
        key.alias("key"), detail.alias("detail")
    )
    lookup_df = (
        spark.range(80_000)
        .groupBy(col("id").alias("key"))
        .agg(F.max("id").alias("value"))
    )
    # Lower the AQE skew join thresholds so that Spark splits partitions at this data size.
    skew_settings = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.shuffle.partitions": "64",
    }
    with temporary_settings(spark, skew_settings):
        joined = lookup(df, lookup_df, ["key"]).withColumn("task", spark_partition_id())
        assert get_physical_plan(joined).count("Range (") == 1
        task_stats = joined.groupBy("task").agg(
            count_if(col("value") == col("key")), F.max("detail")
        )
        sizes = [size for _, size, _ in task_stats.collect()]
    assert sum(sizes) == 80_000
    assert max(sizes) < 0.25 * 80_000


def test_quantiles_match_numpy(spark, unfriendly):
    rng = random.Random(3)
    groups = {
        "spans all tasks": [rng.lognormvariate(0, 2) for _ in range(3_000)],
        "mostly one value": [1.0] * 500
        + [float(rng.randint(-9, 9)) for _ in range(301)],
        "single": [7.0],
        None: [1.0, 2.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    counts = count_values(make_df(spark, rows, "key string, value double"), ["key"])
    ranked = rank_values(counts, ["key"])
    assert_rows_equal(
        quartiles(ranked, ["key"]),
        [
            (key, len(v), *np.quantile(v, [0.25, 0.5, 0.75]).tolist())
            for key, v in groups.items()
        ],
    )
    assert_rows_equal(
        ranked.groupBy("key").agg(discrete_quantile(0.25)),
        [
            (key, float(np.quantile(v, 0.25, method="inverted_cdf")))
            for key, v in groups.items()
        ],
    )


def test_as_of_join_matches_brute_force(spark, either_join):
    rng = random.Random(4)

    def random_timestamp():
        return datetime(1969, 9, 1) + timedelta(days=rng.randrange(0, 400, 3))

    events = [
        (key, random_timestamp(), rng.randrange(9))
        for key in ["busy"] * 200 + ["quiet"] * 3
    ]
    rows = [
        (rng.choice(["busy", "quiet", "absent", None]), random_timestamp())
        for _ in range(300)
    ]
    rows += [("busy", None), *rows[:10]]

    def find_latest_event(key, as_of):
        candidates = [
            event[1:]
            for event in events
            if event[0] == key and as_of and event[1] <= as_of
        ]
        return max(candidates, default=(None, None))

    joined = as_of_join(
        make_df(spark, rows, "key string, timestamp timestamp"),
        make_df(spark, events, "key string, timestamp timestamp, value int"),
        ["key"],
    )
    assert_rows_equal(
        joined.select("key", "timestamp", "match.*"),
        [(*r, *find_latest_event(*r)) for r in rows],
    )


def group_by_key(pairs):
    groups = defaultdict(set)
    for member, key in pairs:
        groups[key].add(member)
    return {frozenset(group) for group in groups.values()}


def test_connected_components_match_union_find(spark, either_join):
    rng = random.Random(5)
    edges = [(rng.randrange(200), rng.randrange(200)) for _ in range(130)]
    labels = {node: node for node in range(200)}
    for a, b in edges:
        labels = {
            node: labels[a] if label == labels[b] else label
            for node, label in labels.items()
        }
    components = label_components(
        spark.range(200).toDF("node"), make_df(spark, edges, "a long, b long")
    )
    assert group_by_key(components.collect()) == group_by_key(labels.items())


def test_connected_components_handle_long_chains(spark):
    nodes = spark.range(20_000).toDF("node")
    edges = nodes.filter("node >= 2").selectExpr("node AS a", "node - 2 AS b")
    sizes = label_components(nodes, edges).groupBy("component").count().select("count")
    assert_rows_equal(sizes, [(10_000,), (10_000,)])


def test_shared_key_edges_form_star_graph(spark):
    members = spark.range(1_000).select(
        col("id").alias("node"), lit("same").alias("key")
    )
    assert_rows_equal(
        build_edges_by_shared_key(members, ["key"]),
        [(node, 0) for node in range(1, 1_000)],
    )


def edit_distance(left, right):
    costs = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_costs, costs = costs, [i]
        for j, right_char in enumerate(right):
            substitution = prev_costs[j] + (left_char != right_char)
            costs.append(min(substitution, prev_costs[j + 1] + 1, costs[j] + 1))
    return costs[-1]


def generate_typo_variants(rng, text, count):
    """Return the text and up to ``count`` random variants with one to three edits."""
    variants = {text}
    for _ in range(count):
        variant = text
        for _ in range(rng.randint(1, 3)):
            pos = rng.randint(0, len(variant))
            char = rng.choice(["", "a", "b", "x"])
            variant = variant[:pos] + char + variant[pos + rng.randint(0, 1) :]
        variants.add(variant)
    return sorted(variants)


def pairs_sharing_a_pattern(spark, texts):
    rows = [(node, scope, text) for node, (scope, text) in enumerate(texts)]
    patterns = build_edit_patterns(
        make_df(spark, rows, "node long, scope int, text string")
    ).collect()
    return {
        pair
        for group in group_by_key(patterns)
        for pair in combinations(sorted(group), 2)
    }


def test_edit_patterns_find_exactly_the_pairs_within_two_edits(spark):
    rng = random.Random(6)
    words = [
        "".join(chars) for size in range(7) for chars in product("aé😀", repeat=size)
    ]
    # Two-text scopes branch only where the pair diverges; the dense scope branches throughout.
    texts = [
        (scope, text)
        for scope in range(1, 3_000)
        for text in rng.sample(words[:364], 2)
    ]
    texts += [(0, text) for text in {"", *rng.sample(words, 150)}]
    for scope in range(-300, 0):
        texts += [
            (scope, text)
            for text in generate_typo_variants(rng, "abcabcabca", count=12)
        ]
    scopes = group_by_key((node, scope) for node, (scope, _) in enumerate(texts))
    expected_pairs = {
        (a, b)
        for scope in scopes
        for a, b in combinations(sorted(scope), 2)
        if edit_distance(texts[a][1], texts[b][1]) <= 2
    }
    assert pairs_sharing_a_pattern(spark, texts) == expected_pairs


def test_edit_patterns_do_not_truncate_long_texts(spark):
    long_text = "".join(random.Random(7).choices("ABCDEFGH ", k=3_000))
    texts = [
        long_text,
        "x" + long_text + "y",
        long_text[:-3] + "zzz",
        long_text[:1_500] + long_text[1_502:],
    ]
    assert pairs_sharing_a_pattern(spark, [(0, text) for text in texts]) == {
        (0, 1),
        (0, 3),
    }


def test_edit_pattern_count_is_bounded_for_many_variants_of_long_text(spark):
    long_text = "".join(random.Random(7).choices("ABCDEFGH ", k=1_000))
    rows = [
        (pos, 0, long_text[:pos] + "x" + long_text[pos + 1 :])
        for pos in range(0, 1_000, 5)
    ]
    patterns = build_edit_patterns(
        make_df(spark, rows, "node long, scope int, text string")
    )
    assert patterns.count() / len(rows) < 10 * len(rows)


@pytest.mark.parametrize("max_block", [1_000, 4], ids=["sparse", "dense"])
def test_fuzzy_match_edges_yield_same_components_as_brute_force(spark, max_block):
    rng = random.Random(8)
    words = [
        "".join(chars) for size in range(6) for chars in product("aé😀", repeat=size)
    ]
    scopes = [rng.sample(words, 2) for _ in range(2_000)]
    scopes += [
        generate_typo_variants(rng, "abcdé😀ghijklm"[: n % 14], count=8)
        for n in range(400)
    ]
    scopes.append(
        generate_typo_variants(rng, "".join(rng.choices("abc", k=300)), count=5)
    )
    rows = [
        ((scope, text), scope, text)
        for scope, texts in enumerate(scopes)
        for text in texts
    ]
    texts = make_df(
        spark, rows, "node struct<scope int, text string>, scope int, text string"
    )

    def find_components(edges):
        groups = {node: frozenset([node]) for node, _, _ in rows}
        for left, right in edges:
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
        return set(groups.values())

    reference_edges = [
        ((scope, left), (scope, right))
        for scope, scope_texts in enumerate(scopes)
        for left, right in combinations(scope_texts, 2)
        if edit_distance(left, right) <= 2
    ]
    assert find_components(
        build_fuzzy_match_edges(texts, max_block).collect()
    ) == find_components(reference_edges)
