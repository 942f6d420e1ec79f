"""Tests for sampled range boundaries and sharding: balance, contiguous slots and partition invariance."""

import random
import zlib
from bisect import bisect_right
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, lit, when

from tests.llm.corpus import TEXT_SCHEMA, edge_case_texts, generate_text, read_table
from tests.support import (
    assert_rows_equal,
    make_df,
    get_physical_plan,
    collect_sorted_rows,
)
from tillwash.llm import queries
from tillwash.llm.key_ranges import compute_balanced_ranges, hex_key, range_index
from tillwash.llm.sharding import assign_shards, write_shards


def assert_valid_shards(rows, num_shards, tolerance=0.04):
    rows_by_shard = defaultdict(list)
    for row in rows:
        rows_by_shard[row["shard"]].append(row)
    mean_size = sum(row["size"] for row in rows) / num_shards
    max_deviation = max(tolerance * mean_size, *[row["size"] for row in rows])
    assert set(rows_by_shard) <= set(range(num_shards))
    for shard in range(num_shards):
        assert sorted(row["slot"] for row in rows_by_shard[shard]) == list(
            range(len(rows_by_shard[shard]))
        )
        assert (
            abs(sum(row["size"] for row in rows_by_shard[shard]) - mean_size)
            <= max_deviation
        )


def test_hex_keys_preserve_numeric_order_and_map_to_correct_range(spark):
    numbers = [-(2**63), -17, -1, 0, 9, 10, 255, 2**63 - 1]
    keys = [f"{number + 2**63:016X}" for number in numbers]
    key, boundaries = hex_key(col("n")), keys[1:6]
    numbers_df = make_df(spark, [(number,) for number in numbers], "n long")
    assert_rows_equal(
        numbers_df.select(key, range_index(key, boundaries)),
        [(key, bisect_right(boundaries, key)) for key in keys],
    )


def test_splits_oversized_ranges_until_within_limit_or_single_key(spark):
    size = when(col("id") == 77, 50_000).otherwise(col("id") % 20 + 1)
    keys = spark.range(10_000).select(
        hex_key(col("id")).alias("key"), size.alias("size")
    )
    ranges = compute_balanced_ranges(keys, min_ranges=2, range_bytes=500)
    assert sum(key_range.rows for key_range in ranges) == 10_000
    assert [key_range.rows for key_range in ranges if key_range.size > 1_000] == [1]
    assert all(left.last < right.first for left, right in zip(ranges, ranges[1:]))


def test_splits_only_oversized_duplicate_groups_across_shards(spark, unfriendly):
    rng = random.Random(5)
    texts = [generate_text(rng.randint(1, 30), seed // 2) for seed in range(4_000)]
    texts += texts[:500] + ["the hot text " * 8] * 2_500
    docs = make_df(spark, enumerate(texts), TEXT_SCHEMA)
    sharded_df = assign_shards(docs, 6)
    rows = sharded_df.collect()
    assert_valid_shards(rows, 6)
    shards_by_text = defaultdict(set)
    for row in rows:
        shards_by_text[row["text"]].add(row["shard"])
    assert [text for text, shards in shards_by_text.items() if len(shards) > 1] == [
        texts[-1]
    ]
    assert collect_sorted_rows(
        assign_shards(docs.repartition(7), 6)
    ) == collect_sorted_rows(sharded_df)


@pytest.mark.parametrize(
    "repeated", [(7, "one row, again and again " * 4), (None, None)]
)
def test_splits_oversized_group_with_identical_id_and_text(spark, unfriendly, repeated):
    rows = [(n, generate_text(2, n)) for n in range(2_000)] + [repeated] * 2_000
    docs = make_df(
        spark, [(*row, i) for i, row in enumerate(rows)], f"{TEXT_SCHEMA}, key long"
    )
    sharded_rows = assign_shards(docs, 12).collect()
    assert_valid_shards(sharded_rows, 12)
    assert [row[:2] for row in sorted(sharded_rows, key=lambda row: row["key"])] == rows
    assert len({row["shard"] for row in sharded_rows if row[:2] == repeated}) > 2


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [*enumerate(edge_case_texts()), (None, "no id"), (None, "no id"), (3, "a")]
    docs = make_df(spark, rows, TEXT_SCHEMA).withColumns(
        {"key": lit("own"), "Range": lit("own"), "slot": lit("replaced")}
    )
    sharded_df = assign_shards(docs, 24)
    assert_valid_shards(sharded_df.collect(), 24)
    expected = [(*row, "own", "own", len((row[1] or "").encode()) + 8) for row in rows]
    assert_rows_equal(sharded_df.drop("shard", "slot"), expected)


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(make_df(spark, [], TEXT_SCHEMA), 3).collect() == []


def test_shards_round_trip_through_parquet(spark, tmp_path):
    sharded_df = assign_shards(
        make_df(spark, [(n, generate_text(9, n)) for n in range(200)], TEXT_SCHEMA), 3
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    reloaded_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_sorted_rows(
        reloaded_df.select(sharded_df.columns)
    ) == collect_sorted_rows(sharded_df)


def test_corpus_is_sharded_evenly_with_single_shuffle(spark, medium_dir):
    result = queries.document_shards(spark, medium_dir)
    assert get_physical_plan(result).count("Exchange") == 1
    rows = result.collect()
    assert_valid_shards(rows, 24)
    texts = {
        doc["doc_id"]: doc["text"].encode()
        for doc in read_table(medium_dir, "documents")
    }
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "bytes")
        for doc_id, text in texts.items()
    ]
    assert sorted(row[:4] for row in rows) == sorted(expected)
