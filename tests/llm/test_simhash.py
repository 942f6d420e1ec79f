"""Test SimHash fingerprints, bit-sliced Hamming search and clustering against Python references."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import collect_list, lit

from tests.llm.corpus import TEXT_SCHEMA, edge_case_texts, generate_text, read_table
from tests.support import assert_rows_equal, make_df, get_physical_plan
from tillwash.llm import queries
from tillwash.llm.bit_planes import find_hamming_pairs
from tillwash.llm.simhash import (
    drop_near_duplicates,
    cluster_fingerprints,
    near_duplicate_groups,
)


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [
        words[i : i + 3] for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def to_signed_int64(value: int) -> int:
    return value - 2**64 * (value >> 63)


def reference_groups(values: set[int], radius: int) -> set[frozenset]:
    groups = {value: frozenset([value]) for value in values}
    for left, right in combinations(values, 2):
        if (left ^ right).bit_count() <= radius and groups[left] is not groups[right]:
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return set(groups.values())


def expected_rows(rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    for group in reference_groups({value for _, value in fingerprints}, 2):
        members = [(doc_id, value) for doc_id, value in fingerprints if value in group]
        canonical_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        yield from ((*member, canonical_id) for member in members)


def generate_nearby_fingerprints(
    rng: random.Random, centre: int, count: int, flips: int
) -> list[int]:
    return [
        centre ^ sum(1 << b for b in rng.sample(range(64), flips)) for _ in range(count)
    ]


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7])
def test_hamming_pairs_match_brute_force(radius):
    rng = random.Random(radius)
    centre = rng.getrandbits(64)
    values = [
        value
        for flips in (0, 1, 2, 3, 5, 32)
        for value in generate_nearby_fingerprints(rng, centre, 50, flips)
    ]
    rng.shuffle(values)
    bucket_ends = np.repeat([1, 64, 193, 300], [1, 63, 129, 107])
    batches = find_hamming_pairs(np.array(values, np.uint64), bucket_ends, radius)
    assert sorted(pair for batch in batches for pair in zip(*batch)) == [
        (i, j)
        for i, j in combinations(range(300), 2)
        if j < bucket_ends[i] and (values[i] ^ values[j]).bit_count() <= radius
    ]


def test_splitting_oversized_buckets_preserves_clusters(spark, either_join):
    rng = random.Random(7)
    centre = rng.getrandbits(64)
    chain = [(1 << 2 * steps) - 1 for steps in range(33)]
    values = {
        *chain,
        *generate_nearby_fingerprints(rng, centre, 300, 3),
        *generate_nearby_fingerprints(rng, centre, 100, 30),
    }
    nodes = make_df(spark, [(to_signed_int64(value),) for value in values], "node long")
    labelled = cluster_fingerprints(nodes, 2, max_bucket=20)
    clusters = labelled.groupBy("component").agg(collect_list("node")).collect()
    assert {
        frozenset(n % 2**64 for n in members) for _, members in clusters
    } == reference_groups(values, 2)


def test_handles_edge_case_rows_and_column_name_collisions(spark, unfriendly):
    texts = edge_case_texts()
    rows = [
        *enumerate(texts),
        (20, texts[-1].upper() + " more"),
        (3, "a"),
        (3, "same id"),
    ]
    rows += [(None, "two\x0bWORDS"), (None, "only here")]
    docs = make_df(spark, rows, TEXT_SCHEMA).withColumns(
        {
            name: lit("own")
            for name in ("node", "id", "rank", "row_key", "component", "a.b")
        }
    )
    assert_rows_equal(
        near_duplicate_groups(docs),
        [
            (doc_id, to_signed_int64(value), canonical_id)
            for doc_id, value, canonical_id in expected_rows(rows)
        ],
    )
    retained_rows = [rows[i] for i in (0, 3, 4, 5, 6, 7, 9, 12, 14)]
    assert_rows_equal(
        drop_near_duplicates(docs), [(*row, *["own"] * 6) for row in retained_rows]
    )


def test_partially_deduplicates_before_shuffle(spark, unfriendly):
    rows = [
        (None, generate_text(30, 1)),
        (2, generate_text(30, 2)),
        (3, generate_text(30, 3)),
    ]
    docs = make_df(spark, rows[:2] * 500 + rows, TEXT_SCHEMA).withColumn(
        "copy", lit("own")
    )
    deduplicated = drop_near_duplicates(docs)
    assert re.search(
        r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial",
        get_physical_plan(deduplicated),
    )
    assert_rows_equal(deduplicated, [(*row, "own") for row in rows])


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(make_df(spark, [], TEXT_SCHEMA)).collect() == []
    assert drop_near_duplicates(make_df(spark, [], TEXT_SCHEMA)).collect() == []


def test_simhash_groups_query_matches_reference(spark, medium_dir):
    rows = [(doc["doc_id"], doc["text"]) for doc in read_table(medium_dir, "documents")]
    assert_rows_equal(
        queries.simhash_groups(spark, medium_dir),
        [
            (doc_id, f"{value:016x}", canonical_id)
            for doc_id, value, canonical_id in expected_rows(rows)
        ],
    )
