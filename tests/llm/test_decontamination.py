"""Tests for benchmark leak detection, checked against exact all-pairs containment."""

import random

from pyspark.sql.functions import lit

from tests.llm.corpus import (
    SCHEMAS,
    TEXT_SCHEMA,
    edge_case_texts,
    generate_text,
    write_corpus,
)
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    make_df,
    get_physical_plan,
)
from tillwash.llm import queries
from tillwash.llm.decontamination import drop_contaminated_docs, find_leaks

BENCHMARK_SCHEMA = SCHEMAS["benchmark"]


def numbered_words(count: int) -> str:
    return " ".join(f"w{number}" for number in range(count))


def test_threshold_is_exact_for_leaks_at_end_of_long_document(spark):
    filler = generate_text(30_000, 1)
    docs = [
        (count, f"{filler} {numbered_words(count).upper()}!") for count in (15, 16, 19)
    ]
    docs.append((1, f"{numbered_words(10)} " * 20))
    leaks = find_leaks(
        make_df(spark, docs, TEXT_SCHEMA),
        make_df(spark, [(7, numbered_words(19))], BENCHMARK_SCHEMA),
    )
    assert_rows_equal(leaks, [(16, 7, 15, 12, 0.8), (19, 7, 15, 15, 1.0)])


def test_partial_leaks_match_brute_force_across_item_sizes(spark, unfriendly, tmp_path):
    # Synthetic benchmark questions that share a prompt, copied into documents with a few words replaced.
    rng = random.Random(2)
    prompt = "which of the following is true"
    sizes = [0, 1, 3, 6, 7, 14, 15, 30, 31, 62, 63, 200, 500]
    items = [(size, f"{prompt} {generate_text(size, size)}") for size in sizes]
    docs = []
    for doc_id in range(400):
        words = rng.choice(items)[1].split()
        for _ in range(rng.randint(0, 1 + len(words) // 15)):
            words[rng.randrange(len(words))] = "changed"
        docs.append(
            (doc_id, f"{generate_text(50, 1_000 + doc_id)}\n{', '.join(words)}")
        )
    corpus_dir = write_corpus(tmp_path, documents=docs, benchmark=items)
    assert_matches_sql(
        queries.benchmark_leaks(spark, corpus_dir),
        queries.BENCHMARK_LEAKS_SQL,
        corpus_dir,
    )


def test_short_items_are_found_anywhere_in_longer_texts(spark, tmp_path):
    items = [(size, numbered_words(size)) for size in range(1, 6)]
    templates = {
        10: "{} ends with other words",
        20: "it has {} in the middle",
        30: "at the end is {}",
    }
    docs = [
        (base + size, template.format(item))
        for base, template in templates.items()
        for size, item in items
    ]
    expected = [
        (doc_id, size, 1, 1, 1.0)
        for doc_id, _ in docs
        for size in range(1, doc_id % 10 + 1)
    ]
    corpus_dir = write_corpus(
        tmp_path, documents=[*docs, (0, "w00 w1 w2 w3 w4")], benchmark=items
    )
    leaks = queries.benchmark_leaks(spark, corpus_dir)
    assert_rows_equal(leaks, expected)
    assert_matches_sql(leaks, queries.BENCHMARK_LEAKS_SQL, corpus_dir)


def test_handles_edge_case_rows_and_column_name_collisions(spark, either_join):
    item = numbered_words(9)
    items = [(1, item), (1, item), (None, "TWO words"), (2, None), (3, "?")]
    benchmark = make_df(spark, items, BENCHMARK_SCHEMA)
    clean_rows = [row for row in enumerate(edge_case_texts()) if row[0] != 4]
    clean_rows += [(None, "two more words"), (30, "shares an id"), (30, "shares an id")]
    contaminated_rows = [(4, "Two words"), (30, item), (30, item), (None, item)]
    contaminated_rows.append((None, "two words and more"))
    docs = make_df(spark, clean_rows + contaminated_rows, TEXT_SCHEMA).withColumns(
        {name: lit("own") for name in ("key", "id", "hash", "item_id", "_key_id")}
    )
    assert_rows_equal(
        find_leaks(docs, benchmark),
        [
            (4, None, 1, 1, 1.0),
            (30, 1, 5, 5, 1.0),
            (None, 1, 5, 5, 1.0),
            (None, None, 1, 1, 1.0),
        ],
    )
    assert_rows_equal(
        drop_contaminated_docs(docs, benchmark),
        [(*row, *["own"] * 5) for row in clean_rows],
    )


def test_handles_empty_tables(spark):
    rows = [(1, numbered_words(9))]
    assert (
        find_leaks(
            make_df(spark, [], TEXT_SCHEMA), make_df(spark, rows, BENCHMARK_SCHEMA)
        ).collect()
        == []
    )
    assert_rows_equal(
        drop_contaminated_docs(
            make_df(spark, rows, TEXT_SCHEMA), make_df(spark, [], BENCHMARK_SCHEMA)
        ),
        rows,
    )


def test_corpus_leaks_match_reference_sql_without_python_udfs(spark, medium_dir):
    leaks = queries.benchmark_leaks(spark, medium_dir)
    assert "Python" not in get_physical_plan(leaks)
    assert leaks.count() > 0
    assert_matches_sql(leaks, queries.BENCHMARK_LEAKS_SQL, medium_dir)
