"""Test URL parsing, rules and path templates on synthetic sites against hand-computed values."""

from urllib.parse import urlsplit

from pyspark.sql.functions import col, lit, substring_index

from tests.llm.corpus import read_table
from tests.support import assert_rows_equal, make_df, get_physical_plan
from tillwash.llm import queries
from tillwash.llm.path_templates import TreeSettings, normalize_path
from tillwash.llm.url_filters import (
    ALLOW,
    BLOCK,
    UrlRule,
    classify_urls,
    contains_spam_words,
)

LABELLED_SCHEMA = "page_id long, url string, is_bad boolean"


def run_url_filters(spark, labelled_urls, rules=(), **settings):
    pages = make_df(
        spark, [(n, *row) for n, row in enumerate(labelled_urls)], LABELLED_SCHEMA
    )
    return classify_urls(pages, rules, col("is_bad"), TreeSettings(**settings))


def test_parses_urls_and_applies_longest_matching_rule(spark):
    cases = {
        "http://A.Example.NET/en/X?q=/de/": (
            "a.example.net",
            "/en/X",
            "example.net/en/",
            ALLOW,
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", BLOCK),
        "x://net/#://org/fr/": ("net", "/", "net/", BLOCK),
        "https://example.com/de/1#top": (
            "example.com",
            "/de/1",
            "example.com/de/",
            BLOCK,
        ),
        "https://example.com/de": ("example.com", "/de", None, ALLOW),
        "https://É.org/fr/\n1": ("É.org", "/fr/\n1", "org/fr/", ALLOW),
        "https://planet/": ("planet", "/", None, ALLOW),
        "https://a.net:80/": ("a.net:80", "/", None, ALLOW),
        "https://a.net?next=/": ("a.net", "", None, ALLOW),
        "a.net/en/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    classified = run_url_filters(
        spark, [(url, None) for url in cases], queries.URL_RULES
    )
    assert_rows_equal(
        classified.select("page_id", "host", "path", "rule", "verdict"),
        [(page_id, *expected) for page_id, expected in enumerate(cases.values())],
    )


def test_normalize_path_replaces_numbers_and_ids_with_placeholders(spark):
    paths = [
        "/2024/p17.html",
        "/u/123e4567-e89b-12d3-a456-426614174000/",
        "/0123456789ABCDEF",
        "",
    ]
    normalized = make_df(spark, [(path,) for path in paths], "p string").select(
        normalize_path(col("p"))
    )
    assert_rows_equal(normalized, [("{n}/p{n}.html",), ("u/{id}/",), ("{id}",), ("",)])


def test_templates_isolate_spam_branch_and_merge_similar_branches(spark, either_join):
    urls = [
        (f"http://h.org/{topic}/{n}", n == 0) for topic in "abcdef" for n in range(10)
    ]
    urls += [(f"http://h.org/ads/{n}", n > 0) for n in range(10)]
    urls += [("http://h.org/ads/unseen", None), ("http://h.org/unseen/1", None)]
    urls += [("http://other.org/ads/1", True)]

    def smoothed_purity(*levels, purity=0.1):
        for bad_count, label_count in levels:
            purity = (bad_count + 3 * purity) / (label_count + 3)
        return purity

    assert_rows_equal(
        run_url_filters(spark, urls)
        .groupBy("host", "template", "verdict", "purity")
        .count(),
        [
            ("h.org", "/ads/*", BLOCK, smoothed_purity((15, 70), (9, 10)), 11),
            ("h.org", "/*/*", ALLOW, smoothed_purity((15, 70), (6, 60)), 61),
            ("other.org", "/*/*", ALLOW, smoothed_purity((1, 1)), 1),
        ],
    )


def test_rules_override_templates_and_ties_resolve_to_block(spark):
    urls = [
        (f"http://spam.org/{segment}/{n}", True)
        for segment in ("ok", "xx", "yy")
        for n in range(9)
    ]
    rules = [UrlRule(ALLOW, "org", "/ok/"), UrlRule(ALLOW, "org", "/xx/")]
    classified = run_url_filters(spark, urls, [*rules, UrlRule(BLOCK, "org", "/xx/")])
    assert_rows_equal(
        classified.groupBy("rule", "verdict").count(),
        [("org/ok/", ALLOW, 9), ("org/xx/", BLOCK, 9), (None, BLOCK, 9)],
    )


def test_path_segments_beyond_max_tree_depth_affect_verdict(spark):
    deep_prefix = "http://h.org/" + "x/" * 5_000
    urls = [
        (f"{deep_prefix}{suffix}", suffix == "bad")
        for suffix in ("bad", "good")
        for _ in range(20)
    ]
    classified = run_url_filters(spark, urls, levels=2)
    assert_rows_equal(
        classified.groupBy(substring_index("path", "/", -1), "verdict").count(),
        [("bad", BLOCK, 20), ("good", ALLOW, 20)],
    )


def test_handles_nulls_column_name_collisions_and_empty_input(spark):
    pages = make_df(spark, [(None, None, True)] * 9, LABELLED_SCHEMA).withColumns(
        {name: lit("clash") for name in ("host", "shape", "rule", "id")}
    )
    classified = classify_urls(pages, queries.URL_RULES, col("is_bad"))
    assert_rows_equal(classified, [(None, "", "", None, ALLOW, "/*", 0.1)] * 9)
    assert run_url_filters(spark, []).collect() == []


def test_spam_detection_matches_whole_words_only(spark):
    pages = make_df(
        spark,
        enumerate(["Best CASINO-bonus", "alphabets", None]),
        "id int, html string",
    )
    assert_rows_equal(
        pages.select("id", contains_spam_words(col("html"))),
        enumerate([True, False, None]),
    )


def test_url_verdicts_query_matches_urlsplit_without_python_udfs(spark, medium_dir):
    classified = queries.url_verdicts(spark, medium_dir)
    assert "Python" not in get_physical_plan(classified)
    parsed_urls = {
        page["page_id"]: urlsplit(page["url"])
        for page in read_table(medium_dir, "pages")
    }
    assert_rows_equal(
        classified.filter(col("verdict").isin(ALLOW, BLOCK)).select(
            "page_id", "host", "path"
        ),
        [
            (page_id, url.netloc.lower(), url.path)
            for page_id, url in parsed_urls.items()
        ],
    )
