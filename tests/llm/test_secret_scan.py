"""Tests for trigram-indexed secret scanning, checked against full scans. All credentials are fake."""

import hashlib
import random
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    TEXT_SCHEMA,
    edge_case_texts,
    generate_text,
    read_table,
    write_corpus,
)
from tests.support import assert_rows_equal, make_df, get_physical_plan
from tillwash.llm import queries
from tillwash.llm.secret_scan import FORMAT_RULES, RULES, find_secrets, redact_secrets
from tillwash.llm.trigrams import TrigramIndexer, evaluate, trigram_query

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([\w+/.=-]+)"""
REFERENCE_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 12),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
]

# Fake secrets in the published formats, as (prefix, secret, suffix) tuples.
FORMAT_EXAMPLES = {
    "private_key": (
        "",
        "\n".join(
            [
                "-----BEGIN PRIVATE KEY-----",
                "X" * 64,
                "XX==",
                "-----END PRIVATE KEY-----",
            ]
        ),
        "",
    ),
    "jwt": ("", ".".join(["eyJ" + "X" * 9, "eyJ" + "Y" * 9, "Z" * 9]), ""),
    "bearer": ("Authorization: Bearer ", "X" * 20, ""),
    "url_password": ("https://user:", "made-up", "@host.example"),
    "github_token": ("", "ghp_" + "X" * 36, ""),
    "slack_token": ("", "xoxb-" + "X" * 12, ""),
    "google_key": ("", "AIza" + "X" * 35, ""),
    "stripe_key": ("", "sk_live_" + "X" * 16, ""),
}

PATTERNS = st.recursive(
    st.sampled_from(
        ["a", "ab", "abk", "Kab", "é", "[ab]", "[^a]", ".", r"\b", "(?=a)", r"\w"]
    ),
    lambda inner: st.one_of(
        st.lists(inner, min_size=2, max_size=4).map("".join),
        st.builds("({}|{})".format, inner, inner),
        st.builds(
            "(?:{}){}".format, inner, st.sampled_from("? * + {2} {2,5} {4}".split())
        ),
        st.builds("(?i:{})".format, inner),
    ),
    max_leaves=6,
)


def get_candidate_mask(pattern: re.Pattern, texts: list[str]) -> list[bool]:
    query = trigram_query(pattern)
    postings = TrigramIndexer(query.trigrams()).postings(
        pa.array(texts, pa.large_string())
    )
    return evaluate(query, postings, len(texts)).tolist()


def reference_report(doc_id, text):
    spans = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    digest = hashlib.sha256(",".join(span for _, _, span in spans).encode()).hexdigest()
    return (
        doc_id,
        *[sum(span[1] == rule_index for span in spans) for rule_index in range(3)],
        digest,
    )


@given(PATTERNS)
@settings(deadline=None, max_examples=200)
def test_trigram_query_has_no_false_negatives(regex):
    rng = random.Random(regex)
    fragments = ["a", "b", "ab", "abk", "Kab", "\u212aab", "AB", "é", "É", " "]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 6))) for _ in range(300)]
    pattern = re.compile(regex)
    pruned_texts = [
        text
        for text, is_candidate in zip(texts, get_candidate_mask(pattern, texts))
        if not is_candidate
    ]
    assert not any(map(pattern.search, pruned_texts))


def test_query_prunes_texts_and_trigrams_do_not_cross_text_boundaries():
    texts = ["api_key = 1", "APIKEY", "api key", "tok", "en", "a token", ""]
    candidate_mask = get_candidate_mask(re.compile("(?ai)(token|api_?key) *="), texts)
    assert candidate_mask == [True, True, False, False, False, True, False]


@pytest.mark.parametrize("rule", RULES, ids=lambda rule: rule.kind)
def test_only_hex_rule_requires_full_scan(rule):
    assert trigram_query(re.compile(rule.pattern, re.ASCII)).is_open == (
        rule.kind == "hex"
    )


def test_detects_published_formats_with_correct_spans(spark):
    assert list(FORMAT_EXAMPLES) == [rule.kind for rule in FORMAT_RULES]
    rows = [
        (kind, f"😀 {''.join(parts)} end") for kind, parts in FORMAT_EXAMPLES.items()
    ]
    for row in find_secrets(make_df(spark, rows, "kind string, text string")).collect():
        findings = [
            (kind, row["text"][start:end]) for kind, start, end in row["secrets"]
        ]
        assert findings == [(row["kind"], FORMAT_EXAMPLES[row["kind"]][1])]


def test_base_rules_match_full_scan_on_edge_case_texts(spark, tmp_path):
    rng = random.Random(3)
    fragments = [
        "TOKEN",
        "to\u212aen",
        "Api_Key",
        "passwd",
        "=",
        ": ",
        "'",
        " ",
        "AKIA",
        "😀",
        "\n",
    ]
    fragments += ["A1" * 7, "f0" * 4, "f0" * 6, "x"]
    texts = edge_case_texts() + [
        "".join(rng.choices(fragments, k=25)) for _ in range(1_500)
    ]
    texts += [
        f"{generate_text(200_000, 4)} secret={'a' * 16}",
        f"token=token = {'x' * 12}",
    ]
    corpus_dir = write_corpus(tmp_path, documents=list(enumerate(texts)))
    report = queries.document_secrets(spark, corpus_dir).drop("spans")
    assert_rows_equal(report, [reference_report(*row) for row in enumerate(texts)])


def test_assignment_span_starts_at_key_and_min_length_applies_to_value(spark, tmp_path):
    texts = ['😀 token = "0123456789abcdef"', f"password = {'x' * 11}"]
    corpus_dir = write_corpus(tmp_path, documents=list(enumerate(texts)))
    report = queries.document_secrets(spark, corpus_dir).select("doc_id", "spans")
    assert_rows_equal(report, [(0, "assign:2:27,hex:11:27"), (1, "")])


def test_redaction_merges_overlapping_spans_and_preserves_other_data(spark):
    hex_secret = "0123456789abcdef"
    cases = [
        (f'é token = "x{hex_secret}y{hex_secret}z" end', 'é token = "[SECRET]" end'),
        (f"{hex_secret} {hex_secret}", "[SECRET] [SECRET]"),
        (f"{hex_secret}AKIA{'X' * 14}", "[SECRET]"),
        *[(text, text) for text in edge_case_texts()],
    ]
    docs = make_df(
        spark,
        [(None, text, "own") for text, _ in cases],
        f"{TEXT_SCHEMA}, secrets string",
    )
    assert_rows_equal(redact_secrets(docs), [(None, text, "own") for _, text in cases])
    assert redact_secrets(make_df(spark, [], TEXT_SCHEMA)).collect() == []


def test_corpus_report_matches_reference_without_shuffle(spark, medium_dir):
    report = queries.document_secrets(spark, medium_dir)
    assert "Exchange" not in get_physical_plan(report)
    docs = read_table(medium_dir, "documents")
    assert_rows_equal(
        report.drop("spans"),
        [reference_report(doc["doc_id"], doc["text"]) for doc in docs],
    )
    assert report.filter("n_assign > 0 AND sha2(spans, 256) = base_sha256").count() > 0
