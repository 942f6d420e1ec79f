"""Find and redact credentials using regular expressions, prefiltered by a trigram index.

The index is partitioned by document, as in a search engine: each task indexes its own texts,
intersects the posting lists for a rule's query, and runs the rule only on the candidates. A rule
with no required trigrams runs on every text. No shuffle is needed.
"""

import re
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_sort,
    arrays_zip,
    col,
    concat,
    length,
    lit,
    size,
    transform,
    when,
)

from tillwash.functions.rows import column, unique_column_name
from tillwash.llm.batches import map_texts
from tillwash.llm.trigrams import Query, TrigramIndexer, evaluate, trigram_query


class SecretRule(NamedTuple):
    """An ASCII-mode regex whose ``group`` captures a secret of at least ``min_length`` characters.

    The group's span is reported, or the span of the full match if ``reports_match`` is set.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    reports_match: bool = False


# Assignments to a sensitive name, cloud access keys and long hex strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
        reports_match=True,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=18),
    SecretRule("hex", r"[0-9a-f][0-9a-f]{15,}"),
)

# The published formats of private keys, web tokens and the keys of widely used services.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:\s+[A-Za-z0-9+/=]{16,})*"
        r"(?:\s+[A-Za-z0-9+/=]{0,15}\s?-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("bearer", r"(?i)authorization: ?bearer +([\w.~+/=-]{16,})", group=1),
    SecretRule("url_password", r"://[^\s:/@]{1,128}:([^\s:/@]{3,128})@", group=1),
    SecretRule("github_token", r"\bgh[opsur]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google_key", r"\bAIza[\w-]{35}"),
    SecretRule("stripe_key", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
)

RULES = BASE_RULES + FORMAT_RULES

PLACEHOLDER = "[SECRET]"

_SPANS_TYPE = "array<struct<kind: string, start: long, end: long>>"


class _SecretScanner:
    def __init__(self, searches: list[tuple[SecretRule, re.Pattern, Query]]):
        self.searches = searches
        self.indexer = TrigramIndexer(
            t for _, _, query in searches for t in query.trigrams()
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        postings = self.indexer.postings(texts)
        strings = texts.to_pylist()
        spans_by_row: list[list[tuple[str, int, int]]] = [[] for _ in strings]
        for rule, pattern, query in self.searches:
            for row_index in np.flatnonzero(evaluate(query, postings, len(strings))):
                for match in pattern.finditer(strings[row_index]):
                    start, end = match.span(rule.group)
                    if end - start >= rule.min_length:
                        span = match.span() if rule.reports_match else (start, end)
                        spans_by_row[row_index].append((rule.kind, *span))
        span_type = pa.struct(
            {"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}
        )
        return pa.array(
            [sorted(spans, key=lambda x: x[1]) for spans in spans_by_row],
            pa.list_(span_type),
        )


def secret_spans(text: Column, rules: Sequence[SecretRule] = RULES) -> Column:
    """Return all secrets in ``text`` as an array of ``kind``, ``start`` and ``end`` structs.

    Offsets are zero-based code points, end exclusive. Each rule finds its leftmost non-overlapping
    matches and drops those that are too short; spans from different rules may overlap. Spans are
    sorted by start, then by rule order. Null or empty text returns an empty array.
    """
    patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
    searches = list(zip(rules, patterns, map(trigram_query, patterns)))
    return map_texts(text, lambda: _SecretScanner(searches), _SPANS_TYPE, 2**20)


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, text_column="text"
) -> DataFrame:
    """Add or replace the ``secrets`` column, which holds each row's ``secret_spans``."""
    return docs.withColumn("secrets", secret_spans(column(text_column), rules))


def _redact_spans(text: Column, spans: Column, placeholder: str) -> Column:
    """Replace each group of overlapping or adjacent spans with a single placeholder.

    With starts and ends sorted independently, the text to keep lies between an end and the next start.
    """
    ends = concat(array(lit(0)), array_sort(spans["end"]))
    starts = concat(spans["start"], array(length(text)))
    gaps = F.filter(
        arrays_zip(ends.alias("after"), starts.alias("until")),
        lambda gap, index: (gap["until"] > gap["after"]) | index.isin(0, size(spans)),
    )
    text_parts = transform(
        gaps, lambda gap: text.substr(gap["after"] + 1, gap["until"] - gap["after"])
    )
    return when(size(spans) > 0, array_join(text_parts, placeholder)).otherwise(text)


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    placeholder: str = PLACEHOLDER,
    text_column="text",
) -> DataFrame:
    """Replace every secret in the text with ``placeholder``, preserving all rows and columns.

    Overlapping spans are merged into one placeholder. In assignments, only the value is redacted.
    Text without secrets, including null text, is unchanged.
    """
    text = column(text_column)
    spans_column = unique_column_name("secrets", docs.columns)
    value_only_rules = [rule._replace(reports_match=False) for rule in rules]
    scanned = docs.withColumn(spans_column, secret_spans(text, value_only_rules))
    redacted = _redact_spans(text, col(spans_column), placeholder)
    return scanned.withColumn(text_column, redacted).drop(spans_column)
