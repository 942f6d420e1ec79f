"""Allow or block URLs using explicit rules, falling back to learned path templates.

Implemented entirely with DataFrame operations.
"""

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract,
    struct,
    translate,
    when,
)

from tillwash.functions.rows import column, alias_columns
from tillwash.llm.path_templates import TreeSettings, learn_templates, normalize_path
from tillwash.operators.lookup import lookup
from tillwash.session import checkpoint

ALLOW, BLOCK = "allow", "block"

# Keywords typical of gambling, pharma, adult and link-farm pages, used to label unlabelled crawls.
SPAM_WORDS = (
    "adult",
    "bets",
    "betting",
    "casino",
    "escort",
    "jackpot",
    "payday",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to the ``path`` prefix."""

    verdict: str
    host: str
    path: str


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing ASCII."""
    host = coalesce(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1), lit(""))
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return coalesce(regexp_extract(url, _HOST_AND_PATH_PATTERN, 2), lit(""))


def contains_spam_words(content: Column, words: Sequence[str] = SPAM_WORDS) -> Column:
    """Return a weak label: whether any of ``words`` occurs, ignoring case. Null for null content."""
    return content.rlike(rf"(?i)(?<![a-z])(?:{'|'.join(words)})(?![a-z])")


def _match_longest_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """Return a struct with the longest matching rule's ``name`` and ``verdict``, or null."""
    cases = []
    for rule in sorted(
        rules, key=lambda r: (-len(r.host + r.path), r.verdict != BLOCK, r.host)
    ):
        matches_host = (host == rule.host) | host.endswith(f".{rule.host}")
        rule_struct = struct(
            *alias_columns({"name": rule.host + rule.path, "verdict": rule.verdict})
        )
        cases.append(when(matches_host & path.startswith(rule.path), rule_struct))
    return coalesce(*cases, lit(None).cast("struct<name string, verdict string>"))


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    is_bad: Column,
    settings: TreeSettings = TreeSettings(),
    id_column="page_id",
    url_column="url",
) -> DataFrame:
    """Classify each page's URL as allowed or blocked.

    Returns the id column, ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity``.

    ``is_bad`` is the training label. Rows where it is null, such as unfetched URLs, are classified
    but not used for training. The longest matching rule applies, and block rules win ties. If no
    rule matches, ``rule`` is null and the URL is blocked if its template is rejected.

    A URL that is null or lacks ``://`` has an empty host and path. Such URLs are unrelated, so
    their labels are ignored and the prior is used. Duplicate rows are each counted and returned,
    null ids are preserved, and other columns are dropped. The input is scanned once.
    """
    url = column(url_column)
    parsed_columns = {
        "id": column(id_column),
        "host": url_host(url),
        "path": url_path(url),
    }
    host, path = col("host"), col("path")
    urls_df = checkpoint(
        pages.select(
            *alias_columns(parsed_columns), is_bad.cast("boolean").alias("is_bad")
        ).withColumns(
            {"shape": normalize_path(path), "is_bad": when(host != "", col("is_bad"))}
        )
    )
    joined_df = lookup(urls_df, learn_templates(urls_df, settings), ["host", "shape"])
    template_verdict = when(col("rejected"), BLOCK).otherwise(ALLOW)
    return joined_df.withColumn("rule", _match_longest_rule(host, path, rules)).select(
        col("id").alias(id_column),
        "host",
        "path",
        col("rule.name").alias("rule"),
        coalesce("rule.verdict", template_verdict).alias("verdict"),
        "template",
        "purity",
    )
