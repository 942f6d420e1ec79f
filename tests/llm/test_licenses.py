"""Tests for license detection, using exact and modified notices embedded in synthetic text."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    SYLLABLES,
    TEXT_SCHEMA,
    edge_case_texts,
    generate_text,
    read_table,
)
from tests.support import assert_rows_equal, make_df
from tillwash.llm import queries
from tillwash.llm.license_templates import CUE_PATTERN, TEMPLATES, LicenseTemplate
from tillwash.llm.licenses import _LicenseScanner, scan_licenses

MIT_LICENSE_TEXT = max(
    (template.text for template in TEMPLATES if template.license == "MIT"), key=len
)


def collect_license_results(spark, texts):
    return (
        scan_licenses(make_df(spark, enumerate(texts), TEXT_SCHEMA))
        .orderBy("doc_id")
        .collect()
    )


def test_identifies_each_template_regardless_of_surrounding_text(spark):
    cases = [
        (
            f"{generate_text(num_words, seed, lang)} {template.text} {generate_text(num_words, seed + 1, lang)}",
            template,
        )
        for seed, template in enumerate(TEMPLATES)
        for lang in SYLLABLES
        for num_words in (0, 7, 300)
    ]
    rows = collect_license_results(spark, [text for text, _ in cases])
    assert [(row["licenses"], row["usage"]) for row in rows] == [
        ([template.license], template.usage) for _, template in cases
    ]


def test_detects_exact_and_modified_notices_regardless_of_compression_savings(
    monkeypatch,
):
    # The compression savings are stubbed and the modified notice is synthetic.
    scanner = _LicenseScanner(TEMPLATES, CUE_PATTERN, 0.9, None)
    monkeypatch.setattr(scanner, "_savings", lambda words: np.full(len(TEMPLATES), -10))
    cases = [(template.text, template.license) for template in TEMPLATES]
    cases.append(
        (MIT_LICENSE_TEXT.replace("merge, ", "").replace("any person", "anyone"), "MIT")
    )
    for text, license_id in cases:
        assert license_id in [
            finding["license"] for finding in scanner._in_block(text, 0, len(text))
        ]


def test_reports_word_level_differences(spark):
    modified_notice = MIT_LICENSE_TEXT.replace("merge, ", "").replace(
        "any person", "any natural person"
    )
    comment_block = "😀 " + modified_notice.upper().replace("\n", "\n   * ")
    ((finding,),) = [
        row["findings"] for row in collect_license_results(spark, [comment_block])
    ]
    assert (finding["missing"], finding["added"]) == (["merge"], ["natural"])
    assert (finding["start"], finding["end"]) == (2, len(comment_block) - 1)
    assert 0.95 < finding["similarity"] < 1
    assert finding["saved_bytes"] > 100


def test_rejects_wording_that_changes_meaning(spark):
    texts = [
        MIT_LICENSE_TEXT.replace("is hereby granted", "is not hereby granted"),
        MIT_LICENSE_TEXT[: len(MIT_LICENSE_TEXT) // 2],
        "GNU General Public License, version 1",
        "Apache License, Version 1.1",
        "This is not under the MIT License.",
        "Some rights reserved. Ask for permission to renew a driving licence.",
    ]
    assert [row["licenses"] for row in collect_license_results(spark, texts)] == [
        []
    ] * len(texts)


def test_negation_is_scoped_to_its_clause(spark):
    neutral_prefixes = [
        "Creo que no. Eso es.\n",
        "No warranty, ",
        "Do not copy! ",
        "yes | no\n \n",
    ]
    negating_prefixes = ["It was never under the ", "This is NOT\n * under the\n * "]
    rows = collect_license_results(
        spark,
        [f"{prefix}MIT License" for prefix in neutral_prefixes + negating_prefixes],
    )
    assert [row["licenses"] for row in rows] == [["MIT"]] * len(neutral_prefixes) + [
        []
    ] * len(negating_prefixes)


def test_reports_multiple_notices_with_most_restrictive_usage(spark):
    text = "MIT Licence or Apache License 2.0. Images: cc-by-nc 4.0. MIT License."
    (row,) = collect_license_results(spark, [text])
    spans = [text[finding["start"] : finding["end"]] for finding in row["findings"]]
    assert spans == ["MIT Licence", "Apache License 2.0", "cc-by-nc 4.0", "MIT License"]
    assert (row["licenses"], row["usage"]) == (
        ["Apache-2.0", "CC-BY-NC-4.0", "MIT"],
        "restricted",
    )


def test_scans_long_texts_fully_and_counts_adjacent_notices_once(spark):
    rows = collect_license_results(
        spark,
        [
            f"{generate_text(100_000, 1)} All rights reserved.",
            f"{MIT_LICENSE_TEXT}\n" * 40,
        ],
    )
    assert [len(row["findings"]) for row in rows] == [1, 40]
    assert {finding["similarity"] for finding in rows[1]["findings"]} == {1.0}


def test_handles_edge_case_rows_column_name_collisions_and_empty_input(spark):
    docs = make_df(spark, [(None, text) for text in edge_case_texts()], TEXT_SCHEMA)
    scanned_df = scan_licenses(docs.withColumn("findings", lit("replaced")))
    assert_rows_equal(
        scanned_df, [(None, text, [], [], "none") for text in edge_case_texts()]
    )
    assert collect_license_results(spark, []) == []


def test_rejects_template_without_cue(spark):
    with pytest.raises(ValueError, match="no cue"):
        scan_licenses(
            make_df(spark, [], TEXT_SCHEMA),
            [LicenseTemplate("Own", "permissive", "Take it")],
        )


def test_corpus_licenses_match_substring_search(spark, medium_dir):
    phrases = {
        "All-Rights-Reserved": "all rights reserved",
        "Apache-2.0": "apache license, version 2.0",
        "CC-BY-NC-4.0": "cc by-nc 4.0",
        "GPL-3.0": "gnu general public license, version 3",
        "MIT": "mit license",
    }
    expected = [
        (
            doc["doc_id"],
            [
                license_id
                for license_id, phrase in phrases.items()
                if phrase in doc["text"].lower()
            ],
        )
        for doc in read_table(medium_dir, "documents")
    ]
    assert_rows_equal(
        queries.document_licenses(spark, medium_dir).select("doc_id", "licenses"),
        expected,
    )
