"""Tests for cross-parsing (against substring search) and language identification on held-out text."""

import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    SYLLABLES,
    TEXT_SCHEMA,
    edge_case_texts,
    generate_text,
    read_table,
)
from tests.support import assert_rows_equal, make_df, get_physical_plan
from tillwash.llm import queries
from tillwash.llm.language import MIN_SCORE, LanguageModel, is_recognized
from tillwash.llm.suffix_automata import (
    PADDING_BYTE,
    count_phrases,
    build_suffix_automaton,
)

LABELLED_SCHEMA = "text string, lang string"
EXAMPLES = [
    (generate_text(80, seed, lang), lang) for lang in SYLLABLES for seed in range(20)
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_examples = [(None, "xx"), ("123", "yy"), (generate_text(80, 0), None)]
    return LanguageModel.fit(
        make_df(spark, EXAMPLES + invalid_examples, LABELLED_SCHEMA)
    )


def count_phrases_brute_force(reference: str, text: str) -> int:
    num_phrases = start = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in reference:
            end += 1
        num_phrases, start = num_phrases + 1, end
    return num_phrases


@given(st.text("abc", max_size=60), st.text("abcd", max_size=40))
@settings(deadline=None, max_examples=300)
def test_phrase_count_matches_brute_force(reference, text):
    window = np.array([*text.encode(), PADDING_BYTE, PADDING_BYTE], np.uint8)[:, None]
    assert count_phrases(
        build_suffix_automaton(reference.encode()), window
    ) == count_phrases_brute_force(reference, text)


def test_model_depends_only_on_distinct_labelled_texts(spark, model):
    reordered_df = make_df(
        spark, EXAMPLES[::-1] + EXAMPLES[:1] * 500, LABELLED_SCHEMA
    ).repartition(3)
    assert [lang for lang, _, _ in model.automata] == ["aa", "bb", "cc"]
    assert LanguageModel.fit(reordered_df) == model


def test_fit_limits_sample_size_and_language_count(spark):
    train_df = make_df(spark, EXAMPLES, LABELLED_SCHEMA)
    small_model = LanguageModel.fit(
        train_df.filter("lang = 'aa'"), sample_rows=3, excerpt_chars=50
    )
    assert small_model.automata[0][1] <= 3 * 51
    with pytest.raises(ValueError, match="more than 2 languages"):
        LanguageModel.fit(train_df, max_languages=2)


def test_prediction_uses_full_text_and_is_case_insensitive(spark, model):
    texts = [generate_text(30, 99, lang).upper() for lang in SYLLABLES]
    texts.append(f"{generate_text(3_000, 98, 'aa')} {generate_text(9_000, 97, 'bb')}")
    predictions = model.predict(make_df(spark, enumerate(texts), TEXT_SCHEMA))
    assert_rows_equal(
        predictions.select("doc_id", "lang_pred"), enumerate(["aa", "bb", "cc", "bb"])
    )


def test_handles_edge_case_texts_and_column_name_collisions(spark, model):
    docs = make_df(
        spark, [(None, text) for text in edge_case_texts()], TEXT_SCHEMA
    ).withColumns({"prediction": lit("own"), "score": lit("replaced")})
    rows = model.predict(docs).collect()
    assert [row["text"] for row in rows] == edge_case_texts()
    for row in rows:
        has_letter = any(map(str.isalpha, row["text"] or ""))
        assert (row["lang_pred"] != "und") == has_letter
        assert 0 <= row["score"] <= has_letter
        assert 0 <= row["window_score"] <= has_letter
        assert row["prediction"] == "own"


def test_unseen_scripts_and_random_letters_are_not_recognized(spark, model):
    texts = [
        generate_text(50, 96),
        "中文的文本没有被学习过" * 9,
        "qxj wyq xxq jyw " * 20,
        "",
        None,
    ]
    recognized_df = model.predict(make_df(spark, enumerate(texts), TEXT_SCHEMA)).filter(
        is_recognized()
    )
    assert [row["doc_id"] for row in recognized_df.collect()] == [0]
    assert get_physical_plan(recognized_df).count("ArrowEvalPython") == 1


def test_mix_of_two_known_languages_is_recognized_at_any_ratio(spark):
    # Reversing the text creates a second language with the same alphabet.
    forward_texts = [generate_text(80, seed) for seed in range(20)]
    examples = [(text, "aa") for text in forward_texts] + [
        (text[::-1], "zz") for text in forward_texts
    ]
    texts = [
        f"{generate_text(n, 50)} {generate_text(400 - n, 51)[::-1]}"
        for n in range(0, 401, 10)
    ]
    model = LanguageModel.fit(make_df(spark, examples, LABELLED_SCHEMA))
    rows = (
        model.predict(make_df(spark, enumerate(texts), TEXT_SCHEMA))
        .filter(is_recognized())
        .collect()
    )
    assert len(rows) == len(texts)
    assert min(row["score"] for row in rows) < MIN_SCORE
    assert (rows[0]["lang_pred"], rows[-1]["lang_pred"]) == ("zz", "aa")


def test_ties_break_alphabetically_and_are_not_recognized(spark):
    tied_df = make_df(
        spark, [("same words", "zz"), ("same words", "yy")], LABELLED_SCHEMA
    )
    predictions = LanguageModel.fit(tied_df).predict(tied_df)
    assert_rows_equal(predictions.select("lang_pred", "score"), [("yy", 0.0)] * 2)
    assert predictions.filter(is_recognized()).collect() == []


def test_fit_and_predict_handle_empty_input(spark, model):
    empty_df = make_df(spark, [], LABELLED_SCHEMA)
    predictions = LanguageModel.fit(empty_df).predict(
        make_df(spark, [(1, "words")], TEXT_SCHEMA)
    )
    assert_rows_equal(predictions, [(1, "words", "und", 0.0, 0.0, 0.0)])
    assert model.predict(empty_df).collect() == []


def test_held_out_accuracy_on_corpus(spark, medium_dir):
    labels = {doc["doc_id"]: doc["lang"] for doc in read_table(medium_dir, "documents")}
    rows = queries.document_languages(spark, medium_dir).collect()
    assert sorted(row["doc_id"] for row in rows) == sorted(labels)
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0) for row in rows
    )
    assert (
        np.mean([r["lang_pred"] == labels[r["doc_id"]] for r in rows if r["held_out"]])
        >= 0.97
    )
