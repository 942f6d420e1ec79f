"""End-to-end pipeline tests on synthetic documents with injected defects. The credential is fake."""

import numpy as np
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import generate_text, write_corpus
from tillwash.llm import tables
from tillwash.llm.queries import TOKENIZER
from tillwash.llm.tokens import get_tokenizer_path
from tillwash.session import materialize_to_parquet

BENCHMARK_TEXT = generate_text(30, 500)
CLEAN_DOCS = {
    n: (generate_text(100 + 40 * n, n, lang), lang)
    for n, lang in enumerate(["aa", "bb"] * 15)
}
CLEAN_DOCS[30] = generate_text(20_000, 30), "aa"
DIRTY_DOCS = {
    100: (None, "aa"),
    101: ("12345 !!!", "aa"),
    102: ("中文的文本没有被学习过" * 9, None),
    110: CLEAN_DOCS[3],
    111: (CLEAN_DOCS[30][0] + " kalo", "aa"),
    120: (
        f"{generate_text(200, 120)} {BENCHMARK_TEXT} {generate_text(200, 121)}",
        "aa",
    ),
    130: (f"{generate_text(50, 130)} password = made-up-for-this-test", None),
}


def write_pipeline_corpus(corpus_dir) -> str:
    rows = [
        (n, text, lang, None, len(text or ""))
        for n, (text, lang) in (CLEAN_DOCS | DIRTY_DOCS).items()
    ]
    return write_corpus(
        corpus_dir, documents=[*rows, rows[0]], benchmark=[(1, BENCHMARK_TEXT)]
    )


def test_each_stage_cleans_expected_docs_and_preserves_schema(spark, tmp_path):
    corpus_dir = write_pipeline_corpus(tmp_path)
    extra_columns = {
        name: lit("own") for name in ("score", "doc", "key", "secrets", "a.b")
    }
    docs, doc_ids_by_stage = (
        tables.read_documents(spark, corpus_dir).withColumns(extra_columns),
        [],
    )
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize_to_parquet(stage(spark, docs, corpus_dir), name)
        assert docs.dtypes == input_dtypes
        doc_ids_by_stage.append(sorted(row["doc_id"] for row in docs.collect()))
    assert doc_ids_by_stage == [
        [0, *CLEAN_DOCS, 110, 111, 120, 130],
        [*CLEAN_DOCS, 120, 130],
        [*CLEAN_DOCS, 130],
        [*CLEAN_DOCS, 130],
    ]
    expected_text = f"{generate_text(50, 130)} password = [SECRET]"
    redacted_row = docs.filter("doc_id = 130").first()
    assert redacted_row == (
        130,
        expected_text,
        "aa",
        None,
        len(expected_text),
        *["own"] * 5,
    )


def test_packed_token_ids_decode_to_retained_documents(spark, tmp_path):
    chunks = (
        corpus_pipeline.run(spark, write_pipeline_corpus(tmp_path))
        .orderBy("doc_id", "piece")
        .collect()
    )
    assert {row["doc_id"] for row in chunks} == {*CLEAN_DOCS, 130}
    tokenizer = Tokenizer.from_file(get_tokenizer_path(TOKENIZER))
    for doc_id, (text, _) in CLEAN_DOCS.items():
        ids = b"".join(row["ids"] for row in chunks if row["doc_id"] == doc_id)
        assert tokenizer.decode(np.frombuffer(ids, "<u4")[:-1].tolist()) == text


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []
