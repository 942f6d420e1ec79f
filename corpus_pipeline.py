"""Five-stage pipeline that turns raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the full output of the previous stage
and ``sf_dir`` is the directory of the corpus tables. All stages except the last preserve the input
columns, including any extra ones, and every stage returns an empty result for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, struct

from tillwash.llm import tables
from tillwash.llm.decontamination import drop_contaminated_docs
from tillwash.llm.language import LanguageModel, is_recognized
from tillwash.llm.packing import pack_pieces
from tillwash.llm.queries import (
    SEQUENCE_TOKENS,
    SIMHASH_RADIUS,
    SIMHASH_SHINGLE_WORDS,
    build_training_chunks,
)
from tillwash.llm.secret_scan import redact_secrets
from tillwash.llm.simhash import drop_near_duplicates
from tillwash.session import build_session, materialize_to_parquet


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have no letters or whose passages match no known language confidently.

    Documents that mix known languages are kept. The model is trained on documents with a non-null
    ``lang``; if there are none, all rows are dropped. A null ``lang`` is filled with the prediction.
    """
    nested_df = docs.select(struct("*").alias("doc"), "text")
    recognized_df = LanguageModel.fit(docs).predict(nested_df).filter(is_recognized())
    labelled_doc = col("doc").withField("lang", coalesce("doc.lang", "lang_pred"))
    return recognized_df.select(labelled_doc.alias("doc")).select("doc.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest ID in each group."""
    return drop_near_duplicates(docs, SIMHASH_SHINGLE_WORDS, SIMHASH_RADIUS)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return drop_contaminated_docs(docs, tables.read_benchmark(spark, sf_dir))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute ``n_chars`` (null if the text is null)."""
    return redact_secrets(docs).withColumn("n_chars", length("text").cast("long"))


def pack_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids`` and its position in a sequence."""
    checksum = crc32("ids").alias("ids_crc32")
    chunks = build_training_chunks(docs).select(
        "doc_id", "piece", "start", "length", checksum, "ids"
    )
    return pack_pieces(chunks, SEQUENCE_TOKENS)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scan", hide_secrets),
    ("best_fit_packing", pack_for_training),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output to Parquet."""
    docs = tables.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline and write the packed chunks to a new Parquet directory."""
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a folder that does not exist yet")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
