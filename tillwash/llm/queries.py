"""Queries that run each corpus operator on its full table with production settings.

Each query takes ``(spark, data_dir)`` and returns digests instead of large outputs such as token
ids and payloads. Where a query is expressible in SQL, ``<NAME>_SQL`` is its DuckDB equivalent.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    format_string,
    lit,
    sha2,
    size,
    transform,
)

from tillwash.llm import tables
from tillwash.llm.decontamination import find_leaks
from tillwash.llm.language import LanguageModel
from tillwash.llm.licenses import scan_licenses
from tillwash.llm.packing import pack_pieces
from tillwash.llm.secret_scan import BASE_RULES, find_secrets
from tillwash.llm.sharding import assign_shards
from tillwash.llm.simhash import near_duplicate_groups
from tillwash.llm.tokens import split_into_chunks, tokenize, get_tokenizer_path
from tillwash.llm.top_k import quantize, top_k
from tillwash.llm.url_filters import (
    ALLOW,
    BLOCK,
    UrlRule,
    classify_urls,
    contains_spam_words,
)
from tillwash.llm.warc import read_archive, write_archive
from tillwash.session import work_folder

TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2
SEQUENCE_TOKENS = 1024

VECTOR_SCALE = 64
QUERY_STRIDE = 20
NEIGHBOURS = 20

FOLDS = 5
SHARDS = 24

SIMHASH_SHINGLE_WORDS = 3
SIMHASH_RADIUS = 2

URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def build_training_chunks(docs: DataFrame) -> DataFrame:
    """Tokenize documents and split them into chunks that each fit in one sequence."""
    tokenized = tokenize(docs, get_tokenizer_path(TOKENIZER), END_OF_DOCUMENT)
    return split_into_chunks(tokenized, SEQUENCE_TOKENS)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk with its token id checksum and its position in a sequence."""
    chunks = build_training_chunks(tables.read_documents(spark, data_dir))
    checksum = crc32("ids").alias("ids_crc32")
    digests = chunks.select("doc_id", "piece", "start", "length", checksum)
    return pack_pieces(digests, SEQUENCE_TOKENS)


NEAREST_VECTORS_SQL = f"""
WITH vectors AS (
    SELECT vec_id, [floor({VECTOR_SCALE} * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % {QUERY_STRIDE} = 0
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
    vec_id, score
FROM scores
QUALIFY rank <= {NEIGHBOURS}
"""


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours of every 20th embedding by quantized inner product."""
    vector = quantize(col("embedding"), VECTOR_SCALE).alias("vector")
    vectors = tables.read_embeddings(spark, data_dir).select("vec_id", vector)
    return top_k(vectors.filter(col("vec_id") % QUERY_STRIDE == 0), vectors, NEIGHBOURS)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one fifth of the documents from training."""
    held_out = crc32(col("doc_id").cast("string")) % FOLDS == 0
    docs = tables.read_documents(spark, data_dir).withColumn("held_out", held_out)
    predictions = LanguageModel.fit(docs.filter(~col("held_out"))).predict(docs)
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "phrase_bytes"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by size in bytes."""
    return assign_shards(tables.read_documents(spark, data_dir), SHARDS).select(
        "doc_id",
        "size",
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licenses, usage category and supporting findings."""
    scanned = scan_licenses(tables.read_documents(spark, data_dir))
    return scanned.select("doc_id", "licenses", "usage", "findings")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL, using spam words in the HTML as labels for template learning."""
    return classify_urls(
        tables.read_pages(spark, data_dir), URL_RULES, contains_spam_words(col("html"))
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the minimum id in its near-duplicate group."""
    docs = tables.read_documents(spark, data_dir)
    groups = near_duplicate_groups(docs, SIMHASH_SHINGLE_WORDS, SIMHASH_RADIUS)
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


BENCHMARK_LEAKS_SQL = r"""
WITH words AS (
    SELECT is_item, id, regexp_extract_all(lower(text), '[\pL\pN\pM]+') AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL SELECT true, item_id, text FROM benchmark
    )
), placed AS (
    SELECT is_item, id, unnest(words) AS word, unnest(range(len(words))) AS place,
        len(words) AS word_count
    FROM words
), runs AS (
    SELECT is_item, id, place, word_count, [word, lead(word) OVER own, lead(word, 2) OVER own,
        lead(word, 3) OVER own, lead(word, 4) OVER own] AS run
    FROM placed WINDOW own AS (PARTITION BY is_item, id ORDER BY place)
), widths AS (
    SELECT DISTINCT least(word_count, 5) AS width FROM placed WHERE is_item
), shingles AS (
    SELECT DISTINCT is_item, id, array_to_string(run[1:width], ' ') AS shingle
    FROM runs, widths
    WHERE place + width <= word_count AND (NOT is_item OR width = least(word_count, 5))
), items AS (
    SELECT id AS item_id, shingle, count(*) OVER (PARTITION BY id) AS item_shingles
    FROM shingles WHERE is_item
)
SELECT id AS doc_id, item_id, item_shingles, count(*) AS shared_shingles,
    count(*) / item_shingles AS containment
FROM shingles JOIN items USING (shingle)
WHERE NOT is_item
GROUP BY id, item_id, item_shingles
HAVING 5 * count(*) >= 4 * item_shingles
"""


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each benchmark item with the documents that contain at least 80% of its shingles."""
    return find_leaks(
        tables.read_documents(spark, data_dir), tables.read_benchmark(spark, data_dir)
    )


def _filter_spans_by_kind(*kinds: str) -> Column:
    return F.filter("secrets", lambda span: span["kind"].isin(*kinds))


def _format_spans(spans: Column) -> Column:
    parts = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(parts, ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest for the base rules."""
    kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(tables.read_documents(spark, data_dir)).select(
        "doc_id",
        *[
            size(_filter_spans_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ],
        sha2(_format_spans(_filter_spans_by_kind(*kinds)), 256).alias("base_sha256"),
        _format_spans(col("secrets")).alias("spans"),
    )


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
        sha256(coalesce(html, '')) AS payload_digest,
        min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id
    FROM pages
), typed AS (
    SELECT *, payload_bytes >= 100 AND page_id > first_id AS is_revisit FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
    CASE WHEN is_revisit THEN 'revisit' ELSE 'response' END AS record_type,
    CASE WHEN is_revisit THEN first_id END AS refers_to
FROM typed
"""


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive in the shared folder and read them back."""
    archive_dir = work_folder(spark, "warc")
    write_archive(tables.read_pages(spark, data_dir), archive_dir)
    return read_archive(spark, archive_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
