"""Detect benchmark contamination in documents with size-partitioned MinHash containment search.

A benchmark item is much shorter than a document, so their Jaccard similarity is near zero even
when the item is fully contained, and whole-document signatures would miss it. As in containment
MinHash (Koslicki and Zabeti, 2019), only items are sketched, using their smallest shingle hashes,
and document hashes are checked against the sketches. As in LSH Ensemble (Zhu et al., 2016), items
are partitioned by size and each partition's sketch length is tuned to its upper bound. Here a
sketch is longer than the number of shingles a match may be missing, so there are no false
negatives. Candidates are then verified on the shingle text. Items shorter than one shingle use
their word count as the shingle width, and documents are shingled at those widths too.

Only DataFrame operations are used, and document texts are never shuffled.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    arrays_zip,
    asc_nulls_first,
    bit_or,
    broadcast,
    ceil,
    col,
    collect_set,
    concat_ws,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    log2,
    lower,
    row_number,
    shiftright,
    split,
    when,
    xxhash64,
)

from tillwash.functions.rows import column
from tillwash.operators.lookup import LookupTable, lookup
from tillwash.session import checkpoint, checkpoint_with_metrics

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8

# Minimum sketch hits for a contained item, so one common phrase does not produce a candidate.
_GUARANTEED_SKETCH_HITS = 2

# Shingles found in more items than this, such as a shared prompt, rank last when building sketches.
_COMMON_SHINGLE_THRESHOLD = 8

# Maximum number of 64-bit words in the sparse prefilter bitmap, regardless of input size.
_PREFILTER_WORDS = 2**22

_NON_WORD_PATTERN = r"[^\p{L}\p{N}\p{M}]+"


def _with_row_key(df: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select ``id``, ``text`` and a hash ``key`` to distinguish rows with duplicate or null IDs."""
    return df.select(
        column(id_column).alias("id"),
        column(text_column).alias("text"),
        xxhash64(column(id_column), column(text_column)).alias("key"),
    )


def _explode_shingles(keyed_df: DataFrame, widths: list[int]) -> DataFrame:
    """Return ``id``, ``key``, ``hash`` and ``shingle`` for each word n-gram of the given widths.

    Shingles start at the first word and at every position where the smallest width fits, and are
    truncated at the end of the text. Duplicates are kept.
    """
    words = array_remove(split(lower("text"), _NON_WORD_PATTERN), "")
    count = greatest(
        F.size("words") - (min(widths) - 1), least(F.size("words"), lit(1))
    )
    word_columns = [f"word_{i}" for i in range(max(widths))]
    shifted = [
        F.slice("words", i + 1, count).alias(name)
        for i, name in enumerate(word_columns)
    ]
    ngrams_df = keyed_df.select("id", "key", words.alias("words")).select(
        "id", "key", inline(arrays_zip(*shifted))
    )
    if len(widths) > 1:
        truncated = {
            name: when(col("width") > i, col(name))
            for i, name in enumerate(word_columns)
        }
        ngrams_df = ngrams_df.withColumn("width", explode(lit(widths))).withColumns(
            truncated
        )
    shingle = concat_ws(" ", *word_columns).alias("shingle")
    return ngrams_df.select("id", "key", xxhash64(*word_columns).alias("hash"), shingle)


def _prefilter_by_hash(
    df: DataFrame, reference_df: DataFrame, hash_column: str
) -> DataFrame:
    """Keep rows whose ``hash_column`` value occurs in ``reference_df``, allowing false positives.

    Uses a broadcast bitmap to avoid shuffling ``df``.
    """
    word_index = shiftright(hash_column, 6).bitwiseAND(_PREFILTER_WORDS - 1)
    bit_mask = expr(f"shiftleft(1L, int({hash_column} & 63))")
    bitmap_df = reference_df.groupBy(word_index.alias("word")).agg(
        bit_or(bit_mask).alias("bits")
    )
    is_set = (word_index == col("word")) & (col("bits").bitwiseAND(bit_mask) != 0)
    return df.join(broadcast(bitmap_df), is_set, "left_semi")


def _min_shared_shingles(size: Column, threshold: float) -> Column:
    """Return how many of ``size`` shingles must match, tolerating float error such as 12.000001."""
    return greatest(ceil(size * threshold - 1e-9), lit(1))


def _build_sketches(items_df: DataFrame, threshold: float) -> DataFrame:
    """Build each item's bottom-k sketch, with the ``needed_hits`` that containment requires."""
    size = col("item_shingles")
    partition_bound = F.pow(2, ceil(log2(size)))
    max_length = (
        partition_bound
        - _min_shared_shingles(partition_bound, threshold)
        + _GUARANTEED_SKETCH_HITS
    )
    sketch_length = least(size, max_length.cast("long"))
    needed_hits = sketch_length - (size - _min_shared_shingles(size, threshold))
    common_hashes_df = (
        items_df.groupBy("hash")
        .count()
        .filter(col("count") > _COMMON_SHINGLE_THRESHOLD)
    )
    rank_window = Window.partitionBy("item_key").orderBy(
        asc_nulls_first("count"), "hash"
    )
    return (
        lookup(items_df, common_hashes_df, ["hash"])
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= sketch_length)
        .select("item_key", "hash", needed_hits.alias("needed_hits"))
    )


def _find_verified_leaks(
    docs_df: DataFrame, benchmark_df: DataFrame, width: int, threshold: float
) -> DataFrame:
    """Return the pairs of keyed documents and items whose exact containment meets ``threshold``."""
    items_df, metrics = checkpoint_with_metrics(
        _explode_shingles(benchmark_df, [width])
        .distinct()
        .withColumnsRenamed({"id": "item_id", "key": "item_key"})
        .withColumn("item_shingles", F.count("*").over(Window.partitionBy("item_key"))),
        widths=collect_set(F.size(split("shingle", " "))),
    )
    widths = sorted(metrics["widths"]) or [width]
    sketches_df = checkpoint(_build_sketches(items_df, threshold))
    doc_hashes_df = (
        _prefilter_by_hash(_explode_shingles(docs_df, widths), sketches_df, "hash")
        .select("id", "key", "hash")
        .distinct()
    )
    candidates_df = checkpoint(
        doc_hashes_df.join(sketches_df, "hash")
        .groupBy("id", "key", "item_key", "needed_hits")
        .count()
        .filter(col("count") >= col("needed_hits"))
        .select("id", "key", "item_key")
    )

    candidate_docs_df = _prefilter_by_hash(docs_df, candidates_df, "key")
    prefiltered_df = _prefilter_by_hash(
        _explode_shingles(candidate_docs_df, widths), items_df, "hash"
    )
    doc_shingles_df = prefiltered_df.select("key", "shingle").distinct()
    return (
        candidates_df.join(items_df, "item_key")
        .join(doc_shingles_df, ["key", "shingle"])
        .groupBy("id", "key", "item_id", "item_key", "item_shingles")
        .agg(F.count("*").alias("shared_shingles"))
        .filter(
            col("shared_shingles")
            >= _min_shared_shingles(col("item_shingles"), threshold)
        )
    )


def find_leaks(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = MIN_CONTAINMENT,
    id_column="doc_id",
    text_column="text",
) -> DataFrame:
    """Return one row per document and benchmark item (``item_id``, ``text``) that it contains.

    The result has the ID column, ``item_id``, ``item_shingles``, ``shared_shingles`` and
    ``containment``: the exact fraction of the item's distinct shingles found anywhere in the
    document, which is at least ``threshold``. Words are lowercased runs of letters and digits.

    An item shorter than ``shingle_words`` is a single shingle and matches any document containing
    those words consecutively. Null texts and texts without words never match. Rows are
    deduplicated by ID and text; different texts with the same or a null ID are evaluated
    separately. Other columns are ignored.
    """
    keyed_dfs = _with_row_key(docs_df, id_column, text_column), _with_row_key(
        benchmark_df, "item_id", "text"
    )
    containment = col("shared_shingles") / col("item_shingles")
    return _find_verified_leaks(*keyed_dfs, shingle_words, threshold).select(
        col("id").alias(id_column),
        "item_id",
        "item_shingles",
        "shared_shingles",
        containment.alias("containment"),
    )


def drop_contaminated_docs(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = MIN_CONTAINMENT,
    id_column="doc_id",
    text_column="text",
) -> DataFrame:
    """Drop documents flagged by ``find_leaks``, keeping all columns and duplicates of the rest."""
    keyed_dfs = _with_row_key(docs_df, id_column, text_column), _with_row_key(
        benchmark_df, "item_id", "text"
    )
    contaminated_df = (
        _find_verified_leaks(*keyed_dfs, shingle_words, threshold)
        .select("id", "key")
        .distinct()
    )
    row_key = xxhash64(column(id_column), column(text_column))
    return LookupTable(contaminated_df, ["id", "key"]).unmatched(
        docs_df, on=[column(id_column), row_key]
    )
