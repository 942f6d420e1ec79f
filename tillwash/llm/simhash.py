"""Group near-duplicate documents by SimHash (Charikar, 2002; Manku, Jain and Das Sarma, 2007).

Fingerprints are deduplicated before any comparison. Their bits are then split into ``radius + 1``
bands: two fingerprints within the Hamming radius match on at least one band, so only those in the
same bucket need comparing. Oversized buckets are split recursively on their remaining bits, which
keeps each bucket small enough for one task without losing any matches.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    concat_ws,
    create_map,
    explode,
    lit,
    row_number,
    struct,
    xxhash64,
)

from tillwash.functions.rows import column, unique_column_name
from tillwash.llm.batches import (
    SPACE_BYTE,
    map_texts,
    segment_sums,
    concat_ranges,
    normalize_word_bytes,
)
from tillwash.llm.bit_planes import find_hamming_pairs, pack_bits
from tillwash.operators.components import label_components
from tillwash.operators.lookup import LookupTable, lookup
from tillwash.session import checkpoint

HASH_SEED = 42

# Lowercases ASCII letters and maps whitespace from tab through carriage return to a space.
_NORMALIZATION_TABLE = bytes(
    SPACE_BYTE if 0x09 <= byte <= 0x0D else byte for byte in range(256)
).lower()


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    data, offsets = normalize_word_bytes(texts, _NORMALIZATION_TABLE)
    word_ends = np.flatnonzero(data == SPACE_BYTE)
    word_starts = np.concatenate([[0], word_ends + 1])
    word_offsets = np.searchsorted(word_ends, offsets)
    word_counts = np.diff(word_offsets)
    shingle_counts = np.maximum(
        word_counts - shingle_words + 1, np.minimum(word_counts, 1)
    )
    first_words = concat_ranges(word_offsets[:-1], shingle_counts)
    last_words = (
        first_words
        + np.repeat(np.minimum(word_counts, shingle_words), shingle_counts)
        - 1
    )
    # Slice shingles lazily to avoid holding one Python object per word for very long texts.
    buffer = data.tobytes()
    spans = zip(word_starts[first_words].data, word_ends[last_words].data)
    digests = map(
        xxhash.xxh64_intdigest,
        (buffer[start:end] for start, end in spans),
        repeat(HASH_SEED),
    )
    hashes = np.fromiter(digests, np.uint64, len(first_words)).view(np.int64)
    bit_counts = np.stack(
        [segment_sums(hashes >> bit & 1, shingle_counts) for bit in range(64)], axis=1
    )
    return pa.array(
        pack_bits(2 * bit_counts > shingle_counts[:, None]).ravel().view(np.int64)
    )


def simhash_fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Return the 64-bit SimHash as a long: the bits set in over half of the XXH64 shingle hashes.

    Words are split on ASCII whitespace, and only ``A`` to ``Z`` are lowercased. A text with fewer
    than ``shingle_words`` words is a single shingle. Null, empty and blank texts get fingerprint 0.
    """
    return map_texts(
        text, lambda: partial(_compute_fingerprints, shingle_words), "long", 2**19
    )


def _refine_mask(mask: int, radius: int) -> list[int]:
    """Extend ``mask`` by each of ``radius + 1`` disjoint bands of unset bits, as signed longs."""
    free_bits = [
        -(2**63) if bit == 63 else 1 << bit for bit in range(64) if not mask >> bit & 1
    ]
    return [mask + sum(free_bits[band :: radius + 1]) for band in range(radius + 1)]


def _assign_buckets(nodes_df: DataFrame, radius: int, max_bucket: int) -> DataFrame:
    """Replicate distinct ``node`` fingerprints so any two within ``radius`` share a ``bucket``.

    A bucket with ``f`` unmasked bits holds at most ``2 ** f`` nodes, so splitting terminates.
    """
    df, masks, completed_dfs = (
        nodes_df.select("node", lit(0).cast("long").alias("mask")),
        [0],
        [],
    )
    while True:
        refined_masks = {mask: _refine_mask(mask, radius) for mask in masks}
        mask_map = create_map(
            *[lit(value) for entry in refined_masks.items() for value in entry]
        )
        df = df.select("node", explode(mask_map[col("mask")]).alias("mask"))
        mask = col("mask")
        df = df.withColumn("bucket", xxhash64(mask, mask.bitwiseAND(col("node"))))
        sizes_df = df.filter(64 - bit_count(mask) > radius).groupBy("bucket").count()
        oversized = LookupTable(
            sizes_df.filter(col("count") > max_bucket).drop("count"), ["bucket"]
        )
        if not oversized.row_count:
            return reduce(DataFrame.union, completed_dfs, df).select("bucket", "node")
        completed_dfs.append(oversized.unmatched(df))
        df = checkpoint(oversized.matched(df))
        masks = [mask for (mask,) in df.select("mask").distinct().collect()]


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Regroup sorted batches into ``[buckets, nodes]`` arrays without splitting any bucket."""
    buffer = np.empty((2, 0), np.int64)
    for batch in batches:
        buffer = np.hstack(
            [buffer, [batch["bucket"].to_numpy(), batch["node"].to_numpy()]]
        )
        complete, buffer = np.hsplit(
            buffer, [np.searchsorted(buffer[0], buffer[0, -1])]
        )
        yield complete
    yield buffer


def _union_trees(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the union-find trees of each index pair under the smallest root and return the roots."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _spanning_edges(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a spanning forest of each bucket's pairs within ``radius``, at most one edge per row."""
    for buckets, nodes in _rebatch_by_bucket(batches):
        roots = np.arange(len(nodes))
        bucket_ends = np.searchsorted(buckets, buckets, "right")
        for left, right in find_hamming_pairs(
            nodes.view(np.uint64), bucket_ends, radius
        ):
            roots = _union_trees(roots, left, right)
        has_parent = roots != np.arange(len(nodes))
        yield pa.record_batch({"a": nodes[has_parent], "b": nodes[roots[has_parent]]})


def cluster_fingerprints(
    nodes_df: DataFrame, radius: int, max_bucket: int = 2_048
) -> DataFrame:
    """Label distinct ``node`` longs by connected ``component``, linking those within ``radius``."""
    bucketed_df = _assign_buckets(nodes_df, radius, max_bucket).repartition("bucket")
    edges_df = bucketed_df.sortWithinPartitions("bucket", "node").mapInArrow(
        partial(_spanning_edges, radius), "a long, b long"
    )
    return label_components(nodes_df, edges_df)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    radius: int = 2,
    id_column="doc_id",
    text_column="text",
) -> DataFrame:
    """Return the id column, ``fingerprint`` and ``component_id`` for each row.

    ``component_id`` is the smallest id reachable through edges of Hamming distance at most
    ``radius``. Null, empty and blank texts share fingerprint 0 and are matched like any other.
    Duplicate rows are preserved. Null ids are skipped when labelling a group, so ``component_id``
    is null only if all its ids are. Other columns are ignored. Texts are read once and never
    shuffled.
    """
    node = simhash_fingerprint(column(text_column), shingle_words).alias("node")
    fingerprints_df = checkpoint(docs.select(column(id_column).alias("id"), node))
    nodes_df = checkpoint(
        fingerprints_df.groupBy("node").agg(F.min("id").alias("least_id"))
    )
    components_df = checkpoint(cluster_fingerprints(nodes_df, radius))
    canonical_df = components_df.groupBy("component").agg(
        F.min("least_id").alias("leader")
    )
    node_labels_df = lookup(components_df, canonical_df, ["component"]).select(
        "node", "leader"
    )
    return lookup(fingerprints_df, node_labels_df, ["node"]).toDF(
        id_column, "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    radius: int = 2,
    id_column="doc_id",
    text_column="text",
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from ``near_duplicate_groups``.

    The row with the smallest id is kept, with nulls last. Ties are broken by text hash, then
    arbitrarily. Exact duplicates are reduced before the texts are shuffled to avoid skew.
    """
    doc_id = column(id_column)
    text = column(text_column)
    row_key = concat_ws(":", doc_id, xxhash64(text))
    rank = struct(
        doc_id.isNull().alias("unnamed"), doc_id.alias("id"), row_key.alias("key")
    )
    fingerprints_df = docs.select(
        rank.alias("rank"), simhash_fingerprint(text, shingle_words).alias("node")
    )
    nodes_df = checkpoint(
        fingerprints_df.groupBy("node").agg(F.min("rank").alias("rank"))
    )
    key_column = unique_column_name("row_key", docs.columns)
    row_num_column = unique_column_name("copy", docs.columns)
    canonical_df = (
        cluster_fingerprints(nodes_df, radius)
        .groupBy("component")
        .agg(F.min("rank").alias("rank"))
    )
    row_num = row_number().over(Window.partitionBy(key_column).orderBy(key_column))
    deduped_df = (
        docs.withColumn(key_column, row_key)
        .withColumn(row_num_column, row_num)
        .filter(col(row_num_column) == 1)
    )
    # Spark would push a semi join below the window. The canonical keys are unique, so an inner
    # join is equivalent.
    return deduped_df.join(
        canonical_df.select(col("rank.key").alias(key_column)), key_column
    ).drop(key_column, row_num_column)
