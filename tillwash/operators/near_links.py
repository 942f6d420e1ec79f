"""Fuzzy matching of strings within edit distance 2, using exact segments as blocking keys.

If a string is split into three segments, two edits leave at least one intact and only slightly
shifted (Li, Deng, Wang and Feng, "Pass-Join", 2011). A string is therefore compared only with
candidates in the same scope that are zero to two characters shorter and have a segment it contains
at a valid offset. Oversized blocks skip pairwise comparison; their strings are grouped by
``near_text.build_edit_patterns`` instead.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, levenshtein, substr, xxhash64

from tillwash.functions.rows import explode_rows
from tillwash.operators.components import build_edges_by_shared_key
from tillwash.operators.lookup import LookupTable
from tillwash.operators.near_text import build_edit_patterns
from tillwash.session import checkpoint

_MAX_EDIT_DISTANCE = 2


def _generate_blocking_keys(
    texts_df: DataFrame, segment_specs: list[tuple[int, int, int]]
) -> DataFrame:
    """Emit a blocking key per string and (length difference, segment index, shift) spec."""
    length = F.length("text") - col("shorter")
    segment_index = col("third")

    def get_offset(index: Column) -> Column:
        return floor(length * index / 3)

    start = get_offset(segment_index) + col("shift")
    segment = substr(
        "text", start + 1, get_offset(segment_index + 1) - get_offset(segment_index)
    )
    spec_cols = "shorter", "third", "shift"
    exploded_df = texts_df.select(
        "*", explode_rows(dict(zip(spec_cols, spec)) for spec in segment_specs)
    )
    return exploded_df.select(
        *texts_df.columns,
        xxhash64("scope", length, segment_index, segment).alias("block")
    )


def build_fuzzy_match_edges(texts_df: DataFrame, max_block_size: int = 64) -> DataFrame:
    """Build edges (``a``, ``b``) between strings in the same scope within edit distance 2.

    The edges yield the same connected components as the full set of matching pairs.
    ``texts_df`` has distinct rows of ``scope``, ``text`` and a ``node`` ID for that combination.
    """
    index_df = _generate_blocking_keys(
        texts_df, [(0, segment_index, 0) for segment_index in range(3)]
    )
    probes_df = _generate_blocking_keys(
        texts_df,
        [
            (length_diff, segment_index, shift)
            for length_diff in range(_MAX_EDIT_DISTANCE + 1)
            for segment_index in range(3)
            for shift in range(-segment_index, segment_index + 1)
            if abs(length_diff - shift) <= _MAX_EDIT_DISTANCE - segment_index
        ],
    )
    block_sizes_df = index_df.groupBy("block").count()
    large_blocks = LookupTable(
        block_sizes_df.filter(col("count") > max_block_size).select("block"), ["block"]
    )
    small_blocks_df = (
        large_blocks.unmatched(index_df) if large_blocks.row_count else index_df
    )
    candidates_df = small_blocks_df.select(
        "block", col("node").alias("b"), col("text").alias("other")
    )
    is_canonical_order = (F.length("text") > F.length("other")) | (
        col("node") > col("b")
    )
    edges_df = (
        probes_df.join(candidates_df, "block")
        .filter(
            is_canonical_order & (levenshtein("text", "other", _MAX_EDIT_DISTANCE) >= 0)
        )
        .select(col("node").alias("a"), "b")
    )
    if not large_blocks.row_count:
        return edges_df
    fallback_df = checkpoint(large_blocks.matched(probes_df).drop("block").distinct())
    return edges_df.union(
        build_edges_by_shared_key(build_edit_patterns(fallback_df), ["pattern"])
    )
