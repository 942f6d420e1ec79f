"""Find strings within edit distance 2, exactly and without pairwise comparison.

Two strings are at most two insertions, deletions or substitutions apart if and only if both match
a pattern ``head ? middle ? tail``, where the wildcard ``?`` matches zero or one character. Strings
are therefore grouped by pattern, and all members of a group match without further verification.

A string of length n matches about 2n^2 patterns, but most can be pruned:

- The first edit can be placed at the end of the common prefix, and the last at the start of the
  common suffix. Heads and tails therefore end only at *branch points*, where strings in a scope
  diverge.
- At a branch point, at least one of the two strings leaves the majority branch. A string therefore
  generates no patterns for a head and tail where it follows the majority branch at both. A match
  on minority branches at both can reconstruct that string and propagates the pattern to it (based
  on Cole, Gottlieb and Lewenstein, 2004).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    explode,
    isnotnull,
    left,
    length,
    lit,
    nullif,
    posexplode,
    reverse,
    right,
    sequence,
    struct,
    substr,
    when,
    xxhash64,
)

from tillwash.functions.rows import explode_rows, most_frequent
from tillwash.operators.filters import filter_without_pushdown
from tillwash.operators.lookup import lookup
from tillwash.operators.profile import value_counts
from tillwash.session import checkpoint, shuffle_partitions

# Branch points are first narrowed to chunks of this length to limit the cost of long strings.
_CHUNK_LENGTH = 128


def _digest(*cols: Column | str) -> Column:
    """Return a 128-bit hash to use in place of strings that would be expensive to shuffle."""
    return struct(*[xxhash64(lit(half), *cols).alias(half) for half in ("high", "low")])


def _split_at_branch_points(chunks_df: DataFrame, chunk_length: int) -> DataFrame:
    """Split each ``piece`` into smaller chunks and keep those that contain a branch point.

    ``length`` is the length of the prefix before a chunk and ``start`` is that prefix's hash.
    """
    chunk, offset = col("piece"), col("at")
    # Repartition before the explode: Spark sizes tasks by input bytes and ignores the fan-out.
    repartitioned_df = chunks_df.repartition(
        shuffle_partitions(chunks_df.sparkSession), "node"
    )
    exploded_df = repartitioned_df.withColumn(
        "at", explode(sequence(lit(0), length(chunk), lit(chunk_length)))
    )
    split_df = exploded_df.select(
        "node",
        "forward",
        (col("length") + offset).alias("length"),
        _digest(col("start"), left(chunk, offset)).alias("start"),
        substr(chunk, offset + 1, lit(chunk_length)).alias("piece"),
    )
    chunks_differ = F.min(xxhash64(chunk)) != F.max(xxhash64(chunk))
    branch_points_df = (
        split_df.groupBy("start").agg(chunks_differ.alias("is_fork")).filter("is_fork")
    )
    return checkpoint(
        lookup(split_df, branch_points_df, ["start"]).filter("is_fork").drop("is_fork")
    )


def _find_branch_points(texts_df: DataFrame) -> DataFrame:
    """Return each node's prefixes (``heads``) and suffixes (``tails``) that end at a branch point.

    Each has a ``length`` and, if the string is on a minority branch there, the most frequent next
    character in ``usual``.
    """
    directions = explode_rows(
        {
            "forward": is_forward,
            "length": 0,
            "start": _digest("scope", lit(is_forward)),
            "piece": text,
        }
        for is_forward, text in [(True, col("text")), (False, reverse("text"))]
    )
    branches_df = _split_at_branch_points(
        _split_at_branch_points(texts_df.select("node", directions), _CHUNK_LENGTH), 1
    )
    counts_by_prefix = value_counts(branches_df, "start", "piece").groupBy("start")
    majority_df = counts_by_prefix.agg(
        most_frequent("piece", "row_count").alias("usual")
    )
    branch_point = struct("length", nullif("usual", "piece").alias("usual"))
    return (
        lookup(branches_df, majority_df, ["start"])
        .groupBy("node")
        .agg(
            collect_list(when(col("forward"), branch_point)).alias("heads"),
            collect_list(when(~col("forward"), branch_point)).alias("tails"),
        )
    )


def _build_direct_patterns(branch_points_df: DataFrame) -> DataFrame:
    """Return each string's own patterns as ``head`` and ``tail`` branch points plus literal parts."""
    text = col("text")
    head_length = col("head.length")
    tail_length = col("tail.length")
    remaining_length = length(text) - head_length
    branch_tails = when(isnotnull("head.usual"), col("tails")).otherwise(
        col("unusual_tails")
    )
    # If strings differ only by an insertion, the tail follows the wildcards, not a branch point.
    adjacent_tails = [
        struct(
            (remaining_length - gap).alias("length"),
            lit(None).cast("string").alias("usual"),
        )
        for gap in range(3)
    ]
    gaps = explode_rows(
        {"first_gap": first, "last_gap": last} for first in (0, 1) for last in (0, 1)
    )
    middle_length = remaining_length - tail_length - col("first_gap") - col("last_gap")
    is_branch_tail = col("index") >= len(adjacent_tails)
    return (
        branch_points_df.withColumn(
            "unusual_tails", F.filter("tails", lambda tail: tail.usual.isNotNull())
        )
        .withColumn("head", explode("heads"))
        .select(
            "*",
            posexplode(concat(array(*adjacent_tails), branch_tails)).alias(
                "index", "tail"
            ),
        )
        .select("*", gaps)
        .filter(
            (tail_length >= 0)
            & ((middle_length == 0) | ((middle_length > 0) & is_branch_tail))
        )
        .select(
            *["node", "scope", "head", "tail"],
            left(text, head_length).alias("head_text"),
            substr(text, head_length + col("first_gap") + 1, middle_length).alias(
                "middle_text"
            ),
            right(text, tail_length).alias("tail_text"),
        )
    )


def _propagate_patterns(patterns_df: DataFrame, texts_df: DataFrame) -> DataFrame:
    """Propagate patterns built on two minority branches to matching majority-branch strings."""
    wildcard_values = explode_rows(
        {"first": first, "last": last}
        for first in (col("head.usual"), "")
        for last in (col("tail.usual"), "")
    )
    candidate_text = concat("head_text", "first", "middle_text", "last", "tail_text")
    candidates_df = (
        patterns_df.filter(isnotnull("head.usual") & isnotnull("tail.usual"))
        .select("*", wildcard_values)
        .select("pattern", _digest("scope", candidate_text).alias("whole"))
    )
    existing_df = texts_df.select(_digest("scope", "text").alias("whole"), "node")
    matched_df = filter_without_pushdown(
        lookup(candidates_df, existing_df, ["whole"]), isnotnull("node")
    )
    return matched_df.select("node", "pattern")


def build_edit_patterns(texts_df: DataFrame) -> DataFrame:
    """Return (``node``, ``pattern``) rows for distinct strings.

    ``texts_df`` has ``scope``, ``text`` and a ``node`` ID for that combination. Two nodes share a
    pattern if and only if they have the same scope and their strings are within edit distance 2.
    """
    branch_points_df = texts_df.join(_find_branch_points(texts_df), "node")
    repartitioned_df = checkpoint(
        branch_points_df.repartition(shuffle_partitions(texts_df.sparkSession))
    )
    patterns_df = _build_direct_patterns(repartitioned_df).withColumn(
        "pattern", _digest("scope", "head_text", "middle_text", "tail_text")
    )
    direct_df = patterns_df.select("node", "pattern")
    return checkpoint(direct_df.unionByName(_propagate_patterns(patterns_df, texts_df)))
