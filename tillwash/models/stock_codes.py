"""Suggest missing stock codes by plurality vote among lines with a matching description."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    length,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    substr,
    xxhash64,
)

from tillwash.functions.numbers import is_positive
from tillwash.functions.repairs import is_known, null_if_unknown
from tillwash.functions.rows import most_frequent
from tillwash.functions.text import comparable
from tillwash.operators.cleanse import clean_retail
from tillwash.operators.identity import count_product_names
from tillwash.operators.lookup import lookup
from tillwash.session import checkpoint, shuffle_partitions

# Pseudocounts added to the vote total to lower the confidence for small samples.
_EXACT_MATCH_SMOOTHING = 1
_FUZZY_MATCH_SMOOTHING = 4


def _select_top_voted_code(votes: DataFrame, key: str) -> DataFrame:
    """Return each key's top ``stockcode``, its ``votes`` and the total votes (``turnout``)."""
    return (
        votes.groupBy(key, "stockcode")
        .agg(F.sum("votes").alias("votes"), F.sum("turnout").alias("turnout"))
        .groupBy(key)
        .agg(
            most_frequent("stockcode", "votes").alias("stockcode"),
            F.max("votes").alias("votes"),
            F.sum("turnout").alias("turnout"),
        )
    )


def _generate_typo_keys(df: DataFrame) -> DataFrame:
    """Explode each ``text`` into hashes of itself and of its single-character deletions.

    Texts that differ by one deletion, insertion, substitution or adjacent transposition share a
    ``typo_key``.
    """
    text, prefix_len = col("text"), col("_kept")
    variant = concat(substr(text, lit(1), prefix_len), substr(text, prefix_len + 2))
    partitioned = df.repartition(shuffle_partitions(df.sparkSession), "text")
    positions = partitioned.withColumn("_kept", explode(sequence(lit(0), length(text))))
    return positions.withColumn("typo_key", xxhash64(variant)).drop("text", "_kept")


def _select_best_fuzzy_match(texts: DataFrame, top_codes: DataFrame) -> DataFrame:
    """Match each text to the highest-voted entry in ``top_codes`` that shares a typo key."""
    indexed = checkpoint(texts.withColumn("number", monotonically_increasing_id()))
    queries = checkpoint(_generate_typo_keys(indexed))
    query_keys = queries.select("typo_key", lit(True).alias("is_wanted")).distinct()
    candidates = (
        lookup(_generate_typo_keys(top_codes), query_keys, ["typo_key"])
        .filter("is_wanted")
        .distinct()
    )
    matches = lookup(
        queries, _select_top_voted_code(candidates, "typo_key"), ["typo_key"]
    ).dropna()
    best_match = F.max(struct("votes", "turnout", "stockcode")).alias("strongest")
    results = matches.groupBy("number").agg(best_match)
    return indexed.join(results, "number").select("text", "strongest.*")


def suggest_stock_codes(raw: DataFrame) -> DataFrame:
    """Return a ``suggested_code``, or null, per cleaned description of lines with no known code.

    Lines with the same description, ignoring ASCII case and surrounding spaces, vote for their
    codes. Without an exact match, descriptions one typo away are used. ``confidence`` is the top
    code's smoothed vote share. Only lines with a positive raw price are included; the others are
    notes and adjustments.
    """
    lines = clean_retail(raw.filter(is_positive(col("unitprice"))))
    names = checkpoint(
        count_product_names(lines).withColumn("text", comparable(col("description")))
    )
    votes = names.filter(is_known("stockcode")).withColumns(
        {"votes": col("row_count"), "turnout": col("row_count")}
    )
    missing_codes = (
        names.filter(null_if_unknown("stockcode").isNull())
        .groupBy("description", "text")
        .agg(F.sum("row_count").alias("lost_rows"))
    )
    exact_matches = checkpoint(_select_top_voted_code(votes, "text"))
    unmatched = (
        missing_codes.select("text").distinct().join(exact_matches, "text", "left_anti")
    )
    fuzzy_matches = _select_best_fuzzy_match(unmatched, exact_matches)
    results = exact_matches.withColumn(
        "doubt", lit(_EXACT_MATCH_SMOOTHING)
    ).unionByName(fuzzy_matches.withColumn("doubt", lit(_FUZZY_MATCH_SMOOTHING)))
    return lookup(missing_codes, results, ["text"]).select(
        "description",
        "lost_rows",
        col("stockcode").alias("suggested_code"),
        (col("votes") / (col("turnout") + col("doubt"))).alias("confidence"),
    )
