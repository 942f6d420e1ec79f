"""Entity resolution: group stock codes by product and cluster description spelling variants."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, isnotnull, md5, unhex

from tillwash.functions.numbers import is_positive
from tillwash.functions.repairs import is_known
from tillwash.functions.rows import most_frequent
from tillwash.functions.text import comparable
from tillwash.operators.components import label_components, build_edges_by_shared_key
from tillwash.operators.filters import filter_without_pushdown
from tillwash.operators.lookup import lookup
from tillwash.operators.near_links import build_fuzzy_match_edges
from tillwash.operators.profile import value_counts
from tillwash.schema import NO_DESCRIPTION
from tillwash.session import checkpoint


def count_product_names(lines_df: DataFrame) -> DataFrame:
    """Return the ``row_count`` per cleaned stock code and description for positively priced lines.

    This excludes staff notes, which appear on unpriced lines. Default descriptions are dropped too.
    """
    counts_df = value_counts(
        lines_df.filter(is_positive(col("unitprice"))), "stockcode", "description"
    )
    return filter_without_pushdown(
        counts_df, ~col("description").isin("", NO_DESCRIPTION)
    )


def group_stock_codes(lines_df: DataFrame) -> DataFrame:
    """Group known stock codes into connected components linked by shared descriptions.

    ``group_code`` is the smallest code in the group and ``group_size`` is the number of codes.
    """
    names_df = checkpoint(
        filter_without_pushdown(
            count_product_names(lines_df), is_known("stockcode")
        ).select(col("stockcode").alias("node"), "description")
    )
    edges_df = build_edges_by_shared_key(names_df, ["description"])
    components_df = checkpoint(
        label_components(names_df.select("node").distinct(), edges_df)
    )
    groups_df = components_df.groupBy("component").agg(
        F.min("node").alias("group_code"), count("*").alias("group_size")
    )
    return lookup(components_df, groups_df, ["component"]).select(
        col("node").alias("stockcode"), "group_code", "group_size"
    )


def group_spellings(raw_df: DataFrame) -> DataFrame:
    """Cluster each raw stock code's descriptions, transitively linking those within two edits.

    Leading and trailing spaces and ASCII case are ignored. ``standard_description`` is the most
    frequent spelling in the group and ``group_size`` is the number of spellings.
    """
    non_null_df = raw_df.filter(isnotnull("stockcode") & isnotnull("description"))
    normalized_text = comparable(col("description"))
    node_id = unhex(md5(concat(md5("stockcode"), normalized_text)))
    spellings_df = checkpoint(
        value_counts(non_null_df, "stockcode", "description").withColumns(
            {"scope": col("stockcode"), "text": normalized_text, "node": node_id}
        )
    )
    edges_df = build_fuzzy_match_edges(
        checkpoint(spellings_df.select("scope", "text", "node").distinct())
    )
    components_df = checkpoint(
        label_components(spellings_df.drop("scope", "text"), edges_df)
    )
    canonical_df = components_df.groupBy("component").agg(
        most_frequent("description", "row_count").alias("standard_description"),
        count("*").alias("group_size"),
    )
    return lookup(components_df, canonical_df, ["component"]).drop("node", "component")


def standardize_spellings(df: DataFrame, column: str) -> DataFrame:
    """Map each value of a text column to its most frequent variant, ignoring case and padding."""
    counts_df = value_counts(df.filter(isnotnull(column)), column)
    spellings_df = checkpoint(counts_df.withColumn("_text", comparable(col(column))))
    canonical = most_frequent(column, "row_count").alias(f"standard_{column}")
    return lookup(
        spellings_df, spellings_df.groupBy("_text").agg(canonical), ["_text"]
    ).drop("_text")
