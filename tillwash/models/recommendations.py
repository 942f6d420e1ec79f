"""Recommend products that each customer has not bought yet.

Recommendations interleave two sources. Most slots go to the products with the most buyers, which
are the most likely next purchases for any customer. The rest come from item-item similarity:
products often first bought on the same invoice as one of the customer's purchases. Customers are
never cross-joined with the catalogue. All product pairs on an invoice are counted within tasks, so
that step is quadratic in invoice size; the other steps are linear in their input.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    desc,
    explode,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    row_number,
    sequence,
    sqrt,
    struct,
)

from tillwash.functions.repairs import is_known
from tillwash.functions.rows import explode_rows
from tillwash.operators.baskets import find_frequent_pairs
from tillwash.operators.cleanse import clean_retail
from tillwash.operators.filters import filter_without_pushdown
from tillwash.operators.lookup import LookupTable, lookup
from tillwash.operators.quantiles import rank_values
from tillwash.session import checkpoint, checkpoint_with_metrics, get_task_count

NEIGHBOURS_PER_PRODUCT = 3

# Number of popular products listed before each similar product.
POPULAR_PER_NEIGHBOUR = 4

# Minimum support: a pair with fewer shared buyers may co-occur by chance.
_MIN_SHARED_BUYERS = 2

_PURCHASE_KEY = ["customerid", "stockcode"]
_PURCHASES_PER_TASK = 100_000


def get_first_purchases(raw_df: DataFrame) -> DataFrame:
    """Return the earliest purchase ``timestamp`` for each known customer and product."""
    sales_df = clean_retail(raw_df.filter(col("quantity") > 0))
    is_valid = isnotnull("timestamp") & is_known("customerid") & is_known("stockcode")
    grouped_sales = filter_without_pushdown(sales_df, is_valid).groupBy(*_PURCHASE_KEY)
    return grouped_sales.agg(F.min("timestamp").alias("timestamp"))


def _top_n_per_group(
    df: DataFrame, group_key: str, count: int, *order_by: Column | str
) -> DataFrame:
    """Return each group's top rows with their ``position``. Spark limits before the shuffle."""
    position = row_number().over(Window.partitionBy(group_key).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= count)


def _recommend_popular_products(
    purchases_df: DataFrame, buyer_counts: LookupTable, count: int
) -> DataFrame:
    """Return each customer's top ``count`` unpurchased products by number of buyers.

    For a customer with ``n`` purchases, only the top ``n + count`` products need to be checked.
    """
    sort_key = struct((-col("buyers")).alias("rarity"), "stockcode").alias("value")
    ranking_df = rank_values(
        buyer_counts.rows.select(sort_key, lit(1).alias("row_count")), keys=[]
    )
    candidate_count = least(col("count") + count, lit(buyer_counts.row_count))
    ranks = explode(sequence(lit(0), candidate_count - 1)).alias("first_rank")
    candidates_df = lookup(
        purchases_df.groupBy("customerid").count().select("customerid", ranks),
        ranking_df.select("first_rank", "value.stockcode"),
        ["first_rank"],
    )
    unpurchased_df = candidates_df.join(purchases_df, _PURCHASE_KEY, "left_anti")
    return _top_n_per_group(unpurchased_df, "customerid", count, "first_rank").select(
        *_PURCHASE_KEY, "position"
    )


def _find_similar_products(
    purchases_df: DataFrame, buyer_counts: LookupTable
) -> DataFrame:
    """Return each product's nearest neighbours (``companions``) by co-purchase cosine similarity.

    Two products count as co-purchased if a customer first bought both at the same time.
    """
    basket_key = ["customerid", "timestamp"]
    pairs_df = find_frequent_pairs(
        purchases_df, basket_key, _MIN_SHARED_BUYERS, NEIGHBOURS_PER_PRODUCT
    )
    pair = col("stockcode"), col("other")
    symmetric_pairs = explode_rows(
        {"stockcode": a, "other": b} for a, b in (pair, pair[::-1])
    )
    cooccurrence_df = pairs_df.select(
        symmetric_pairs, col("basket_count").alias("count")
    )
    with_buyers_df = buyer_counts.attach_to(cooccurrence_df).withColumnRenamed(
        "buyers", "own_buyers"
    )
    cosine = col("count") / sqrt(col("buyers").cast("double") * col("own_buyers"))
    scored_df = buyer_counts.attach_to(with_buyers_df, on=["other"]).withColumn(
        "cosine", cosine
    )
    top_pairs_df = _top_n_per_group(
        scored_df, "stockcode", NEIGHBOURS_PER_PRODUCT, desc("cosine"), "other"
    )
    neighbours = collect_list(struct("other", "cosine")).alias("companions")
    return top_pairs_df.groupBy("stockcode").agg(neighbours)


def recommend(purchases_df: DataFrame, count: int = 10) -> DataFrame:
    """Recommend up to ``count`` unpurchased products per customer in ``get_first_purchases``.

    Returns ``customerid``, a 1-based ``position``, ``stockcode`` and a descending ``score``: the
    reciprocal of the rank assigned by the product's source (popularity or similarity).
    """
    purchases_df, metrics = checkpoint_with_metrics(purchases_df, count=F.count("*"))
    buyer_counts = LookupTable(
        purchases_df.groupBy("stockcode").agg(F.count("*").alias("buyers")),
        ["stockcode"],
    )
    popular_df = checkpoint(
        _recommend_popular_products(purchases_df, buyer_counts, count)
    )
    neighbours_df = lookup(
        purchases_df.select(*_PURCHASE_KEY),
        _find_similar_products(purchases_df, buyer_counts),
        ["stockcode"],
    )
    excluded_df = purchases_df.select(*_PURCHASE_KEY).union(
        popular_df.select(*_PURCHASE_KEY)
    )
    # A null cosine marks exclusions. Each customer has at most a few rows per catalogue product.
    candidates_df = (
        neighbours_df.select("customerid", inline("companions"))
        .withColumnRenamed("other", "stockcode")
        .unionByName(excluded_df, allowMissingColumns=True)
        .repartition(
            get_task_count(
                purchases_df.sparkSession, metrics["count"], _PURCHASES_PER_TASK
            ),
            "customerid",
        )
        .groupBy(*_PURCHASE_KEY)
        .agg(
            F.round(F.sum("cosine"), 9).alias("affinity"),
            bool_or(isnull("cosine")).alias("is_taken"),
        )
        .filter(~col("is_taken"))
    )
    personalized_df = _top_n_per_group(
        candidates_df,
        "customerid",
        count // POPULAR_PER_NEIGHBOUR,
        desc("affinity"),
        "stockcode",
    )
    rank = col("position")
    scored_df = popular_df.select(*_PURCHASE_KEY, (1 / rank).alias("score")).union(
        personalized_df.select(*_PURCHASE_KEY, 1 / (POPULAR_PER_NEIGHBOUR * rank + 0.5))
    )
    recommendations_df = _top_n_per_group(scored_df, "customerid", count, desc("score"))
    return recommendations_df.select("customerid", "position", "stockcode", "score")
