"""Frequent itemset mining for market basket analysis.

Itemsets are extended one item at a time. Each basket containing a frequent itemset has a ``tail``
of candidate extensions, and identical baskets are collapsed into one row with a ``weight``. Tails
are partitioned by itemset and counted locally, which avoids shuffling every item pair. Unlike in
MLlib's FP-growth, hot items are salted (the ``lane`` column) to spread their tails across tasks.

Baskets retain only frequent items. At most ``mean basket size / min_support`` items can be
frequent, so array sizes stay bounded even if a single invoice grows with the table.
"""

import math
from fractions import Fraction
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    ceil,
    col,
    collect_list,
    count,
    explode,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    rank,
    sequence,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tillwash.functions.repairs import is_known
from tillwash.functions.rows import alias_columns
from tillwash.operators.filters import filter_without_pushdown
from tillwash.operators.lookup import LookupTable
from tillwash.operators.pair_counts import PAIRS_SCHEMA, strong_pairs
from tillwash.operators.quantiles import rank_values
from tillwash.session import (
    checkpoint,
    checkpoint_with_metrics,
    checkpoint_iteration,
    shuffle_partitions,
    get_task_count,
)

_BASKET = ("invoiceno", "timestamp")
_SHORT_TAIL = 200

# Maximum number of baskets per itemset to count in one task.
LANE_BASKETS = 500_000

PAIRS_PER_TASK = 20_000_000


def _filter_frequent(rows: DataFrame, min_count: int) -> DataFrame:
    counts = rows.groupBy(*rows.columns).agg(count("*").alias("basket_count"))
    return counts.filter(col("basket_count") >= min_count)


def _explode_tails(tails: DataFrame, name: str) -> DataFrame:
    """Explode all but the last ``tail`` item into ``name``, with the items after it as the tail.

    The cost is quadratic in tail length, so long tails are split across tasks.
    """
    size, index = F.size("tail"), col("index")
    num_splits = least(ceil(F.pow(size / _SHORT_TAIL, 2)).cast("int"), size - 1)
    long_tails = (
        tails.filter(size > _SHORT_TAIL)
        .withColumn("share", explode(sequence(lit(0), num_splits - 1)))
        .repartition(shuffle_partitions(tails.sparkSession))
    )
    short_tails = tails.filter(size.between(2, _SHORT_TAIL)).withColumn("share", lit(0))
    return (
        short_tails.unionByName(long_tails)
        .withColumn("index", explode(sequence("share", size - 2, num_splits)))
        .withColumns(
            {name: get("tail", index), "tail": F.slice("tail", index + 2, size)}
        )
        .drop("share", "index")
    )


def _find_frequent_extensions(
    tails: DataFrame, prefix_cols: list[str], items: LookupTable, min_count: int
) -> DataFrame:
    """Return each prefix itemset's frequent one-item extensions with their basket counts."""
    num_salts = ceil(col("item_baskets") / LANE_BASKETS)
    salted = items.attach_to(tails, on=prefix_cols[:1]).select(
        *tails.columns,
        num_salts.alias("lanes"),
        pmod(xxhash64("tail"), num_salts).alias("lane"),
    )
    is_frequent = col("basket_count") >= min_count
    return (
        salted.repartition(shuffle_partitions(tails.sparkSession), *prefix_cols, "lane")
        .withColumn("item", explode("tail"))
        .groupBy(*prefix_cols, "lane", "lanes", "item")
        .agg(F.sum("weight").alias("basket_count"))
        .filter(is_frequent | (col("lanes") > 1))
        .groupBy(*prefix_cols, "item")
        .agg(F.sum("basket_count").alias("basket_count"))
        .filter(is_frequent)
    )


def _mine_larger_itemsets(
    baskets: DataFrame, items: LookupTable, min_count: int
) -> list[DataFrame]:
    """Return frequent ``items`` and their ``basket_count``, one DataFrame per size from two up."""
    itemsets, prefix_cols, tails = [], [], baskets
    while True:
        item_col = f"item_{len(prefix_cols)}"
        tails = _explode_tails(tails, item_col)
        prefix_cols.append(item_col)
        extensions = checkpoint(
            _find_frequent_extensions(tails, prefix_cols, items, min_count)
        )
        itemsets.append(
            extensions.select(
                array(*prefix_cols, "item").alias("items"), "basket_count"
            )
        )

        # Apriori pruning: a two-item extension is frequent only if both one-item extensions are.
        options = extensions.groupBy(*prefix_cols).agg(
            collect_list("item").alias("options")
        )
        extendable = LookupTable(options.filter(F.size("options") > 1), prefix_cols)
        if not extendable.row_count:
            return itemsets
        pruned = extendable.attach_to(tails).select(
            *prefix_cols, "weight", array_intersect("tail", "options").alias("tail")
        )
        candidates = filter_without_pushdown(pruned, F.size("tail") > 1)
        tails, metrics = checkpoint_iteration(
            candidates, len(prefix_cols), count=count("*")
        )
        if not metrics["count"]:
            return itemsets


def _index_frequent_items(basket_items: DataFrame, min_count: int) -> LookupTable:
    """Index frequent stock codes by ascending basket count (``item_baskets``)."""
    sort_key = struct("basket_count", "stockcode").alias("value")
    frequent = _filter_frequent(basket_items.select("stockcode"), min_count)
    indexed = rank_values(
        frequent.select(sort_key, lit(1).alias("row_count")), keys=[]
    ).select(
        "value.stockcode",
        col("value.basket_count").alias("item_baskets"),
        col("first_rank").cast("int").alias("item"),
    )
    return LookupTable(indexed, ["stockcode"])


def _build_partitioned_tails(
    basket_items: DataFrame, basket_keys: list[str], items: LookupTable
) -> DataFrame:
    """Return ``item``, ``tail`` and ``weight`` rows, partitioned by item and salt."""
    spark = basket_items.sparkSession
    size = F.size("tail")
    num_salts = ceil(col("item_baskets") / LANE_BASKETS)
    # Salted items sort last in a basket, so their salt counts are indexed from its end.
    baskets, metrics = checkpoint_with_metrics(
        items.attach_to(basket_items)
        .filter(isnotnull("item"))
        .groupBy(*basket_keys)
        .agg(
            sort_array(collect_list("item")).alias("tail"),
            sort_array(collect_list(when(num_salts > 1, num_salts)), asc=False).alias(
                "lanes"
            ),
        )
        .groupBy("tail", "lanes")
        .agg(count("*").alias("weight"))
        .repartition(shuffle_partitions(spark)),
        pairs=F.sum(size.cast("long") * (size - 1) / 2),
    )
    salt = pmod(xxhash64("tail"), get("lanes", size))
    return (
        _explode_tails(baskets, "item")
        .select("item", "tail", "weight", salt.alias("lane"))
        .repartition(
            get_task_count(spark, metrics["pairs"] or 0, PAIRS_PER_TASK), "item", "lane"
        )
        .sortWithinPartitions("item")
        .drop("lane")
    )


def find_frequent_pairs(
    basket_items: DataFrame, basket_keys: list[str], min_count: int, strongest: int
) -> DataFrame:
    """Return unique ``stockcode``/``other`` pairs with ``basket_count`` of at least ``min_count``.

    ``basket_items`` has one row per basket and stock code; ``basket_keys`` identify a basket.
    All pairs are counted, but only those in either product's top ``strongest`` by cosine similarity
    (including ties) are returned, so tasks can prune the rest before the shuffle.
    """
    items = _index_frequent_items(basket_items, min_count)
    # Safe to collect: n input rows have at most sqrt(2n) distinct basket counts.
    levels = sorted(
        map(tuple, items.rows.groupBy("item_baskets").agg(F.min("item")).collect())
    )
    count_partition_pairs = partial(
        strong_pairs,
        levels=levels,
        lane_baskets=LANE_BASKETS,
        min_count=min_count,
        strongest=strongest,
    )
    cosine_window = Window.partitionBy("item").orderBy(
        (col("basket_count") / col("norm")).desc()
    )
    canonical_pair = {
        "item": least("item", "other"),
        "other": greatest("item", "other"),
    }
    pairs = (
        _build_partitioned_tails(basket_items, basket_keys, items)
        .mapInArrow(count_partition_pairs, PAIRS_SCHEMA)
        .repartition("item")
        .groupBy("item", "other")
        .agg(F.sum("basket_count").alias("basket_count"), F.max("norm").alias("norm"))
        .filter(col("basket_count") >= min_count)
        .withColumn("rank", rank().over(cosine_window))
        .filter(col("rank") <= strongest)
        .select(*alias_columns(canonical_pair), "basket_count")
        .distinct()
    )
    codes = LookupTable(
        items.rows.select("item", col("stockcode").alias("code")), ["item"]
    )
    with_stockcode = codes.attach_to(pairs).withColumnRenamed("code", "stockcode")
    return codes.attach_to(with_stockcode, on=["other"]).select(
        "stockcode", col("code").alias("other"), "basket_count"
    )


def find_frequent_itemsets(
    lines: DataFrame, min_baskets: int = 30, min_support: float = 0.002
) -> DataFrame:
    """Return all frequent itemsets of known stock codes, of any size.

    A basket is the set of codes on cleaned lines sharing an invoice number and timestamp. An
    itemset must appear in at least ``min_baskets`` baskets and a fraction ``min_support`` of all.
    """
    is_valid = isnotnull("invoiceno") & isnotnull("timestamp") & is_known("stockcode")
    basket_items = checkpoint(
        filter_without_pushdown(lines, is_valid)
        .select(*_BASKET, "stockcode")
        .distinct()
    )
    basket_total = basket_items.select(*_BASKET).distinct().count()
    min_count = max(min_baskets, math.ceil(Fraction(str(min_support)) * basket_total))

    # Assigning IDs by ascending frequency gives the most common items the shortest tails.
    products = LookupTable(
        _filter_frequent(basket_items.select("stockcode"), min_count)
        .orderBy("basket_count", "stockcode")
        .withColumn("item", monotonically_increasing_id()),
        ["stockcode"],
    )
    baskets = checkpoint(
        products.attach_to(basket_items)
        .filter(isnotnull("item"))
        .groupBy(*_BASKET)
        .agg(sort_array(collect_list("item")).alias("tail"))
        .groupBy("tail")
        .agg(count("*").alias("weight"))
        .repartition(shuffle_partitions(lines.sparkSession))
    )
    items = LookupTable(
        products.rows.withColumnRenamed("basket_count", "item_baskets"), ["item"]
    )
    singletons = products.rows.select(array("item").alias("items"), "basket_count")
    itemsets = reduce(
        DataFrame.unionByName,
        _mine_larger_itemsets(baskets, items, min_count),
        singletons,
    )
    return (
        items.attach_to(itemsets.withColumn("item", explode("items")))
        .groupBy("items", "basket_count")
        .agg(array_join(sort_array(collect_list("stockcode")), ",").alias("stockcodes"))
        .select(
            "stockcodes",
            F.size("items").alias("set_size"),
            "basket_count",
            try_divide("basket_count", lit(basket_total)).alias("support"),
        )
    )
