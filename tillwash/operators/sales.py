"""Sales reports built on the cleaned table.

Cleansing takes absolute values, so cancellations count as sales. Only ``compute_net_sales``, which
reads the raw data, subtracts them.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    desc,
    isnotnull,
    lag,
    least,
    lit,
    log10,
    months_between,
    rint,
    row_number,
    struct,
    trunc,
    try_divide,
    unix_date,
    when,
)

from tillwash.functions import formats
from tillwash.functions.numbers import finite_or_null, is_positive, line_amount, total
from tillwash.functions.repairs import is_known, null_if_unknown
from tillwash.functions.rows import most_frequent
from tillwash.functions.times import format_year_month, utc_day, utc_month
from tillwash.operators.cleanse import with_cleaned
from tillwash.operators.filters import filter_without_pushdown
from tillwash.operators.profile import value_counts
from tillwash.session import checkpoint_with_metrics

# Log10 tolerance (about 2%): a price with a misplaced decimal point may have been rounded to cents.
_SHIFT_TOLERANCE = 0.01


def filter_dated_customer_lines(cleaned_df: DataFrame) -> DataFrame:
    """Keep line items with a non-null timestamp and a known customer."""
    return filter_without_pushdown(
        cleaned_df, isnotnull("timestamp") & is_known("customerid")
    )


def with_recency(customers_df: DataFrame, last_purchase_date: Column) -> DataFrame:
    """Add ``recency_days``, the days from a customer's last purchase to the latest one overall."""
    epoch_day = unix_date(last_purchase_date)
    checkpointed_df, metrics = checkpoint_with_metrics(
        customers_df, latest=F.max(epoch_day)
    )
    return checkpointed_df.withColumn(
        "recency_days", lit(metrics["latest"]).cast("int") - epoch_day
    )


def compute_monthly_revenue(cleaned_df: DataFrame) -> DataFrame:
    """Compute line, invoice and customer counts, units and revenue per country and month."""
    # Two distinct counts expand their input threefold, so pre-aggregate to invoice level first.
    invoices_df = cleaned_df.groupBy(
        "country", utc_month(col("timestamp")).alias("month"), "invoiceno", "customerid"
    ).agg(
        F.count("*").alias("lines"),
        F.sum("quantity").alias("units"),
        F.sum(line_amount()).alias("amount"),
    )
    return invoices_df.groupBy("country", "month").agg(
        F.sum("lines").alias("line_count"),
        count_distinct("invoiceno").alias("invoice_count"),
        count_distinct(null_if_unknown("customerid")).alias("customer_count"),
        total(col("units")).alias("total_quantity"),
        total(col("amount")).alias("revenue"),
    )


def find_best_sellers(cleaned_df: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` products per country by units sold at a positive price."""
    sales_df = cleaned_df.filter((col("quantity") > 0) & is_positive(col("unitprice")))
    totals_df = (
        filter_without_pushdown(sales_df, is_known("stockcode"))
        .groupBy("country", "stockcode")
        .agg(
            F.sum("quantity").alias("total_quantity"), F.count("*").alias("line_count")
        )
    )
    # Spark applies the rank filter per task before the shuffle, so country partitions stay small.
    rank_window = Window.partitionBy("country").orderBy(
        desc("total_quantity"), "stockcode"
    )
    return totals_df.select(
        "country",
        row_number().over(rank_window).alias("position"),
        "stockcode",
        "total_quantity",
        "line_count",
    ).filter(col("position") <= count)


def summarize_customers(cleaned_df: DataFrame) -> DataFrame:
    """Compute recency, invoice count, product count and revenue for each known customer."""
    customers_df = (
        filter_dated_customer_lines(cleaned_df)
        .groupBy("customerid")
        .agg(
            F.min("timestamp").alias("first_timestamp"),
            F.max("timestamp").alias("last_timestamp"),
            count_distinct("invoiceno", "timestamp").alias("invoice_count"),
            count_distinct(null_if_unknown("stockcode")).alias("product_count"),
            total(line_amount()).alias("revenue"),
        )
    )
    return with_recency(customers_df, utc_day(col("last_timestamp"))).select(
        "customerid",
        "first_timestamp",
        "last_timestamp",
        "recency_days",
        "invoice_count",
        "product_count",
        "revenue",
    )


def compute_cohort_retention(cleaned_df: DataFrame) -> DataFrame:
    """Compute customer retention for each monthly cohort by months since first purchase."""
    activity_df = (
        filter_dated_customer_lines(cleaned_df)
        .select("customerid", trunc(utc_day(col("timestamp")), "month").alias("month"))
        .distinct()
    )
    # In both windows, each partition has at most one row per calendar month.
    cohorts_df = activity_df.withColumn(
        "cohort", F.min("month").over(Window.partitionBy("customerid"))
    )
    counts_df = cohorts_df.groupBy("cohort", "month").agg(
        F.count("*").alias("active_customers")
    )
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort"))
    return counts_df.select(
        format_year_month(col("cohort")).alias("cohort_month"),
        months_between("month", "cohort").cast("int").alias("months_since"),
        "active_customers",
        cohort_size.alias("cohort_size"),
        (col("active_customers") / cohort_size).alias("retention"),
    )


def _find_price_runs(cleaned_df: DataFrame) -> DataFrame:
    """Group each product's months into runs of the same modal price, keyed by start ``month``."""
    priced_df = cleaned_df.filter(is_positive(col("unitprice")))
    dated_df = filter_without_pushdown(
        priced_df, is_known("stockcode") & isnotnull("timestamp")
    )
    with_month_df = dated_df.withColumn("month", utc_month(col("timestamp")))
    modal_prices_df = (
        value_counts(with_month_df, "stockcode", "month", "unitprice")
        .groupBy("stockcode", "month")
        .agg(
            most_frequent("unitprice", "row_count").alias("price"),
            F.max("row_count").alias("n"),
        )
    )
    # Window partitions here and in ``detect_price_changes`` have at most one row per calendar month.
    product_window = Window.partitionBy("stockcode").orderBy("month")
    is_run_start = ~col("price").eqNullSafe(lag("price").over(product_window))
    return (
        modal_prices_df.withColumn("start", when(is_run_start, col("month")))
        .withColumn("month", F.max("start").over(product_window))
        .groupBy("stockcode", "month", "price")
        .agg(F.count("*").alias("months"), F.sum("n").alias("lines"))
    )


def detect_price_changes(cleaned_df: DataFrame, min_lines: int = 3) -> DataFrame:
    """Find months in which a product's modal price differs from its previous month with sales.

    Each row has the line counts of the old and new price runs, and the first matching verdict:

    ``restored``: a decimal shift or temporary change reverts to a price with more total lines.
    ``decimal_slip``: the new price is the old price times a power of ten.
    ``temporary``: the old price returns later.
    ``lasting``: held for at least two months, and both prices total at least ``min_lines`` lines.
    ``unconfirmed``: the change is too recent or has too little data to classify.
    """
    product_window = Window.partitionBy("stockcode").orderBy("month")
    price_window = Window.partitionBy("stockcode", "price")
    price_run = struct(
        "price",
        "lines",
        F.sum("lines").over(price_window).alias("all_lines"),
        F.min("month").over(price_window).alias("first_start"),
        F.max("month").over(price_window).alias("last_start"),
    )
    old_run = col("old")
    new_run = col("new")
    month = col("month")
    log_ratio = log10(new_run["price"]) - log10(old_run["price"])
    is_decimal_shift = (rint(log_ratio) != 0) & (
        F.abs(log_ratio - rint(log_ratio)) < _SHIFT_TOLERANCE
    )
    is_possible_reversion = is_decimal_shift | (new_run["first_start"] < month)
    has_min_lines = least(old_run["all_lines"], new_run["all_lines"]) >= min_lines
    verdict = (
        when(
            is_possible_reversion & (new_run["all_lines"] > old_run["all_lines"]),
            "restored",
        )
        .when(is_decimal_shift, "decimal_slip")
        .when(old_run["last_start"] > month, "temporary")
        .when(has_min_lines & (col("months") > 1), "lasting")
        .otherwise("unconfirmed")
    )
    runs_df = _find_price_runs(cleaned_df).withColumn("new", price_run)
    changes_df = runs_df.withColumn("old", lag("new").over(product_window)).filter(
        old_run.isNotNull()
    )
    return changes_df.select(
        "stockcode",
        "month",
        old_run["price"].alias("old_price"),
        new_run["price"].alias("new_price"),
        (new_run["price"] / old_run["price"] - 1).alias("change"),
        old_run["lines"].alias("old_price_lines"),
        new_run["lines"].alias("new_price_lines"),
        col("months").alias("months_held"),
        verdict.alias("verdict"),
    )


def compute_net_sales(raw_df: DataFrame) -> DataFrame:
    """Compute units sold, units returned and revenue net of returns for each known product.

    A return is any line of a cancellation invoice, regardless of its sign or the invoice number's
    padding or case. Other negative quantities are inventory adjustments, not sales or returns.
    """
    quantity = F.abs(col("quantity").cast("bigint"))
    is_return = coalesce(
        col("invoiceno").rlike(formats.CANCELLATION_PREFIX_PATTERN), lit(False)
    )
    is_sale = (col("quantity") > 0) & ~is_return
    amount = finite_or_null(
        when(is_return, -quantity).otherwise(quantity) * F.abs("unitprice")
    )
    sold_quantity = total(when(is_sale, quantity))
    returned_quantity = total(when(is_return, quantity))
    return (
        filter_without_pushdown(
            with_cleaned(raw_df, "stockcode"), is_known("clean_stockcode")
        )
        .groupBy(col("clean_stockcode").alias("stockcode"))
        .agg(
            sold_quantity.alias("sold_quantity"),
            returned_quantity.alias("returned_quantity"),
            try_divide(returned_quantity, sold_quantity).alias("return_rate"),
            total(when(is_sale | is_return, amount)).alias("net_revenue"),
        )
    )
