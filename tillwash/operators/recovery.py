"""Use other invoice lines to recover values that the fixed rules can only default or discard."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, isnotnull, lit, struct, when

from tillwash.functions.checks import flag
from tillwash.functions.numbers import is_positive
from tillwash.functions.repairs import is_known
from tillwash.functions.rows import most_frequent
from tillwash.operators.as_of import as_of_join
from tillwash.operators.cleanse import clean_retail, cleaned_value
from tillwash.operators.consistency import has_invoice_key
from tillwash.operators.filters import filter_without_pushdown
from tillwash.operators.lookup import lookup
from tillwash.operators.profile import value_counts
from tillwash.schema import INVOICE_KEY, NO_DESCRIPTION, UNKNOWN_ID
from tillwash.session import checkpoint


def fill_descriptions(raw: DataFrame) -> DataFrame:
    """Return lines missing a description, with the most frequent one for their raw stock code."""
    is_missing = flag("description_missing")
    donors = raw.filter(
        ~is_missing & (col("description") != "") & isnotnull("stockcode")
    )
    most_frequent_descriptions = (
        value_counts(donors, "stockcode", "description")
        .groupBy("stockcode")
        .agg(
            most_frequent("description", "row_count").alias("filled_description"),
            F.max("row_count").alias("donor_rows"),
        )
    )
    filled = lookup(raw.filter(is_missing), most_frequent_descriptions, ["stockcode"])
    return filled.fillna({"filled_description": NO_DESCRIPTION, "donor_rows": 0})


def fill_customers(raw: DataFrame) -> DataFrame:
    """Return unknown-customer lines, with their invoice's customer if exactly one is known."""
    customer_id = cleaned_value("customerid")
    invoiced_lines = raw.filter(has_invoice_key())
    invoice_customers = invoiced_lines.select(
        *INVOICE_KEY, customer_id.alias("buyer")
    ).distinct()
    is_customer_known = is_known("buyer")
    invoice_stats = invoice_customers.groupBy(*INVOICE_KEY).agg(
        count_if(is_customer_known).alias("known_customers"),
        F.min(when(is_customer_known, col("buyer"))).alias("buyer"),
        bool_or(~is_customer_known).alias("has_gap"),
    )
    # Only invoices with both known and unknown customers can supply a fill value, and they are rare.
    mixed_invoices = invoice_stats.filter(
        col("has_gap") & (col("known_customers") > 0)
    ).select(
        *INVOICE_KEY,
        "known_customers",
        when(col("known_customers") == 1, col("buyer")).alias("filled_customerid"),
    )
    filled = lookup(raw.filter(customer_id == UNKNOWN_ID), mixed_invoices, INVOICE_KEY)
    return filled.fillna({"known_customers": 0, "filled_customerid": UNKNOWN_ID})


def fill_prices(lines: DataFrame) -> DataFrame:
    """Return cleaned lines with a zero or null price, each with its product's last known price.

    Timestamp ties are broken by the lowest price. Later prices are never used.
    """
    price = col("unitprice")
    donors = filter_without_pushdown(
        lines.filter(is_positive(price)), is_known("stockcode") & isnotnull("timestamp")
    )
    unpriced = checkpoint(lines.filter(price.isNull() | (price == 0)))
    matched = as_of_join(
        unpriced, donors.withColumn("value", price), ["stockcode"], pick=F.min
    )
    return matched.select(
        *lines.columns,
        col("match.value").alias("filled_unitprice"),
        col("match.timestamp").alias("price_timestamp"),
    )


def match_cancellations(raw: DataFrame) -> DataFrame:
    """As-of join each cancellation line to the latest sale for the same customer and product.

    A high match rate means that negative quantities are real returns, not entry errors. Timestamp
    ties between sales are broken by the greatest invoice number, then the greatest quantity.
    """
    join_keys = ["customerid", "stockcode"]
    columns = ["invoiceno", *join_keys, "timestamp", "quantity"]
    is_cancellation = flag("quantity_negative") & flag("invoice_c_prefix")
    cancellations = checkpoint(
        clean_retail(raw.filter(is_cancellation)).select(*columns)
    )
    # Few customers cancel a given product, so nearly all sales are filtered out before any sorting.
    cancelled_keys = (
        cancellations.filter(is_known("customerid") & is_known("stockcode"))
        .select(*join_keys, lit(True).alias("is_cancelled"))
        .distinct()
    )
    sales = raw.filter((col("quantity") > 0) & ~flag("invoice_invalid")).select(
        "invoicedate",
        *[
            cleaned_value(name).alias(name)
            for name in ["invoiceno", *join_keys, "quantity"]
        ],
    )
    candidate_sales = filter_without_pushdown(
        lookup(sales, cancelled_keys, join_keys), col("is_cancelled")
    ).select(
        *join_keys,
        cleaned_value("timestamp").alias("timestamp"),
        struct("invoiceno", "quantity").alias("value"),
    )
    matched = as_of_join(
        cancellations,
        filter_without_pushdown(candidate_sales, isnotnull("timestamp")),
        join_keys,
    )
    return matched.select(
        *columns,
        col("match.value.invoiceno").alias("sale_invoiceno"),
        col("match.timestamp").alias("sale_timestamp"),
        col("match.value.quantity").alias("sale_quantity"),
    )
