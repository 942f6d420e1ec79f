"""Sales reports built from the current cleaned extract."""

from pyspark.sql import DataFrame, SparkSession

from tillwash.operators import baskets, sales
from tillwash.plans.cleansing import clean_retail
from tillwash.plans.sql_parts import CLEANED_LINES, RAW_AND_CLEANED_LINES, finite_sum
from tillwash.sources.tables import retail_lines

_CUSTOMER_LINES = f"""(FROM {CLEANED_LINES} WHERE "timestamp" IS NOT NULL AND customerid <> '00000')"""


def revenue_by_country_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate line, invoice and customer counts, units and revenue by country and month."""
    return sales.compute_monthly_revenue(clean_retail(spark, data_dir))


REVENUE_BY_COUNTRY_MONTH_SQL = f"""
    SELECT country, strftime("timestamp", '%Y-%m') AS month, count(*) AS line_count,
        count(DISTINCT invoiceno) AS invoice_count,
        count(DISTINCT nullif(customerid, '00000')) AS customer_count,
        {finite_sum("quantity")}::BIGINT AS total_quantity,
        {finite_sum("quantity * unitprice")} AS revenue
    FROM {CLEANED_LINES} GROUP BY 1, 2
"""


def top_products_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by quantity sold in each country."""
    return sales.find_best_sellers(clean_retail(spark, data_dir))


TOP_PRODUCTS_BY_COUNTRY_SQL = f"""
    SELECT country,
        (row_number() OVER (PARTITION BY country ORDER BY sum(quantity) DESC, stockcode))::INTEGER
            AS position,
        stockcode, sum(quantity)::BIGINT AS total_quantity, count(*) AS line_count
    FROM {CLEANED_LINES}
    WHERE stockcode <> '00000' AND quantity > 0 AND unitprice > 0 AND isfinite(unitprice)
    GROUP BY country, stockcode QUALIFY position <= 10
"""


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency, frequency and monetary (RFM) metrics for each known customer."""
    return sales.summarize_customers(clean_retail(spark, data_dir))


CUSTOMER_SUMMARY_SQL = f"""
    SELECT customerid, min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp,
        ((max(last_timestamp) OVER ())::DATE - last_timestamp::DATE)::INTEGER AS recency_days,
        count(DISTINCT (invoiceno, "timestamp")) FILTER (invoiceno IS NOT NULL) AS invoice_count,
        count(DISTINCT nullif(stockcode, '00000')) AS product_count,
        {finite_sum("quantity * unitprice")} AS revenue
    FROM {_CUSTOMER_LINES} GROUP BY customerid
"""


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer retention by monthly acquisition cohort."""
    return sales.compute_cohort_retention(clean_retail(spark, data_dir))


COHORT_RETENTION_SQL = f"""
    SELECT strftime(cohort, '%Y-%m') AS cohort_month,
        date_diff('month', cohort, "timestamp")::INTEGER AS months_since,
        count(DISTINCT customerid) AS active_customers,
        first(active_customers) OVER (PARTITION BY cohort_month ORDER BY months_since)
            AS cohort_size,
        active_customers / cohort_size AS retention
    FROM (
        SELECT *, min("timestamp") OVER (PARTITION BY customerid) AS cohort FROM {_CUSTOMER_LINES}
    )
    GROUP BY 1, 2
"""


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets that appear on at least 30 invoices with at least 0.2% support."""
    return baskets.find_frequent_itemsets(clean_retail(spark, data_dir))


FREQUENT_PRODUCT_SETS_SQL = f"""
    WITH RECURSIVE contents AS (
        SELECT DISTINCT dense_rank() OVER (ORDER BY invoiceno, "timestamp") AS basket, stockcode
        FROM {CLEANED_LINES}
        WHERE invoiceno IS NOT NULL AND "timestamp" IS NOT NULL AND stockcode <> '00000'
    ), holdings AS (
        SELECT DISTINCT basket, []::VARCHAR[] AS codes FROM contents
        UNION ALL
        SELECT basket, list_append(codes, stockcode) AS grown
        FROM holdings JOIN contents USING (basket) WHERE stockcode > coalesce(codes[-1], '')
        QUALIFY count(*) OVER (PARTITION BY grown)
            >= greatest(30, (SELECT max(basket) FROM contents) / 500)
    )
    SELECT array_to_string(codes, ',') AS stockcodes, len(codes)::INTEGER AS set_size,
        count(*) AS basket_count, count(*) / (SELECT max(basket) FROM contents) AS support
    FROM holdings WHERE len(codes) > 0 GROUP BY codes
"""


def product_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect changes in each product's monthly modal price to distinguish repricing from errors."""
    return sales.detect_price_changes(clean_retail(spark, data_dir))


PRODUCT_PRICE_CHANGES_SQL = f"""
    WITH usual AS (
        SELECT stockcode, strftime("timestamp", '%Y-%m') AS month, unitprice AS price, count(*) AS n
        FROM {CLEANED_LINES}
        WHERE stockcode <> '00000' AND month IS NOT NULL AND price > 0 AND isfinite(price)
        GROUP BY 1, 2, 3
        QUALIFY row_number() OVER (PARTITION BY stockcode, month ORDER BY count(*) DESC, price) = 1
    ), spells AS (
        SELECT stockcode, price, min(month) AS month, count(*) AS months, sum(n)::BIGINT AS n
        FROM (
            SELECT *, row_number() OVER (PARTITION BY stockcode ORDER BY month)
                - row_number() OVER (PARTITION BY stockcode, price ORDER BY month) AS island
            FROM usual
        ) GROUP BY stockcode, price, island
    ), placed AS (
        SELECT *, row_number() OVER (PARTITION BY stockcode ORDER BY month) AS place,
            sum(n) OVER same AS total, min(month) OVER same AS earliest,
            max(month) OVER same AS latest, log10(price) AS digits
        FROM spells WINDOW same AS (PARTITION BY stockcode, price)
    )
    SELECT * EXCLUDE (shifted) FROM (
        SELECT b.stockcode, b.month, a.price AS old_price, b.price AS new_price,
            b.price / a.price - 1 AS change, a.n AS old_price_lines, b.n AS new_price_lines,
            b.months AS months_held,
            abs(b.digits - a.digits) > 0.5
                AND abs(b.digits - a.digits - round(b.digits - a.digits)) < 0.01 AS shifted,
            CASE WHEN (shifted OR b.earliest < b.month) AND b.total > a.total THEN 'restored'
                WHEN shifted THEN 'decimal_slip' WHEN a.latest > b.month THEN 'temporary'
                WHEN a.total >= 3 AND b.total >= 3 AND b.months > 1 THEN 'lasting'
                ELSE 'unconfirmed' END AS verdict
        FROM placed a JOIN placed b ON a.stockcode = b.stockcode AND a.place + 1 = b.place
    )
"""


def net_sales_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's return rate and revenue net of returns."""
    return sales.compute_net_sales(retail_lines(spark, data_dir))


NET_SALES_BY_PRODUCT_SQL = rf"""
    SELECT c_stockcode AS stockcode,
        {finite_sum("c_quantity", "direction = 1")}::BIGINT AS sold_quantity,
        {finite_sum("c_quantity", "direction = -1")}::BIGINT AS returned_quantity,
        returned_quantity / nullif(sold_quantity, 0) AS return_rate,
        {finite_sum("direction * c_quantity * c_unitprice")} AS net_revenue
    FROM (
        SELECT *, CASE WHEN regexp_matches(invoiceno, '^\s*[Cc]') THEN -1
            WHEN quantity > 0 THEN 1 END AS direction
        FROM {RAW_AND_CLEANED_LINES}
    ) WHERE c_stockcode <> '00000' GROUP BY 1
"""
