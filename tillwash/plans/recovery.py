"""Missing-value imputation and record linkage using other rows of the current extract."""

from pyspark.sql import DataFrame, SparkSession

from tillwash.operators import dates, identity, recovery
from tillwash.operators.cleanse import clean_retail
from tillwash.plans.sql_parts import (
    CONDITIONS,
    CLEANED_LINES,
    RAW_AND_CLEANED_LINES,
    cleaned_subquery,
    normalize_text,
)
from tillwash.schema import RAW_COLUMNS
from tillwash.sources.tables import retail_lines


def description_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw lines missing a description, imputed with the product's most frequent one."""
    return recovery.fill_descriptions(retail_lines(spark, data_dir))


DESCRIPTION_FILL_SQL = f"""
    SELECT retail_lines.*, coalesce(usual, 'No Description') AS filled_description,
        coalesce(lines, 0) AS donor_rows
    FROM retail_lines LEFT JOIN (
        SELECT stockcode, description AS usual, count(*) AS lines
        FROM retail_lines WHERE description NOT IN ('', '?') GROUP BY 1, 2
        QUALIFY row_number() OVER (PARTITION BY stockcode ORDER BY lines DESC, usual) = 1
    ) USING (stockcode)
    WHERE {CONDITIONS["description_missing"]}
"""


def customer_id_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw lines with an unknown customer ID, imputed from the invoice when unambiguous."""
    return recovery.fill_customers(retail_lines(spark, data_dir))


CUSTOMER_ID_FILL_SQL = f"""
    WITH lines AS {RAW_AND_CLEANED_LINES}
    SELECT {", ".join(RAW_COLUMNS)}, coalesce(len(buyers), 0) AS known_customers,
        if(known_customers = 1, buyers[1], '00000') AS filled_customerid
    FROM lines LEFT JOIN (
        SELECT invoiceno, invoicedate, list(DISTINCT c_customerid) AS buyers
        FROM lines WHERE c_customerid <> '00000' GROUP BY ALL
    ) USING (invoiceno, invoicedate)
    WHERE c_customerid = '00000'
"""


def zero_price_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned lines with a zero or null price, forward-filled per product."""
    return recovery.fill_prices(clean_retail(retail_lines(spark, data_dir)))


ZERO_PRICE_FILL_SQL = f"""
    WITH lines AS {CLEANED_LINES}
    SELECT line.*, donor.unitprice AS filled_unitprice, donor."timestamp" AS price_timestamp
    FROM (SELECT * FROM lines WHERE coalesce(unitprice, 0) = 0) line LEFT JOIN LATERAL (
        SELECT unitprice, "timestamp" FROM lines
        WHERE stockcode = line.stockcode AND stockcode <> '00000' AND unitprice > 0
            AND isfinite(unitprice) AND "timestamp" <= line."timestamp"
        ORDER BY "timestamp" DESC, unitprice LIMIT 1
    ) donor ON true
"""


def cancellation_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each cancellation line to the sale it most likely reverses."""
    return recovery.match_cancellations(retail_lines(spark, data_dir))


_CANCELLATIONS = (
    f"(FROM retail_lines WHERE quantity < 0 AND {CONDITIONS['invoice_c_prefix']})"
)
_SALES = (
    f"(FROM retail_lines WHERE quantity > 0 AND NOT ({CONDITIONS['invoice_invalid']}))"
)
CANCELLATION_MATCHING_SQL = f"""
    WITH sales AS {cleaned_subquery(_SALES)}
    SELECT line.invoiceno, line.customerid, line.stockcode, line."timestamp", line.quantity,
        sale.invoiceno AS sale_invoiceno, sale."timestamp" AS sale_timestamp,
        sale.quantity AS sale_quantity
    FROM {cleaned_subquery(_CANCELLATIONS)} line LEFT JOIN LATERAL (
        SELECT * FROM sales
        WHERE customerid = line.customerid AND stockcode = line.stockcode
            AND '00000' NOT IN (customerid, stockcode) AND "timestamp" <= line."timestamp"
        ORDER BY "timestamp" DESC, invoiceno DESC, quantity DESC LIMIT 1
    ) sale ON true
"""


def product_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stock codes into products: connected components linked by shared descriptions."""
    return identity.group_stock_codes(clean_retail(retail_lines(spark, data_dir)))


PRODUCT_IDENTITY_GROUPS_SQL = f"""
    WITH RECURSIVE names AS (
        SELECT DISTINCT stockcode, description FROM {CLEANED_LINES}
        WHERE stockcode <> '00000' AND description NOT IN ('', 'No Description')
            AND unitprice > 0 AND isfinite(unitprice)
    ), links AS (
        SELECT DISTINCT a.stockcode AS near, b.stockcode AS far
        FROM names a JOIN names b USING (description)
    ), reached AS (
        SELECT near AS stockcode, far FROM links
        UNION SELECT stockcode, links.far FROM reached JOIN links ON reached.far = links.near
    )
    SELECT stockcode, min(far) AS group_code, count(*) AS group_size FROM reached GROUP BY stockcode
"""


def description_variant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each product's descriptions by edit distance and pick canonical spellings."""
    return identity.group_spellings(retail_lines(spark, data_dir))


# DuckDB computes edit distance on bytes, so each pair is first mapped to single-byte characters.
DESCRIPTION_VARIANT_GROUPS_SQL = f"""
    WITH RECURSIVE spellings AS (
        SELECT stockcode, description, count(*) AS row_count,
            regexp_extract_all({normalize_text("description")}, '.') AS letters
        FROM retail_lines WHERE stockcode IS NOT NULL AND description IS NOT NULL GROUP BY 1, 2
    ), links AS (
        SELECT stockcode, near, far FROM (
            SELECT stockcode, a.description AS near, b.description AS far, a.letters AS one,
                b.letters AS other, list_distinct(a.letters || b.letters) AS alphabet
            FROM spellings a JOIN spellings b USING (stockcode)
            WHERE near <> far AND abs(len(a.letters) - len(b.letters)) <= 2
        )
        WHERE levenshtein(
            coalesce(array_to_string([chr(list_position(alphabet, c)) FOR c IN one], ''), ''),
            coalesce(array_to_string([chr(list_position(alphabet, c)) FOR c IN other], ''), '')
        ) <= 2
    ), reached AS (
        SELECT stockcode, description, row_count, description AS far FROM spellings
        UNION
        SELECT reached.stockcode, description, row_count, links.far
        FROM reached JOIN links ON reached.stockcode = links.stockcode AND reached.far = links.near
    )
    SELECT reached.stockcode, reached.description, reached.row_count,
        first(far ORDER BY spellings.row_count DESC, far) AS standard_description,
        count(*) AS group_size
    FROM reached JOIN spellings
        ON reached.stockcode = spellings.stockcode AND reached.far = spellings.description
    GROUP BY ALL
"""


def country_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw country to its canonical spelling. Cleansing leaves countries unchanged."""
    return identity.standardize_spellings(retail_lines(spark, data_dir), "country")


COUNTRY_SPELLINGS_SQL = f"""
    SELECT country, count(*) AS row_count,
        first(country) OVER (PARTITION BY {normalize_text("country")} ORDER BY row_count DESC, country)
            AS standard_country
    FROM retail_lines WHERE country IS NOT NULL GROUP BY country
"""


def invoice_date_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer likely timestamps for raw dates that cleansing fails to parse or parses incorrectly."""
    return dates.recover_dates(retail_lines(spark, data_dir))
