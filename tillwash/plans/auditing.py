"""Data quality audits of the current extract: violation counts, samples and trends."""

from pyspark.sql import DataFrame, SparkSession

from tillwash.operators import audit, consistency
from tillwash.operators.invoice_numbers import find_missing_invoice_numbers
from tillwash.plans.sql_parts import (
    CONDITIONS,
    CLEANED_LINES,
    RAW_AND_CLEANED_LINES,
    union_all,
)
from tillwash.schema import RAW_COLUMNS
from tillwash.sources.tables import retail_lines


def audit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows flagged by each check and register ``violations_<check>`` views."""
    raw_df = retail_lines(spark, data_dir)
    audit.register_violation_views(raw_df)
    return audit.count_flagged(raw_df)


AUDIT_REPORT_SQL = union_all(
    f"""SELECT '{name}' AS check_name, count(*) FILTER ({CONDITIONS[name]}) AS flagged_rows,
        count(*) AS total_rows, flagged_rows / nullif(total_rows, 0) AS flagged_share
    FROM retail_lines"""
    for name in audit.AUDIT_CHECKS
)


def violation_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of up to 20 distinct flagged raw rows per check."""
    return audit.sample_violations(retail_lines(spark, data_dir))


def format_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stock code counts per format with the total row count, before and after repair."""
    return audit.reconcile_stock_code_formats(retail_lines(spark, data_dir))


FORMAT_RECONCILIATION_SQL = union_all(
    f"""SELECT '{stage}' AS stage,
        count(*) FILTER (regexp_matches(stockcode, '{numeric_regex}')) AS plain_rows,
        count(*) FILTER (regexp_matches(stockcode, '{suffix_regex}')) AS lettered_rows,
        count(*) FILTER (NOT regexp_matches(stockcode, '{numeric_regex}|{suffix_regex}')) AS unmatched_rows,
        count(*) FILTER (stockcode IS NULL) AS null_rows, count(*) AS total_rows,
        plain_rows + lettered_rows = total_rows AS reconciled
    FROM {table}"""
    for stage, table, numeric_regex, suffix_regex in [
        ("raw", "retail_lines", r"^\d{5}$", r"\d{5}[a-zA-Z]$"),
        ("cleaned", CLEANED_LINES, r"\d{5}$", r"\d{5}[A-Z]$"),
    ]
)


def defect_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows per combination of the seven defect flags."""
    return audit.count_defect_combinations(retail_lines(spark, data_dir))


DEFECT_COMBINATIONS_SQL = f"""
    SELECT customerid IS NULL AS customerid_null,
        {CONDITIONS["description_missing"]} AS description_missing,
        (quantity < 0) IS TRUE AS quantity_negative,
        (unitprice <= 0) IS TRUE AS unitprice_not_positive,
        {CONDITIONS["invoice_c_prefix"]} IS TRUE AS invoice_c_prefix,
        stockcode IS DISTINCT FROM c_stockcode AS stockcode_changed,
        c_timestamp IS NULL AS date_unreadable, count(*) AS row_count
    FROM {RAW_AND_CLEANED_LINES} GROUP BY ALL
"""


def daily_quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily missing and negative value rates, alerting above twice the prior 7-day rate."""
    return consistency.compute_daily_alerts(retail_lines(spark, data_dir))


_DAILY_COUNTS = union_all(
    f"""SELECT c_timestamp::DATE AS day, '{name}' AS check_name, count(*) AS row_count,
        count(*) FILTER ({CONDITIONS[name]}) AS flagged_rows
    FROM {RAW_AND_CLEANED_LINES} WHERE c_timestamp IS NOT NULL GROUP BY 1"""
    for name in consistency.DAILY_CHECKS
)
DAILY_QUALITY_ALERTS_SQL = f"""
    WITH days AS ({_DAILY_COUNTS})
    SELECT today.*, today.flagged_rows / today.row_count AS flagged_share,
        sum(past.flagged_rows) / sum(past.row_count) AS baseline_share,
        (today.flagged_rows * sum(past.row_count) > 2 * sum(past.flagged_rows) * today.row_count)
            IS TRUE AS alert
    FROM days today LEFT JOIN days past
        ON today.check_name = past.check_name AND today.day - past.day BETWEEN 1 AND 7
    GROUP BY 1, 2, 3, 4
"""


def completeness_by_country_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of non-null customer ID and description counts by country and month."""
    return consistency.build_completeness_cube(retail_lines(spark, data_dir))


COMPLETENESS_BY_COUNTRY_MONTH_SQL = f"""
    SELECT ['country_month', 'country', 'month', 'total'][1 + grouping(country, month)] AS level,
        country, month, count(*) AS row_count, count(customerid) AS customerid_count,
        count(description) AS description_count,
        count(*) FILTER ({" IS NOT NULL AND ".join(RAW_COLUMNS)} IS NOT NULL) AS complete_rows
    FROM (SELECT *, strftime(c_timestamp, '%Y-%m') AS month FROM {RAW_AND_CLEANED_LINES})
    GROUP BY CUBE (country, month) HAVING count(*) > 0
"""


def column_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check functional dependencies between raw columns before relying on them for imputation."""
    return consistency.count_dependency_violations(retail_lines(spark, data_dir))


COLUMN_DEPENDENCIES_SQL = union_all(
    f"""SELECT '{determinant}' AS determinant, '{dependent}' AS dependent,
        coalesce(sum(lines), 0)::BIGINT AS row_count, count(*) AS determinant_values,
        count(*) FILTER (variants > 1) AS conflicting_values,
        coalesce(sum(lines - most), 0)::BIGINT AS violating_rows
    FROM (
        SELECT sum(n) AS lines, count(*) AS variants, max(n) AS most
        FROM (SELECT {determinant}, count(*) AS n FROM retail_lines
              WHERE {determinant} IS NOT NULL AND {dependent} IS NOT NULL GROUP BY {determinant}, {dependent})
        GROUP BY {determinant}
    )""" for determinant, dependent in consistency.EXPECTED_DEPENDENCIES
)


def invoice_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invoices with more than one distinct customer or country."""
    return consistency.find_conflicting_invoices(retail_lines(spark, data_dir))


INVOICE_CONFLICTS_SQL = f"""
    SELECT invoiceno, invoicedate, count(*) AS line_count,
        count(DISTINCT nullif(c_customerid, '00000')) AS customer_count,
        count(DISTINCT country) AS country_count
    FROM {RAW_AND_CLEANED_LINES} WHERE invoiceno IS NOT NULL AND invoicedate IS NOT NULL
    GROUP BY ALL HAVING customer_count > 1 OR country_count > 1
"""


def invoice_number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the invoice number sequence, overall or within one numbering cycle."""
    return find_missing_invoice_numbers(retail_lines(spark, data_dir))


INVOICE_NUMBER_GAPS_SQL = rf"""
    WITH uses AS (
        SELECT DISTINCT regexp_extract(invoiceno, '\d+')::INTEGER AS used, c_timestamp AS moment,
            NOT regexp_matches(invoiceno, '[Cc]') AS is_sale
        FROM {RAW_AND_CLEANED_LINES} WHERE regexp_full_match(invoiceno, '\s*[A-Za-z]?\d{{6}}\s*')
    ), fortnights AS (
        SELECT used, floor(epoch(moment) / 604800) - back AS fortnight, min(moment) AS seen,
            min(epoch(moment)) FILTER (is_sale) AS sold
        FROM uses, (VALUES (0), (1)) AS steps(back) WHERE moment IS NOT NULL GROUP BY 1, 2
    ), edges AS (
        SELECT *, bool_or(reused) OVER nearby AND count(*) OVER nearby > 1 AS is_edge
        FROM (
            SELECT *, max(sold) OVER same - min(sold) OVER same > 1209600 AS reused
            FROM fortnights WINDOW same AS (PARTITION BY used)
        ) WINDOW nearby AS (
            PARTITION BY fortnight ORDER BY used RANGE BETWEEN 10 PRECEDING AND 10 FOLLOWING
        )
    ), skipped AS (
        SELECT DISTINCT used + 1 AS first_missing, lead(used) OVER run - 1 AS last_missing,
            seen AS skipped_after
        FROM edges WINDOW run AS (PARTITION BY fortnight ORDER BY used)
        QUALIFY is_edge AND lead(is_edge) OVER run AND lead(seen) OVER run >= seen
    ), unused AS (
        SELECT used + 1 AS first_missing, lead(used) OVER (ORDER BY used) - 1 AS last_missing
        FROM (SELECT DISTINCT used FROM uses)
    )
    SELECT first_missing, last_missing, last_missing - first_missing + 1 AS missing_count,
        skipped_after
    FROM unused FULL JOIN skipped USING (first_missing, last_missing) WHERE missing_count > 0
"""
