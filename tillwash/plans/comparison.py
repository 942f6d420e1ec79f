"""Comparisons between the current and earlier extracts."""

from pyspark.sql import DataFrame, SparkSession

from tillwash.operators import compare
from tillwash.operators.cleanse import clean_retail
from tillwash.plans.sql_parts import cleaned_subquery, finite_sum, union_all
from tillwash.schema import RAW_COLUMNS
from tillwash.sources.tables import retail_earlier, retail_lines

BOTH_EXTRACTS = """(
    SELECT *, false AS today FROM retail_earlier UNION ALL SELECT *, true FROM retail_lines
)"""


def extract_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows added or removed since the earlier extract."""
    return compare.diff_rows(
        retail_earlier(spark, data_dir), retail_lines(spark, data_dir)
    )


EXTRACT_DIFF_SQL = f"""
    SELECT *, if(current_copies > earlier_copies, 'added', 'removed') AS change
    FROM (
        SELECT * EXCLUDE (today), count(*) FILTER (NOT today) AS earlier_copies,
            count(*) FILTER (today) AS current_copies
        FROM {BOTH_EXTRACTS} GROUP BY ALL
    ) WHERE earlier_copies <> current_copies
"""


def profile_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each raw column's completeness and distribution drift since the earlier extract."""
    return compare.compute_column_drift(
        retail_earlier(spark, data_dir), retail_lines(spark, data_dir)
    )


PROFILE_DRIFT_SQL = union_all(f"""SELECT '{name}' AS column_name,
        sum(if(value IS NULL, old_share, 0 * old_share)) AS earlier_null_share,
        sum(if(value IS NULL, new_share, 0 * new_share)) AS current_null_share,
        count(*) FILTER (old_rows > 0) AS earlier_distinct,
        count(*) FILTER (new_rows > 0) AS current_distinct,
        count(*) FILTER (old_rows = 0) AS new_values,
        count(*) FILTER (new_rows = 0) AS vanished_values,
        sum(abs(old_share - new_share)) / 2 AS distance
    FROM (
        SELECT {name} AS value, count(*) FILTER (NOT today) AS old_rows,
            count(*) FILTER (today) AS new_rows,
            old_rows / nullif(sum(old_rows) OVER (), 0) AS old_share,
            new_rows / nullif(sum(new_rows) OVER (), 0) AS new_share
        FROM {BOTH_EXTRACTS} GROUP BY 1
    )""" for name in RAW_COLUMNS)


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the last load's control totals with the current source, with a status per day."""
    loaded_df = clean_retail(retail_earlier(spark, data_dir))
    return compare.reconcile_days(
        loaded_df, clean_retail(retail_lines(spark, data_dir))
    )


LOAD_RECONCILIATION_SQL = f"""
    SELECT "timestamp"::DATE AS day, count(*) FILTER (NOT today) AS loaded_rows,
        count(*) FILTER (today) AS source_rows,
        {finite_sum("quantity", "NOT today")}::BIGINT AS loaded_quantity,
        {finite_sum("quantity", "today")}::BIGINT AS source_quantity,
        {finite_sum("quantity * unitprice", "NOT today")} AS loaded_amount,
        {finite_sum("quantity * unitprice", "today")} AS source_amount,
        CASE WHEN loaded_rows = 0 THEN 'not_loaded' WHEN source_rows = 0 THEN 'not_in_source'
            WHEN loaded_rows = source_rows AND loaded_quantity = source_quantity
                AND abs(loaded_amount - source_amount) < 0.0005 THEN 'balanced'
            ELSE 'different' END AS status
    FROM {cleaned_subquery(BOTH_EXTRACTS, keep=", today")} GROUP BY 1
"""
