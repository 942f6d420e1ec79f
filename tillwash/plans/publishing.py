"""Trial runs of the write jobs. Output files and tables go to the shared work directory."""

from pyspark.sql import DataFrame, SparkSession

from tillwash.jobs import incremental, quarantine
from tillwash.jobs.cleanse_files import cleanse_with_checks
from tillwash.jobs.star_schema import FACT_LAYOUT, StarSchema
from tillwash.operators.audit import CLEANSING_CHECKS
from tillwash.operators.cleanse import clean_retail
from tillwash.plans.comparison import BOTH_EXTRACTS
from tillwash.plans.sql_parts import (
    CONDITIONS,
    CLEANED_LINES,
    DISTINCT_MESSAGES,
    cleaned_subquery,
    csv_round_trip,
    union_all,
)
from tillwash.schema import CLEAN_COLUMNS
from tillwash.session import work_folder
from tillwash.sources.csv_files import read_cleaned, write_csv
from tillwash.sources.invoice_slices import InvoiceSlices
from tillwash.sources.tables import (
    retail_earlier,
    retail_feed,
    retail_lines,
    table_path,
)
from tillwash.sources.warehouse import WarehouseTable


def csv_sink_create(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned lines to a new CSV directory and read them back."""
    output_dir = work_folder(spark, "cleaned_csv")
    write_csv(clean_retail(retail_lines(spark, data_dir)), output_dir)
    return read_cleaned(spark, output_dir)


CSV_SINK_CREATE_SQL = f"SELECT * FROM {csv_round_trip(CLEANED_LINES)}"


def csv_sink_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a CSV export of the previous cleaned extract with the current one and read it."""
    output_dir = work_folder(spark, "cleaned_csv")
    for read_extract in (retail_earlier, retail_lines):
        write_csv(
            clean_retail(read_extract(spark, data_dir)), output_dir, overwrite=True
        )
    return read_cleaned(spark, output_dir)


CSV_SINK_OVERWRITE_SQL = CSV_SINK_CREATE_SQL


def table_truncate_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the warehouse table after full loads of the previous and current cleaned extracts."""
    table = WarehouseTable.scratch(spark, "retail")
    for read_extract in (retail_earlier, retail_lines):
        table.replace(clean_retail(read_extract(spark, data_dir)))
    return table.read()


TABLE_TRUNCATE_LOAD_SQL = f"SELECT * FROM {CLEANED_LINES}"


def checked_cleanse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write cleaned lines to a new CSV directory and return check counts before and after."""
    return cleanse_with_checks(
        retail_lines(spark, data_dir),
        table_path(data_dir, "retail_lines"),
        work_folder(spark, "checked_csv"),
    )


CHECKED_CLEANSE_SQL = f"WITH lines AS {CLEANED_LINES}\n" + union_all(
    f"""SELECT '{check_name}' AS check_name,
        (SELECT count(*) FROM retail_lines WHERE {raw_condition}) AS rows_before,
        (SELECT count(*) FROM lines WHERE {cleaned_condition}) AS rows_after"""
    for check_name, raw_condition, cleaned_condition in [
        ("all_rows", "true", "true"),
        ("date_null", "invoicedate IS NULL", '"timestamp" IS NULL'),
        *[(check, CONDITIONS[check], CONDITIONS[check]) for check in CLEANSING_CHECKS],
    ]
)


def quarantine_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cleaned line with its accepted or quarantined status and any failure reasons."""
    accepted_table = WarehouseTable.scratch(spark, "accepted")
    quarantine_table = WarehouseTable.scratch(
        spark, "quarantined", quarantine.QUARANTINE_LAYOUT
    )
    quarantine.split_cleaned_lines(
        retail_lines(spark, data_dir), accepted_table, quarantine_table
    )
    return quarantine.read_accepted_and_quarantined(accepted_table, quarantine_table)


QUARANTINE_SPLIT_SQL = f"""
    SELECT * EXCLUDE (faults), if(faults = '', 'accepted', 'quarantined') AS status,
        nullif(faults, '') AS reasons
    FROM (
        SELECT *, concat_ws(',',
            if("timestamp" IS NULL, 'timestamp', NULL),
            if(({CONDITIONS["invoice_invalid"]}) IS NOT FALSE, 'invoiceno', NULL),
            if(quantity IS NULL, 'quantity', NULL),
            if(isfinite(unitprice) IS NOT TRUE, 'unitprice', NULL),
            if(coalesce(stockcode, '00000') = '00000', 'stockcode', NULL)) AS faults
        FROM {CLEANED_LINES}
    )
"""


def invoice_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed's new and corrected invoices into the cleaned table and return the result."""
    raw_df = retail_lines(spark, data_dir)
    layout = incremental.mergeable_layout(InvoiceSlices.for_year_of(raw_df.count()))
    table = WarehouseTable.scratch(spark, "retail", layout)
    incremental.load_mergeable(raw_df, table)
    incremental.merge_invoices(retail_feed(spark, data_dir), table)
    return table.read().select(*CLEAN_COLUMNS, "message_id")


INVOICE_UPSERT_SQL = f"""
    WITH merged AS (
        SELECT * FROM retail_lines ANTI JOIN retail_feed USING (invoiceno, invoicedate)
        UNION ALL BY NAME
        SELECT * FROM {DISTINCT_MESSAGES}
        QUALIFY invoiceno IS NULL OR invoicedate IS NULL
            OR sent_at = max(sent_at) OVER (PARTITION BY invoiceno, invoicedate)
    )
    SELECT * FROM {cleaned_subquery("merged", keep=", message_id")}
"""


def changed_month_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the previous extract, refresh from the current one and report the action per month."""
    table = WarehouseTable.scratch(spark, "retail", incremental.MONTHLY_LAYOUT)
    table.replace(
        incremental.with_month_partition(clean_retail(retail_earlier(spark, data_dir)))
    )
    return incremental.refresh_changed_months(retail_lines(spark, data_dir), table)


CHANGED_MONTH_REFRESH_SQL = f"""
    SELECT coalesce(strftime("timestamp", '%Y-%m'), 'unknown') AS month,
        CASE WHEN sum(copies_before) = 0 THEN 'added' WHEN sum(copies_after) = 0 THEN 'removed'
            WHEN bool_and(copies_before = copies_after) THEN 'kept' ELSE 'replaced' END AS action,
        sum(copies_before)::BIGINT AS rows_before, sum(copies_after)::BIGINT AS rows_after
    FROM (
        SELECT * EXCLUDE (today), count(*) FILTER (NOT today) AS copies_before,
            count(*) FILTER (today) AS copies_after
        FROM {cleaned_subquery(BOTH_EXTRACTS, keep=", today")} GROUP BY ALL
    ) GROUP BY 1
"""


def star_schema_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the previous and current extracts and return all product and customer versions."""
    star_schema = StarSchema.around(WarehouseTable.scratch(spark, "facts", FACT_LAYOUT))
    for load_id, read_extract in enumerate((retail_earlier, retail_lines), start=1):
        star_schema.load(clean_retail(read_extract(spark, data_dir)), load_id)
    return star_schema.version_report()


STAR_SCHEMA_LOAD_SQL = f"""
    WITH lines AS {cleaned_subquery(BOTH_EXTRACTS, keep=", today")}, labelled AS (
        SELECT today, dimension, coalesce(member, '00000') AS member, label, count(*) AS n,
            sum(quantity) AS units
        FROM (
            SELECT *, 'product' AS dimension, stockcode AS member, description AS label FROM lines
            UNION ALL SELECT *, 'customer', customerid, country FROM lines
        ) GROUP BY ALL
    ), members AS (
        SELECT today, dimension, member, sum(n) AS n, sum(units) AS units,
            first(label ORDER BY label IS NULL, n DESC, label) AS label
        FROM labelled GROUP BY ALL
    ), versions AS (
        SELECT dimension, member, if(bool_and(today), 2, 1) AS opened_load,
            if(bool_or(today), NULL, 2) AS closed_load,
            opened_load * 1000000000000 - 1
                + row_number() OVER (PARTITION BY dimension, opened_load ORDER BY member)
                AS version_key,
            label
        FROM members WHERE member <> '00000' GROUP BY dimension, member, label
        UNION ALL SELECT unnest(['product', 'customer']), '00000', 1, NULL, 0, NULL
    )
    SELECT v.*, coalesce(n, 0)::BIGINT AS fact_rows, coalesce(units, 0)::BIGINT AS total_quantity
    FROM versions v LEFT JOIN members m
        ON m.today AND v.closed_load IS NULL AND v.dimension = m.dimension AND v.member = m.member
"""
