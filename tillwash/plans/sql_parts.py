"""Fragments of the DuckDB reference queries that define expected results independently of Spark."""

from string import ascii_lowercase, ascii_uppercase


def is_finite(expr: str) -> str:
    """Build a predicate that is true only for finite numbers."""
    return f"isfinite(({expr})::DOUBLE)"


def finite_sum(expr: str, condition: str = "true") -> str:
    """Build an aggregate that sums finite values matching ``condition``, defaulting to zero."""
    return f"coalesce(sum({expr}) FILTER ({is_finite(expr)} AND {condition}), 0)"


def normalize_text(expr: str) -> str:
    """Build an expression that trims spaces and uppercases ASCII letters."""
    return f"translate(trim({expr}, ' '), '{ascii_lowercase}', '{ascii_uppercase}')"


def raw_and_cleaned_subquery(table: str) -> str:
    """Build a subquery with the raw columns and their cleaned versions, prefixed with ``c_``."""
    return f"""(
        SELECT *,
            regexp_replace(coalesce(nullif(description, '?'), 'No Description'), '[''"]', '', 'g')
                AS c_description,
            coalesce(nullif(try_cast(trunc(customerid) AS INTEGER), 0)::VARCHAR, '00000')
                AS c_customerid,
            CASE WHEN regexp_matches(
                    invoicedate, '^\\d\\d?/\\d\\d?/\\d{{4}} \\d\\d?:\\d\\d?(:\\d\\d?)?( |$)')
                AND NOT contains(split_part(invoicedate, ' ', 1), '/0000')
                THEN try_strptime(array_to_string(split(invoicedate, ' ')[1:2], ' '),
                                  ['%m/%d/%Y %H:%M', '%m/%d/%Y %H:%M:%S'])
            END AS c_timestamp,
            trim(regexp_replace(invoiceno, '^C(\\d{{6}})$', '\\1'), ' ') AS c_invoiceno,
            abs(quantity::BIGINT) AS c_quantity,
            abs(unitprice) AS c_unitprice,
            if(regexp_matches(stockcode, '[a-zA-Z]{{2}}$'), stockcode[:6], stockcode) AS truncated,
            if(regexp_matches(truncated, '\\d{{5}}[a-z]$'),
               truncated[:5] || upper(truncated[-1]), truncated) AS uppercased,
            if(NOT regexp_matches(uppercased, '\\d{{5}}[A-Z]?$'), '00000', uppercased) AS defaulted,
            trim(defaulted, ' ') AS c_stockcode
        FROM {table}
    )"""


def cleaned_subquery(table: str, keep: str = "") -> str:
    """Build a subquery with the warehouse schema. ``keep`` is appended to the SELECT list."""
    return f"""(
        SELECT c_description AS description, c_customerid AS customerid, country,
            c_timestamp AS "timestamp", c_invoiceno AS invoiceno, c_quantity AS quantity,
            c_unitprice AS unitprice, c_stockcode AS stockcode {keep}
        FROM {raw_and_cleaned_subquery(table)}
    )"""


def csv_round_trip(table: str, *extra_text_columns: str) -> str:
    """Build a subquery that simulates a CSV round trip by converting empty strings to null."""
    columns = ["invoiceno", "stockcode", "description", "country", *extra_text_columns]
    replacements = ", ".join(
        f"nullif({col_name}, '') AS {col_name}" for col_name in columns
    )
    return f"(SELECT * REPLACE ({replacements}) FROM {table})"


def union_all(queries) -> str:
    """Combine the queries with UNION ALL."""
    return "\nUNION ALL\n".join(queries)


CLEANED_LINES = cleaned_subquery("retail_lines")
RAW_AND_CLEANED_LINES = raw_and_cleaned_subquery("retail_lines")
DISTINCT_MESSAGES = "(SELECT DISTINCT * FROM retail_feed)"

# Finite raw quantities and prices, unpivoted to long format.
MEASURE_VALUES = f"""(
    SELECT * FROM (
        SELECT 'quantity' AS column_name, quantity::DOUBLE AS value, * FROM retail_lines
        UNION ALL SELECT 'unitprice', unitprice, * FROM retail_lines
    ) WHERE {is_finite("value")}
)"""

# Count, quartiles and IQR fences of the ``value`` column.
BOX_PLOT_AGGREGATES = """
    count(*) AS value_count, quantile_cont(value, 0.25) AS q1,
    quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3,
    round(q1 - 1.5 * (q3 - q1), 8) AS lower_fence, round(q3 + 1.5 * (q3 - q1), 8) AS upper_fence
"""
MEASURE_BOX_PLOT_STATS = f"(SELECT column_name, {BOX_PLOT_AGGREGATES} FROM {MEASURE_VALUES} GROUP BY column_name)"

CONDITIONS = {
    "customerid_null": "customerid IS NULL",
    "description_null": "description IS NULL",
    "description_placeholder": "description = '?'",
    "description_missing": "coalesce(description, '?') = '?'",
    "description_quotes": """regexp_matches(description, '[''"]')""",
    "quantity_negative": "quantity < 0",
    "unitprice_negative": "unitprice < 0",
    "unitprice_not_positive": "unitprice <= 0",
    "invoice_invalid": r"NOT regexp_full_match(invoiceno, '\d{6}')",
    "invoice_c_prefix": r"regexp_full_match(invoiceno, 'C\d{6}')",
    "stockcode_not_plain": r"NOT regexp_full_match(stockcode, '\d{5}')",
    "stockcode_no_format": r"NOT regexp_full_match(stockcode, '\d{5}|.*\d{5}[a-zA-Z]')",
    "stockcode_two_letters": r"regexp_matches(stockcode, '\d{5}[a-zA-Z]{2}$')",
    "stockcode_lower_suffix": r"regexp_matches(stockcode, '\d{5}[a-z]$')",
    "stockcode_invalid": r"NOT regexp_matches(stockcode, '\d{5}[A-Z]?$')",
}


def csv_fields(table: str) -> str:
    """Build a subquery that parses each CSV line into a ``fields`` list. Empty fields are null."""
    return f"""(
        SELECT *, [
            nullif(if(starts_with(field, '"'),
                      replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"'), field), '')
            FOR field IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"?|[^,]*)', 1)
        ] AS fields
        FROM {table}
    )"""


def parse_integer(expr: str, sql_type: str) -> str:
    """Build an expression that casts an integer string to ``sql_type``, or null if invalid."""
    return rf"if(regexp_full_match({expr}, '[+-]?\d+'), try_cast({expr} AS {sql_type}), NULL)"


def parse_double(expr: str) -> str:
    """Build an expression that casts a numeric string to DOUBLE, or null if invalid."""
    pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    return (
        f"if(regexp_full_match({expr}, '{pattern}'), try_cast({expr} AS DOUBLE), NULL)"
    )


# All lines of the exported CSV files, parsed by position, with ``is_record`` and ``is_bad`` flags.
EXPORT_LINES = rf"""(
    SELECT *, fields[1] AS description, fields[2] AS customerid, fields[3] AS country,
        if(regexp_full_match(fields[4], '\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{{3}}Z')
           AND fields[4] >= '0001',
           try_strptime(fields[4], '%Y-%m-%dT%H:%M:%S.%gZ'), NULL) AS "timestamp",
        fields[5] AS invoiceno, {parse_integer("fields[6]", "BIGINT")} AS quantity,
        {parse_double("fields[7]")} AS unitprice, fields[8] AS stockcode,
        line_no > 1 AND line_text <> '' AS is_record,
        is_record AND (len(fields) <> 8 OR (fields[4] IS NULL) <> ("timestamp" IS NULL)
            OR (fields[6] IS NULL) <> (quantity IS NULL)
            OR (fields[7] IS NULL) <> (unitprice IS NULL)) AS is_bad
    FROM {csv_fields("export_csv_lines")} WHERE ends_with(file_name, '.csv')
)"""

# All records of the raw CSV files, parsed by position.
SOURCE_RECORDS = f"""(
    SELECT *, fields[1] AS invoiceno, fields[2] AS stockcode, fields[3] AS description,
        {parse_integer("fields[4]", "INTEGER")} AS quantity, fields[5] AS invoicedate,
        {parse_double("fields[6]")} AS unitprice, {parse_double("fields[7]")} AS customerid,
        fields[8] AS country
    FROM {csv_fields("source_csv_lines")} WHERE line_no > 1 AND line_text <> ''
)"""
