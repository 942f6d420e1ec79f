"""Regular expressions for the source system's identifier formats.

Spark matches substrings, so a pattern without ``^`` only constrains the end of a value. This is
intentional: the stock code rules allow any prefix.
"""

# Invoice numbers.
INVOICE_NUMBER_PATTERN = r"^[0-9]{6}\z"
CANCELLATION_NUMBER_PATTERN = r"^C[0-9]{6}\z"
CANCELLATION_PREFIX_PATTERN = r"^\s*[Cc]"

# Stock codes: full-match patterns.
NUMERIC_CODE_PATTERN = r"^[0-9]{5}\z"
CATALOGUE_CODE_PATTERN = r"^[0-9]{5}[A-Z]?\z"

# Stock codes: suffix patterns.
ENDS_IN_DIGITS = r"[0-9]{5}\z"
ENDS_IN_SUFFIX = r"[0-9]{5}[a-zA-Z]\z"
ENDS_IN_UPPER_SUFFIX = r"[0-9]{5}[A-Z]\z"
ENDS_IN_LOWER_SUFFIX = r"[0-9]{5}[a-z]\z"
ENDS_IN_DOUBLE_SUFFIX = r"[0-9]{5}[a-zA-Z]{2}\z"
ENDS_IN_TWO_LETTERS = r"[a-zA-Z]{2}\z"
ENDS_IN_CATALOGUE_CODE = r"[0-9]{5}[A-Z]?\z"

# Valid stock code formats before and after repair.
RAW_CODE_FORMATS = {"plain": NUMERIC_CODE_PATTERN, "lettered": ENDS_IN_SUFFIX}
CLEAN_CODE_FORMATS = {"plain": ENDS_IN_DIGITS, "lettered": ENDS_IN_UPPER_SUFFIX}
