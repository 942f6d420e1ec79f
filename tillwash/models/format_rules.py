"""Infer the formats of code columns and suggest repairs for malformed values.

No invoice number or stock code format is hard-coded. A shape counts as a format if it covers
enough rows and distinct values. For every other shape, generic edits are applied to its values and
scored by how often they produce well-formed values that already occur in the column.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from string import digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    broadcast,
    btrim,
    col,
    count,
    format_string,
    isnotnull,
    length,
    lit,
    min_by,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    struct,
    substring,
    transform,
    translate,
    upper,
    when,
)

from tillwash.functions.rows import explode_rows
from tillwash.functions.text import ascii_upper, shape
from tillwash.operators.lookup import lookup
from tillwash.operators.profile import text_value_counts
from tillwash.session import checkpoint

# A nonconforming value on at least this share of rows is treated as intentional, not a typo.
SPECIAL_VALUE_SHARE = 0.0002

# Letters are a literal part of a format only if they occur on at least this share of its rows.
FIXED_LETTERS_SHARE = 0.95

_SHAPE_KEY = ["column_name", "shape", "letters"]
_NON_ASCII_DIGIT_SYMBOL = "９"
_FULL_WIDTH_DIGITS = "０１２３４５６７８９"


@dataclass(frozen=True)
class Edit:
    """A candidate repair. Truncating edits may yield a different code, so need more evidence."""

    name: str
    apply: Callable[[Column], Column]
    cuts: bool = False


def _strip(value: Column) -> Column:
    return btrim(value, lit(" \t\u00a0"))


def _to_ascii_digits(value: Column) -> Column:
    return translate(value, _FULL_WIDTH_DIGITS, digits)


def _normalize(value: Column) -> Column:
    return upper(_to_ascii_digits(_strip(value)))


def _make_trimmer(prefix_length: int, suffix_length: int) -> Callable[[Column], Column]:
    pattern = rf"(?s)^.{{{prefix_length}}}(.*).{{{suffix_length}}}\z"
    return lambda value: regexp_extract(_normalize(value), pattern, 1)


# Ordered from least to most aggressive; ties go to the earlier edit.
EDITS = (
    Edit("strip_whitespace", _strip),
    Edit("uppercase", ascii_upper),
    Edit("ascii_digits", _to_ascii_digits),
    Edit("normalize", _normalize),
    Edit("drop_last", _make_trimmer(0, 1), cuts=True),
    Edit("drop_first", _make_trimmer(1, 0), cuts=True),
    Edit("drop_last_two", _make_trimmer(0, 2), cuts=True),
    Edit("drop_first_and_last", _make_trimmer(1, 1), cuts=True),
    Edit("drop_last_three", _make_trimmer(0, 3), cuts=True),
)


def _mask_non_ascii_digits(value_shape: Column) -> Column:
    return regexp_replace(value_shape, r"[\p{Nd}&&[^0-9]]", _NON_ASCII_DIGIT_SYMBOL)


def _extract_letters(value: Column) -> Column:
    return regexp_replace(value, "[^A-Za-z]", "")


def _with_fixed_letters(values_df: DataFrame, min_values: int) -> DataFrame:
    """Add ``letters``: the value's letters if nearly all rows of its shape match, else empty."""
    group_keys = ["column_name", "shape"]
    letters_df = values_df.withColumn("letters", _extract_letters(col("value")))
    variants_df = letters_df.groupBy(*_SHAPE_KEY).agg(
        F.sum("row_count").alias("rows"), count("*").alias("values")
    )
    shapes_df = variants_df.groupBy(*group_keys).agg(
        F.max(struct("rows", "values", "letters")).alias("main"),
        F.sum("rows").alias("rows"),
    )
    is_fixed = col("main.rows") >= FIXED_LETTERS_SHARE * col("rows")
    fixed_letters_df = shapes_df.filter(is_fixed & (col("main.values") >= min_values))
    joined_df = lookup(
        letters_df, fixed_letters_df.select(*group_keys, "main"), group_keys
    )
    fixed_letters = when(
        col("letters") == col("main.letters"), col("letters")
    ).otherwise("")
    return joined_df.withColumn("letters", fixed_letters).drop("main")


def shape_pattern(value_shape: Column, literal_letters: bool = False) -> Column:
    """Convert a shape to a regular expression, e.g. ``99A`` to ``^[0-9]{2}[A-Z]$``."""

    def build_run_pattern(run: Column) -> Column:
        symbol = substring(run, 1, 1)
        char_pattern = (
            when(symbol == "9", "[0-9]")
            .when(symbol == _NON_ASCII_DIGIT_SYMBOL, r"\p{Nd}")
            .when(symbol == "A", "A" if literal_letters else "[A-Z]")
            .when(symbol == "a", "a" if literal_letters else "[a-z]")
            .otherwise(regexp_replace(symbol, r"\p{Punct}", r"\\$0"))
        )
        quantified_pattern = format_string("%s{%d}", char_pattern, length(run))
        return when(length(run) > 1, quantified_pattern).otherwise(char_pattern)

    runs = regexp_extract_all(
        value_shape, lit(f"(?s)(9+|{_NON_ASCII_DIGIT_SYMBOL}+|A+|a+|.)")
    )
    return format_string("^%s$", array_join(transform(runs, build_run_pattern), ""))


def _count_shapes(values_df: DataFrame, min_share: float, min_values: int) -> DataFrame:
    totals_df = values_df.groupBy("column_name").agg(
        F.sum("row_count").alias("column_rows")
    )
    shapes_df = values_df.groupBy(*_SHAPE_KEY).agg(
        F.sum("row_count").alias("row_count"),
        count("*").alias("distinct_values"),
        F.min("value").alias("example"),
    )
    share = col("row_count") / col("column_rows")
    is_format = (share >= min_share) & (col("distinct_values") >= min_values)
    return shapes_df.join(broadcast(totals_df), "column_name").select(
        *shapes_df.columns, share.alias("row_share"), is_format.alias("is_format")
    )


def _select_best_edits(
    values_df: DataFrame, formats_df: DataFrame, min_repair_rate: float
) -> DataFrame:
    """Return the best ``suggestion`` per nonconforming shape, if any meets ``min_repair_rate``."""
    valid_values_df = values_df.join(formats_df, _SHAPE_KEY, "left_semi").select(
        "column_name", col("value").alias("edited"), lit(True).alias("is_in_use")
    )
    candidates_df = values_df.join(formats_df, _SHAPE_KEY, "left_anti").select(
        "*",
        explode_rows(
            {
                "boldness": index,
                "repair": edit.name,
                "cuts": edit.cuts,
                "edited": edit.apply(col("value")),
            }
            for index, edit in enumerate(EDITS)
        ),
    )
    target_formats_df = formats_df.groupBy(
        "column_name", col("shape").alias("edited_shape")
    ).agg(F.min("letters").alias("needed"))
    matches_format = when(col("needed").isin("", _extract_letters(col("edited"))), True)
    outcomes_df = (
        lookup(candidates_df, valid_values_df, ["column_name", "edited"])
        .withColumn("edited_shape", shape(col("edited")))
        .join(broadcast(target_formats_df), ["column_name", "edited_shape"], "left")
        .withColumn("fits", matches_format)
    )

    def non_null_share(column_name: str) -> Column:
        return avg(isnotnull(column_name).cast("int"))

    edit_stats_df = outcomes_df.groupBy(*_SHAPE_KEY, "boldness", "repair", "cuts").agg(
        non_null_share("fits").alias("fitting_share"),
        non_null_share("is_in_use").alias("confirmed_share"),
        min_by("edited", "value").alias("repaired_example"),
    )
    repair_rate = when(col("cuts"), col("confirmed_share")).otherwise(
        col("fitting_share")
    )
    sort_key = struct(
        "cuts",
        (-repair_rate).alias("doubt"),
        "boldness",
        "repair",
        "repaired_example",
        "confirmed_share",
    )
    eligible_df = edit_stats_df.filter(repair_rate >= min_repair_rate)
    return eligible_df.groupBy(*_SHAPE_KEY).agg(F.min(sort_key).alias("suggestion"))


def learn_format_rules(
    df: DataFrame,
    columns: Sequence[str],
    min_share: float = 0.01,
    min_values: int = 5,
    min_repair_rate: float = 0.5,
) -> DataFrame:
    """Return one row per text column and shape, with its ``pattern`` and a ``verdict``.

    If nearly all values of a shape have the same ``letters``, they get a separate row.

    ``format``: the shape covers at least ``min_share`` of non-null rows and ``min_values`` values.
    ``repairable``: the edit named in ``repair`` fixes at least ``min_repair_rate`` of its values;
    ``confirmed_share`` is the share that then match an existing well-formed value in the column.
    ``special_value``: a few frequently used values, such as a shipping code.
    ``unexplained``: none of the above.
    """
    counts_df = text_value_counts(df, columns).filter(isnotnull("value"))
    counts_df = checkpoint(
        counts_df.withColumn("shape", _mask_non_ascii_digits(col("shape")))
    )
    values_df = _with_fixed_letters(counts_df, min_values)
    shapes_df = checkpoint(_count_shapes(values_df, min_share, min_values))
    # Safe to broadcast: a column has at most 1 / min_share formats.
    formats_df = broadcast(shapes_df.filter("is_format").select(*_SHAPE_KEY))
    is_special = col("row_share") / col("distinct_values") >= SPECIAL_VALUE_SHARE
    verdict = (
        when(col("is_format"), "format")
        .when(isnotnull("suggestion"), "repairable")
        .when(is_special & (col("row_count") > col("distinct_values")), "special_value")
        .otherwise("unexplained")
    )
    literal_shape = _mask_non_ascii_digits(
        translate("example", digits, "9" * len(digits))
    )
    pattern = when(col("letters") == "", shape_pattern(col("shape"))).otherwise(
        shape_pattern(literal_shape, literal_letters=True)
    )
    return shapes_df.join(
        _select_best_edits(values_df, formats_df, min_repair_rate), _SHAPE_KEY, "left"
    ).select(
        *_SHAPE_KEY,
        pattern.alias("pattern"),
        verdict.alias("verdict"),
        *["row_count", "row_share", "distinct_values", "example"],
        *[
            "suggestion.repair",
            "suggestion.repaired_example",
            "suggestion.confirmed_share",
        ],
    )
