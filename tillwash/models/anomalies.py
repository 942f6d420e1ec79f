"""Score each invoice line by how likely its quantity or price is a data entry error.

Entry errors such as a misplaced decimal point or a repeated digit are multiplicative, so the model
works in log space. A line's expected value is its product's median plus its customer's typical
residual from product medians, so a wholesaler's large orders are not flagged. Robust statistics
(medians and quartiles) are used throughout because the training data contains the same errors.
Lines with an unknown product fall back to the global baseline.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    exp,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    log,
    nullif,
    rint,
    struct,
    when,
)

from tillwash.functions.numbers import finite_or_null
from tillwash.functions.rows import explode_rows, alias_columns
from tillwash.operators.cleanse import cleaned_value
from tillwash.operators.filters import filter_without_pushdown
from tillwash.operators.lookup import LookupTable, join_two_lookups
from tillwash.operators.quantiles import count_values, quartiles, rank_values
from tillwash.schema import MEASURES, UNKNOWN_ID

# Log-space spreads: the prior for a product with no history, and the lower bound.
# The lower bound keeps a normal discount from looking extreme when a price has never changed.
PRIOR_SPREAD = {"quantity": 1.3, "unitprice": 0.4}
MIN_SPREAD = {"quantity": 0.7, "unitprice": 0.2}

# Weight of the prior, as a pseudo-count of lines.
PRIOR_LINES = 5

# Deviation, in units of spread, at which the probability of an error is 0.5.
EVEN_ODDS_DEVIATION = 3.5

# Error odds scale with this power of the deviation: doubling it multiplies the odds by 64.
ODDS_EXPONENT = 6

_STANDARD_NORMAL_IQR = 1.349
_LOG_STEPS = 1_000


def _key_columns() -> dict[str, Column]:
    # Unknown products are unrelated and get a null key. Guests behave alike and share one key.
    product_key = nullif(cleaned_value("stockcode"), lit(UNKNOWN_ID))
    return {"_product": product_key, "_customer": cleaned_value("customerid")}


def _log_magnitude(measure: str) -> Column:
    """Return the log of the absolute value, or null for zero and non-finite values."""
    return log(F.abs(finite_or_null(col(measure))))


def _fit_baselines(
    lines_df: DataFrame, key: str, measures: dict[str, Column]
) -> LookupTable:
    """Compute ``<key>_<measure>`` structs of ``median``, ``spread`` and ``trust`` for each key.

    ``<key>_lines`` is the line count of the measure with the most observations.
    """
    # Round so that equal values can be combined map-side before the shuffle.
    rounded_values = explode_rows(
        {"measure": name, "value": rint(value * _LOG_STEPS) / _LOG_STEPS}
        for name, value in measures.items()
    )
    group_keys = [key, "measure"]
    counts_df = count_values(lines_df.select(key, rounded_values), group_keys)
    ranked_df = rank_values(
        filter_without_pushdown(counts_df, isnotnull("value")), group_keys
    )
    baseline = struct(
        "median",
        ((col("q3") - col("q1")) / _STANDARD_NORMAL_IQR).alias("spread"),
        (col("value_count") / (col("value_count") + PRIOR_LINES)).alias("trust"),
    )
    baselines = [
        F.max(when(col("measure") == m, baseline)).alias(f"{key}_{m}") for m in measures
    ]
    line_count = F.max("value_count").alias(f"{key}_lines")
    return LookupTable(
        quartiles(ranked_df, group_keys).groupBy(key).agg(*baselines, line_count), [key]
    )


def _expected_log(measure: str) -> Column:
    product = col(f"_product_{measure}")
    customer = col(f"_customer_{measure}")
    return product["median"] + coalesce(
        customer["trust"] * customer["median"], lit(0.0)
    )


def _blended_spread(measure: str) -> Column:
    product = col(f"_product_{measure}")
    blended = (
        product["trust"] * product["spread"]
        + (1 - product["trust"]) * PRIOR_SPREAD[measure]
    )
    return greatest(blended, lit(MIN_SPREAD[measure]))


@dataclass(frozen=True)
class AnomalyModel:
    """Product and customer baselines fitted on raw invoice lines."""

    products: LookupTable
    customers: LookupTable
    # Global baseline per measure; None if no line had a usable value.
    overall: dict[str, Row | None]

    @classmethod
    def fit(cls, raw_df: DataFrame) -> "AnomalyModel":
        """Fit product baselines in one pass and customer residuals in a second."""
        lines_df = raw_df.select("*", *alias_columns(_key_columns()))
        # Every line is also counted under the null product key, which holds the global baseline.
        rollup_keys = array_distinct(array("_product", lit(None)))
        exploded_df = lines_df.withColumn("_product", explode(rollup_keys))
        products = _fit_baselines(
            exploded_df, "_product", {m: _log_magnitude(m) for m in MEASURES}
        )
        overall = products.rows.filter(isnull("_product")).first()
        residuals = {
            m: _log_magnitude(m) - col(f"_product_{m}.median") for m in MEASURES
        }
        known_product_lines_df = products.attach_to(
            filter_without_pushdown(lines_df, isnotnull("_product"))
        )
        customers = _fit_baselines(known_product_lines_df, "_customer", residuals)
        return cls(
            products,
            customers,
            {m: overall and overall[f"_product_{m}"] for m in MEASURES},
        )

    def _with_habits(self, raw_df: DataFrame) -> DataFrame:
        fallbacks = {
            f"_product_{m}": coalesce(
                f"_product_{m}", struct(*alias_columns(baseline.asDict()))
            )
            for m, baseline in self.overall.items()
            if baseline
        }
        join_keys = _key_columns()
        joined_df = join_two_lookups(
            raw_df,
            (self.customers, self.products),
            on=(join_keys["_customer"], join_keys["_product"]),
            uses=("_customer_lines", "_product_lines"),
        )
        return joined_df.withColumns(fallbacks)

    def score(self, raw_df: DataFrame) -> DataFrame:
        """Add the expected quantity and price, deviations and an anomaly score to each raw line.

        Deviations are signed and in units of spread. ``anomaly_score`` rises from 0 to 1 with the
        larger absolute deviation, and ``suspect_column`` names that measure when the score is at
        least 0.5. The score is null only if neither quantity nor price is usable. Wrong signs and
        zeros are left to the audit, which detects them exactly.
        """
        deviations_df = self._with_habits(raw_df).select(
            *raw_df.columns,
            *[exp(_expected_log(m)).alias(f"usual_{m}") for m in MEASURES],
            *[
                ((_log_magnitude(m) - _expected_log(m)) / _blended_spread(m)).alias(
                    f"{m}_deviation"
                )
                for m in MEASURES
            ],
        )
        abs_deviations = {m: F.abs(col(f"{m}_deviation")) for m in MEASURES}
        max_deviation = greatest(*abs_deviations.values())
        odds = F.pow(max_deviation / EVEN_ODDS_DEVIATION, ODDS_EXPONENT)
        suspect_column = coalesce(
            *[when(dev == max_deviation, m) for m, dev in abs_deviations.items()]
        )
        return deviations_df.withColumns(
            {
                "anomaly_score": odds / (1 + odds),
                "suspect_column": when(odds >= 1, suspect_column),
            }
        )
