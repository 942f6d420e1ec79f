"""Star schema with a fact table and SCD Type 2 product and customer dimensions."""

from dataclasses import dataclass
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    nullif,
    struct,
    when,
)
from pyspark.sql.types import LongType, StructField, StructType

from tillwash.functions.numbers import total
from tillwash.functions.rows import explode_rows
from tillwash.operators.frames import create_literal_df
from tillwash.operators.lookup import LookupTable
from tillwash.operators.profile import value_counts
from tillwash.operators.quantiles import rank_values
from tillwash.schema import CLEAN_SCHEMA, UNKNOWN_ID
from tillwash.session import checkpoint, checkpoint_with_metrics, observe_metrics
from tillwash.sources.warehouse import TableLayout, WarehouseTable

# Maps each dimension to its (natural key, label) columns in the cleaned data.
DIMENSIONS = {
    "product": ("stockcode", "description"),
    "customer": ("customerid", "country"),
}

DIMENSION_LAYOUT = TableLayout(
    StructType()
    .add("member", "string")
    .add("opened_load", "integer")
    .add("closed_load", "integer")
    .add("version_key", "long")
    .add("label", "string")
)
FACT_LAYOUT = TableLayout(
    StructType(
        [
            *CLEAN_SCHEMA,
            *[StructField(f"{name}_key", LongType()) for name in DIMENSIONS],
        ]
    )
)

# Surrogate key = load ID * _KEYS_PER_LOAD + the member's rank among that load's new versions.
_KEYS_PER_LOAD = 10**12

_UNKNOWN_VERSION = {"member": UNKNOWN_ID, "opened_load": 1, "version_key": 0}


def _natural_key(dimension: str) -> Column:
    return coalesce(DIMENSIONS[dimension][0], lit(UNKNOWN_ID))


def _most_frequent_labels(cleaned_df: DataFrame) -> DataFrame:
    """Return each dimension member's most frequent non-null ``label`` and its total row count."""
    occurrences_df = cleaned_df.select(
        explode_rows(
            {"dimension": name, "member": _natural_key(name), "label": col(label)}
            for name, (_, label) in DIMENSIONS.items()
        )
    )
    sort_key = struct(isnull("label"), -col("row_count"), "label")
    return (
        value_counts(occurrences_df, *occurrences_df.columns)
        .groupBy("dimension", "member")
        .agg(F.min(sort_key)["label"].alias("label"), F.sum("row_count").alias("lines"))
    )


def _apply_scd2_load(
    dimension_df: DataFrame, labels_df: DataFrame, load_id: int
) -> DataFrame:
    """Return the dimension after an SCD2 merge, first rolling back any attempt at the same load."""
    is_known = col("member") != UNKNOWN_ID
    previous_df = dimension_df.filter(
        is_known & (col("opened_load") < load_id)
    ).withColumn("closed_load", nullif("closed_load", lit(load_id)))
    source_df = labels_df.filter(is_known).select(
        "member", struct("label").alias("wanted")
    )
    joined_df = checkpoint(
        previous_df.filter(isnull("closed_load")).join(source_df, "member", "full")
    )
    in_target = isnotnull("version_key")
    in_source = isnotnull("wanted")
    is_unchanged = in_target & in_source & col("label").eqNullSafe(col("wanted.label"))
    new_versions_df = joined_df.filter(in_source & ~is_unchanged).select(
        col("member").alias("value"), "wanted.label", lit(1).alias("row_count")
    )
    version_dfs = [
        previous_df.filter(isnotnull("closed_load")),
        joined_df.filter(in_target)
        .withColumn("closed_load", when(~is_unchanged, load_id))
        .drop("wanted"),
        rank_values(new_versions_df, keys=[]).select(
            col("value").alias("member"),
            lit(load_id).alias("opened_load"),
            (col("first_rank") + load_id * _KEYS_PER_LOAD).alias("version_key"),
            "label",
        ),
        create_literal_df(dimension_df.sparkSession, [_UNKNOWN_VERSION]),
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), version_dfs
    )


@dataclass(frozen=True)
class StarSchema:
    """A ``FACT_LAYOUT`` fact table and one ``DIMENSION_LAYOUT`` table per dimension."""

    facts: WarehouseTable
    dimensions: dict[str, WarehouseTable]

    @classmethod
    def around(cls, fact_table: WarehouseTable) -> Self:
        """Create a star schema from a fact table.

        Each dimension table uses the fact table's name and location with a ``_<dimension>`` suffix.
        """
        dimensions = {
            name: WarehouseTable(
                fact_table.spark,
                f"{fact_table.name}_{name}",
                f"{fact_table.location}_{name}",
                DIMENSION_LAYOUT,
            )
            for name in DIMENSIONS
        }
        return cls(fact_table, dimensions)

    def _versions(self) -> DataFrame:
        tables = self.dimensions.items()
        dfs = [
            table.read().select(lit(name).alias("dimension"), "*")
            for name, table in tables
        ]
        return reduce(DataFrame.union, dfs)

    def load(self, cleaned_df: DataFrame, load_id: int) -> None:
        """Update the dimensions from cleaned rows and overwrite the facts. Load IDs start at 1.

        A new member or a changed label opens a version; a changed label or a member missing from
        the input closes one. Nothing is published until all three tables are staged and the facts
        are validated. The latest load can be rerun, even after a failure; an earlier load ID
        raises ``ValueError``.
        """
        (latest_id,) = (
            self._versions().agg(F.max(greatest("opened_load", "closed_load"))).first()
        )
        if load_id < (latest_id or 1):
            raise ValueError(
                f"load {load_id} is refused, because the next is {latest_id or 1} or later"
            )
        labels_df, label_metrics = checkpoint_with_metrics(
            _most_frequent_labels(cleaned_df), sightings=total(col("lines"))
        )
        staged, facts_df = [], cleaned_df
        for name, table in self.dimensions.items():
            dimension_labels_df = labels_df.filter(col("dimension") == name)
            versions_df = checkpoint(
                _apply_scd2_load(table.read(), dimension_labels_df, load_id)
            )
            staged.append((table, table.stage(versions_df)))
            current_df = versions_df.filter(isnull("closed_load"))
            keys_df = current_df.select(
                "member", col("version_key").alias(f"{name}_key")
            )
            facts_df = LookupTable(keys_df, ["member"]).attach_to(
                facts_df, on=[_natural_key(name)]
            )

        has_dimension_keys = isnotnull("product_key") & isnotnull("customer_key")
        facts_df, observation = observe_metrics(
            facts_df, rows=count("*"), linked=count_if(has_dimension_keys)
        )
        staged.append((self.facts, self.facts.stage(facts_df)))
        expected_rows = label_metrics["sightings"] // len(DIMENSIONS)
        if set(observation.get.values()) != {expected_rows}:
            raise RuntimeError(
                f"the extract has {expected_rows} lines, but the facts are {observation.get}"
            )
        for table, folder in staged:
            table.publish(folder)

    def version_report(self) -> DataFrame:
        """Return every dimension version with the row count and total quantity of its facts."""
        keys = [
            {"dimension": name, "version_key": col(f"{name}_key")}
            for name in DIMENSIONS
        ]
        references_df = self.facts.read().select("quantity", explode_rows(keys))
        totals_df = references_df.groupBy("dimension", "version_key").agg(
            count("*").alias("fact_rows"), F.sum("quantity").alias("total_quantity")
        )
        versions_df = self._versions()
        measures = ["fact_rows", "total_quantity"]
        report_df = versions_df.join(
            totals_df, ["dimension", "version_key"], "left"
        ).fillna(0, measures)
        return report_df.select(*versions_df.columns, *measures)
