"""Many-to-one joins that handle lookup tables of any size and skewed join keys.

Spark cannot split a hot key when one side of a join comes directly from an aggregation on the join
key, which is how nearly every lookup table here is built. Checkpointing the table discards that
partitioning, so adaptive query execution can apply its usual skew join optimization.
"""

import math
from collections.abc import Sequence
from functools import reduce
from operator import add, and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    broadcast,
    coalesce,
    col,
    desc,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from tillwash.functions.numbers import total
from tillwash.functions.rows import unique_column_name
from tillwash.session import broadcast_threshold, checkpoint_with_metrics

_WORD_BYTES = 8

# Maximum number of rows per lookup table held by one ``join_two_lookups`` task.
STRIPE_ROWS = 400_000

_CELLS_PER_CORE = 4
_BUSY_KEYS_PER_STRIPE = 8


def _size_in_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the size of a value in Spark's internal row format."""
    if isinstance(data_type, StructType):
        data_size = reduce(
            add,
            [_size_in_bytes(value[field.name], field.dataType) for field in data_type],
        )
    elif isinstance(data_type, ArrayType):
        data_size = aggregate(
            value,
            lit(0),
            lambda acc, element: acc + _size_in_bytes(element, data_type.elementType),
        )
    elif isinstance(data_type, (StringType, BinaryType)):
        data_size = octet_length(value)
    else:
        return lit(_WORD_BYTES)
    return _WORD_BYTES + coalesce(data_size, lit(0))


class LookupTable:
    """A table with at most one row per key, checkpointed and measured in a single pass.

    The table is broadcast if it fits the session's broadcast threshold, which avoids shuffling the
    input rows. In either case, the input is read once. Joins are null-safe; remove null keys from
    the table if they should not match. In every method, ``on`` specifies the join columns of
    ``rows`` if their names differ from the table's keys.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]):
        self.keys = list(keys)
        self.rows, metrics = checkpoint_with_metrics(
            table,
            count=F.count("*"),
            size=F.sum(_size_in_bytes(struct("*"), table.schema)),
        )
        self.row_count: int = metrics["count"]
        self.fits_broadcast: bool = (metrics["size"] or 0) <= broadcast_threshold(
            table.sparkSession
        )

    def _join(
        self, rows: DataFrame, on: Sequence[str | Column] | None, how: str
    ) -> DataFrame:
        key_aliases = {
            key: unique_column_name(f"_key_{key}", rows.columns) for key in self.keys
        }
        lookup_df = self.rows.withColumnsRenamed(key_aliases)
        left_keys = [
            col(column) if isinstance(column, str) else column
            for column in on or self.keys
        ]
        conditions = [
            left_key.cast(self.rows.schema[key].dataType).eqNullSafe(
                col(key_aliases[key])
            )
            for left_key, key in zip(left_keys, self.keys, strict=True)
        ]
        if self.fits_broadcast:
            joined_df = rows.join(broadcast(lookup_df), reduce(and_, conditions), how)
        else:
            # Spark detects skew by compressed size, and duplicate rows compress to almost nothing.
            # A row ID exposes the skew; an always-true predicate keeps the ID from being pruned.
            id_col = unique_column_name("_number", [*rows.columns, *lookup_df.columns])
            always_true = (col(id_col) >= 0) | col(key_aliases[self.keys[0]]).isNull()
            with_id_df = rows.withColumn(id_col, monotonically_increasing_id())
            joined_df = with_id_df.join(
                lookup_df, reduce(and_, conditions, always_true), how
            ).drop(id_col)
        return joined_df.drop(*key_aliases.values())

    def attach_to(
        self, rows: DataFrame, on: Sequence[str | Column] | None = None
    ) -> DataFrame:
        """Left join the table's non-key columns onto ``rows``; they are null for unmatched rows."""
        return self._join(rows, on, "left")

    def matched(
        self, rows: DataFrame, on: Sequence[str | Column] | None = None
    ) -> DataFrame:
        """Return the rows whose key is in the table (left semi join)."""
        return self._join(rows, on, "left_semi")

    def unmatched(
        self, rows: DataFrame, on: Sequence[str | Column] | None = None
    ) -> DataFrame:
        """Return the rows whose key is not in the table (left anti join)."""
        return self._join(rows, on, "left_anti")


def lookup(rows: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join ``table``, which must have at most one row per key, onto ``rows``."""
    return LookupTable(table, keys).attach_to(rows)


def _assign_stripes(
    table: LookupTable, sought: str, uses: str, count: int
) -> tuple[Column, Column]:
    """Return the stripe to probe for join key ``sought``, and the stripes holding a lookup row."""
    (key,) = table.keys
    hot_keys_df = table.rows.orderBy(desc(uses), key).limit(
        _BUSY_KEYS_PER_STRIPE * count
    )
    hot_hashes = [key_hash for (key_hash,) in hot_keys_df.select(F.hash(key)).collect()]
    salt = F.hash(spark_partition_id(), lit(sought))
    probe_hash = when(F.hash(sought).isin(hot_hashes), salt).otherwise(F.hash(sought))
    key_stripe = array(pmod(F.hash(key), lit(count)))
    all_stripes = sequence(lit(0), lit(count - 1))
    return pmod(probe_hash, lit(count)), when(
        F.hash(key).isin(hot_hashes), all_stripes
    ).otherwise(key_stripe)


def join_two_lookups(
    rows: DataFrame,
    tables: tuple[LookupTable, LookupTable],
    on: tuple[Column, Column],
    uses: tuple[str, str],
) -> DataFrame:
    """Left join two single-key lookup tables onto ``rows``, shuffling ``rows`` only once.

    Each table is hashed into buckets (stripes), and each task joins one grid cell: a pair of
    stripes. ``uses`` names the column in each table that holds the expected match count per key.
    Hot keys are replicated to every stripe so that their rows can be salted. Falls back to two
    ``attach_to`` calls if either table can be broadcast or the replicated lookup rows would
    outnumber the input rows.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    min_stripes = math.ceil(math.sqrt(_CELLS_PER_CORE * num_cores))
    height, width = (
        max(min_stripes, math.ceil(table.row_count / STRIPE_ROWS)) for table in tables
    )
    replica_count = tables[0].row_count * width + tables[1].row_count * height
    match_count_df = tables[0].rows.agg(total(col(uses[0])))
    if (
        any(table.fits_broadcast for table in tables)
        or replica_count >= match_count_df.first()[0]
    ):
        return tables[1].attach_to(tables[0].attach_to(rows, on[:1]), on[1:])

    temp_names = ("_cell", "_table_cell", "_table_key", "_first_key", "_second_key")
    cell_col, table_cell_col, table_key_col, *key_cols = (
        unique_column_name(name, rows.columns) for name in temp_names
    )
    join_keys = {
        key_col: key_expr.cast(table.rows.schema[table.keys[0]].dataType)
        for key_col, key_expr, table in zip(key_cols, on, tables, strict=True)
    }
    (grid_y, grid_x), table_stripes = zip(
        *map(_assign_stripes, tables, key_cols, uses, (height, width))
    )
    num_cells = height * width
    grid_df = rows.sparkSession.range(num_cells).select(
        col("id").cast("int").alias(table_cell_col)
    )
    cell_stripes = (col(table_cell_col) / width).cast("int"), col(
        table_cell_col
    ) % width
    # Drop the join keys and recompute them after the shuffle to reduce shuffle size.
    joined_df = (
        rows.withColumns(join_keys)
        .withColumn(cell_col, grid_y * width + grid_x)
        .drop(*key_cols)
        .repartitionById(num_cells, col(cell_col))
        .withColumns(join_keys)
    )
    for table, key_col, stripes, cell_stripe in zip(
        tables, key_cols, table_stripes, cell_stripes
    ):
        replicated_df = (
            table.rows.withColumn(cell_col, stripes)
            .join(broadcast(grid_df), array_contains(cell_col, cell_stripe))
            .drop(cell_col)
            .withColumnRenamed(table.keys[0], table_key_col)
            .repartitionById(num_cells, col(table_cell_col))
            .hint("shuffle_hash")
        )
        condition = (col(cell_col) == col(table_cell_col)) & col(key_col).eqNullSafe(
            col(table_key_col)
        )
        joined_df = joined_df.join(replicated_df, condition, "left").drop(
            table_cell_col, table_key_col
        )
    return joined_df.drop(cell_col, *key_cols)
