"""Assign documents to shards of near-equal byte size by range partitioning with sampled splitters.

The sort key is the text hash followed by the id. This mixes sources and languages within every
shard, keeps identical texts adjacent, and lets a large group of duplicates be split by id. If the
ids are also duplicated or null, the key is salted so that the group can still be split.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    get,
    lit,
    monotonically_increasing_id,
    octet_length,
    row_number,
    xxhash64,
)

from tillwash.functions.rows import column, unique_column_name
from tillwash.llm.key_ranges import (
    HEX_DIGITS,
    KeyRange,
    compute_balanced_ranges,
    hex_key,
    is_in_ranges,
    literal_array,
    range_index,
    target_range_bytes,
    get_splitters,
)
from tillwash.session import checkpoint

# Bytes per record in addition to its text, to account for the id.
RECORD_OVERHEAD_BYTES = 8


def record_size(text: Column) -> Column:
    """Return the UTF-8 byte length of the text (0 if null) plus the per-record overhead."""
    return coalesce(octet_length(text), lit(0)).cast("long") + RECORD_OVERHEAD_BYTES


def _assign_ranges_to_shards(
    ranges: Sequence[KeyRange], num_shards: int
) -> tuple[list[int], list[int]]:
    """Return each range's shard, chosen by its byte midpoint, and its first slot in that shard."""
    total_bytes = sum(key_range.size for key_range in ranges)
    shard_ids = []
    first_slots = []
    row_counts = [0] * num_shards
    byte_offset = 0
    for key_range in ranges:
        shard = (2 * byte_offset + key_range.size) * num_shards // (2 * total_bytes)
        shard_ids.append(shard)
        first_slots.append(row_counts[shard])
        row_counts[shard] += key_range.rows
        byte_offset += key_range.size
    return shard_ids or [0], first_slots or [0]


def _salt_hot_keys(
    keyed_df: DataFrame, key_column: str, hot_ranges: Sequence[KeyRange]
) -> DataFrame:
    """Append a row id to the keys in ``hot_ranges``, checkpointed to be stable across retries."""
    key = col(key_column)
    is_hot = is_in_ranges(key, hot_ranges)
    salted_key = concat(key, hex_key(monotonically_increasing_id()))
    salted_df = checkpoint(keyed_df.filter(is_hot).withColumn(key_column, salted_key))
    return keyed_df.filter(~is_hot).union(salted_df)


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    id_column="doc_id",
    text_column="text",
    tolerance: float = 0.04,
    range_bytes: int = 2**27,
) -> DataFrame:
    """Add or replace the ``size``, ``shard`` and ``slot`` (consecutive from 0 per shard) columns.

    A shard's byte size deviates from the mean by at most the fraction ``tolerance``, or by the
    largest record if that is greater. Identical texts share a shard unless their total size exceeds
    that margin or twice ``range_bytes``. Duplicate rows each get a slot. Null ids sort first, null
    texts count as 0 bytes, and some shards stay empty if there are too few rows.

    The input is scanned twice and shuffled once, in ranges of at most about ``range_bytes``, so a
    shard may be far larger than a task. The result depends only on the data, unless rows with the
    same id and text must be split. That takes two extra scans and depends on the input order.
    """
    text = column(text_column)
    key_column = unique_column_name("key", docs.columns)
    range_column = unique_column_name("range", docs.columns)
    min_ranges = math.ceil(2 * num_shards / tolerance)

    def compute_ranges(df: DataFrame) -> list[KeyRange]:
        keys_df = df.select(
            col(key_column).alias("key"), record_size(text).alias("size")
        )
        return compute_balanced_ranges(keys_df, min_ranges, range_bytes, HEX_DIGITS)

    key = concat(hex_key(xxhash64(text)), hex_key(column(id_column)))
    keyed_df = docs.withColumn(key_column, key)
    ranges = compute_ranges(keyed_df)
    target_bytes = target_range_bytes(
        sum(key_range.size for key_range in ranges), min_ranges, range_bytes
    )
    max_bytes = max([2 * target_bytes, *(key_range.largest for key_range in ranges)])
    if hot_ranges := [key_range for key_range in ranges if key_range.size > max_bytes]:
        keyed_df = _salt_hot_keys(keyed_df, key_column, hot_ranges)
        ranges = compute_ranges(keyed_df)
    shard_ids, first_slots = _assign_ranges_to_shards(ranges, num_shards)

    range_id = col(range_column)
    offset_in_range = (
        row_number().over(Window.partitionBy(range_id).orderBy(key_column)) - 1
    )
    shard_columns = {
        "size": record_size(text),
        "shard": get(literal_array(shard_ids, "int"), range_id),
        "slot": get(literal_array(first_slots, "long"), range_id) + offset_in_range,
    }
    return (
        keyed_df.withColumn(
            range_column, range_index(col(key_column), get_splitters(ranges))
        )
        .withColumns(shard_columns)
        .drop(key_column, range_column)
    )


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write Parquet to a new directory, partitioned by ``shard`` with files sorted by ``slot``."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )
