"""Split a key space into ranges of near-equal byte size using sampled splitters.

Keys are upper-case hex strings. Sampling is based on key hashes, so the ranges depend only on
the rows and the parameters, never on the partitioning, the cluster or task retries.
"""

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    get,
    greatest,
    lit,
    lpad,
    shiftrightunsigned,
    split,
    when,
    xxhash64,
)

from tillwash.session import checkpoint_with_metrics

# Bound the data collected to the driver for any input size: the ranges and a few samples for each.
MAX_RANGES = 100_000
SAMPLES_PER_RANGE = 8

HEX_DIGITS = 16

# Appended to a prefix, it sorts after every key that starts with the prefix.
_MAX_KEY_SENTINEL = "~"


def hex_key(number: Column) -> Column:
    """Encode a long as ``HEX_DIGITS`` order-preserving digits. Null maps to the minimum long."""
    unsigned = coalesce(number.cast("long").bitwiseXOR(lit(-(2**63))), lit(0))
    return lpad(F.hex(unsigned), HEX_DIGITS, "0")


def literal_array(values: Sequence, element_type: str) -> Column:
    """Build a constant array of numbers or keys from one string literal, regardless of length."""
    return split(lit(",".join(map(str, values))), ",").cast(f"array<{element_type}>")


def range_index(key: Column, splitters: Sequence[str]) -> Column:
    """Count the ascending ``splitters`` that are at most ``key``, using binary search."""
    if not splitters:
        return lit(0)
    splitter_array = literal_array(splitters, "string")
    steps = literal_array(
        [2**bit for bit in reversed(range(len(splitters).bit_length()))], "int"
    )

    def advance(index: Column, step: Column) -> Column:
        return index + when(
            get(splitter_array, index + step - 1) <= key, step
        ).otherwise(0)

    return aggregate(steps, lit(0), advance)


@dataclass(frozen=True)
class KeyRange:
    """An inclusive key range with its row count, total bytes and largest row size in bytes."""

    first: str
    last: str
    rows: int
    size: int
    largest: int


def get_splitters(ranges: Sequence[KeyRange]) -> list[str]:
    """Return the splitters for which ``range_index`` maps a key to its index in ``ranges``."""
    return [key_range.first for key_range in ranges[1:]]


def is_in_ranges(key: Column, ranges: Sequence[KeyRange]) -> Column:
    """Check whether a key falls within one of the ascending ``ranges``."""
    bounds = [
        bound
        for key_range in ranges
        for bound in (key_range.first, key_range.last + _MAX_KEY_SENTINEL)
    ]
    return range_index(key, bounds) % 2 == 1


def target_range_bytes(total_bytes: int, min_ranges: int, range_bytes: int) -> float:
    """Return a size near ``range_bytes`` that yields ``min_ranges`` to ``MAX_RANGES`` ranges."""
    return total_bytes / min(
        max(min_ranges, math.ceil(total_bytes / range_bytes)), MAX_RANGES
    )


def _sample_keys_by_size(
    keys: DataFrame, ranges: Sequence[KeyRange], step_bytes: float, seed: int
) -> Counter:
    """Sample about one key per ``step_bytes``, weighting each by the bytes it represents."""
    uniform_hash = shiftrightunsigned(xxhash64(lit(seed), "key"), 11) / 2.0**53
    sampled = keys.filter(uniform_hash * step_bytes < col("size")).filter(
        is_in_ranges(col("key"), ranges)
    )
    return Counter(
        dict(
            sampled.groupBy("key")
            .agg(F.sum(greatest("size", lit(step_bytes))))
            .collect()
        )
    )


def _quantile_splitters(weights: Counter, target_bytes: float) -> Iterator[str]:
    """Yield splitters every ``target_bytes`` of a sample. A larger prefix gets its own range."""
    accumulated_bytes = 0.0
    for prefix, weight in sorted(weights.items()):
        if accumulated_bytes + weight > target_bytes:
            yield prefix
            accumulated_bytes = 0.0
        accumulated_bytes += weight
        if accumulated_bytes > target_bytes:
            yield prefix + _MAX_KEY_SENTINEL
            accumulated_bytes = 0.0


def _compute_range_stats(keys: DataFrame, splitters: Sequence[str]) -> list[KeyRange]:
    """Compute exact statistics for each non-empty range, in ascending key order."""
    aggregations = (
        F.min("key"),
        F.max("key"),
        F.count("*"),
        F.sum("size"),
        F.max("size"),
    )
    range_stats = (
        keys.groupBy(range_index(col("key"), splitters)).agg(*aggregations).collect()
    )
    return [KeyRange(*values) for _, *values in sorted(range_stats)]


def compute_balanced_ranges(
    keys: DataFrame, min_ranges: int, range_bytes: int, group_digits: int | None = None
) -> list[KeyRange]:
    """Return ranges covering rows of ``key`` and positive ``size``, or ``[]`` for empty input.

    The target size comes from ``target_range_bytes``. Splitters are quantiles of a size-weighted
    sample. The ranges are then measured exactly, and those over twice the target are resampled and
    split again until each is within the limit or holds a single key.

    Keys that share their first ``group_digits`` digits form a group. A group is split only when its
    own measured size exceeds both twice the target and the size of the largest row.
    """
    keys, global_stats = checkpoint_with_metrics(
        keys.select("key", "size"),
        first=F.min("key"),
        last=F.max("key"),
        rows=F.count("*"),
        size=F.sum("size"),
        largest=F.max("size"),
    )
    if not global_stats["rows"]:
        return []
    ranges = [KeyRange(**global_stats)]
    target_bytes = target_range_bytes(global_stats["size"], min_ranges, range_bytes)

    def is_single_group(key_range: KeyRange) -> bool:
        return key_range.first[:group_digits] == key_range.last[:group_digits]

    def is_oversized(key_range: KeyRange) -> bool:
        limit = (
            max(2 * target_bytes, global_stats["largest"])
            if is_single_group(key_range)
            else 2 * target_bytes
        )
        return key_range.size > limit and key_range.first != key_range.last

    for attempt in count():
        oversized = list(filter(is_oversized, ranges))
        if not oversized:
            return ranges
        groups_to_split = {
            key_range.first[:group_digits]
            for key_range in oversized
            if is_single_group(key_range)
        }

        def get_split_prefix(key: str) -> str:
            return key if key[:group_digits] in groups_to_split else key[:group_digits]

        weights = Counter()
        for key, weight in _sample_keys_by_size(
            keys, oversized, target_bytes / SAMPLES_PER_RANGE, attempt
        ).items():
            weights[get_split_prefix(key)] += weight
        # Splitting off its last group or key shrinks a range even if the sample is unrepresentative.
        forced_splitters = [get_split_prefix(key_range.last) for key_range in oversized]
        splitters = {
            *get_splitters(ranges),
            *_quantile_splitters(weights, target_bytes),
            *forced_splitters,
        }
        ranges = _compute_range_stats(keys, sorted(splitters))
