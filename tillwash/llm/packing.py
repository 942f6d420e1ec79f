"""Pack document chunks into training sequences using the minimum bin slack heuristic.

Follows Gupta and Ho (1999), seeding each sequence with the longest remaining chunk as proposed by
Fleszar and Hindi (2002). Chunks of equal length are interchangeable, so the search runs on a length
histogram whose size is bounded by the capacity. Spark then ranks the chunks within each length and
assigns them to the planned positions. The packing is as tight as a single-machine run over all
chunks.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from tillwash.functions.rows import column, unique_column_name
from tillwash.session import checkpoint, shuffle_partitions, materialize_to_parquet

_SALTS_PER_PARTITION = 4

_SLACKS = (0, 1, 2, 4, 8, 16)

_PLACEMENT_FIELDS = (
    "length",
    "first_rank",
    "end_rank",
    "copies",
    "first_sequence",
    "first_offset",
)


def find_best_fit_combination(
    available: Mapping[int, int], capacity: int, slack: int = 0
) -> Counter:
    """Return the counts per length whose total is closest to ``capacity`` without exceeding it.

    Solves subset sum with a bitset: bit ``n`` of ``sums`` is set if the lengths tried so far can
    add up to ``n``. Longer chunks are tried first and the search stops at a perfect fit, leaving
    short chunks to fill later gaps. A fit with at most ``slack`` unused tokens counts as perfect.
    """
    sums, capacity_mask = 1, (2 << capacity) - 1
    history: list[tuple[int, int, int]] = []
    for length in range(capacity, 0, -1):
        remaining = min(available.get(length, 0), capacity // length)
        copies = 1
        # Binary decomposition: groups of 1, 2, 4, ... copies can represent any count.
        while remaining:
            history.append((length, copies, sums))
            sums = (sums | sums << length * copies) & capacity_mask
            remaining -= copies
            copies = min(2 * copies, remaining)
        if sums >> max(capacity - slack, 1):
            break
    combination = Counter()
    target_sum = sums.bit_length() - 1
    for length, copies, previous_sums in reversed(history):
        if not previous_sums >> target_sum & 1:
            combination[length] += copies
            target_sum -= length * copies
    return combination


def _greedy_combinations(
    histogram: Mapping[int, int], capacity: int, slack: int
) -> Iterator[tuple[Counter, int]]:
    """Yield best-fit combinations seeded with the longest remaining chunk until none are left.

    A combination stays the best fit while its chunks are available, so it is yielded once with a
    repeat count. The number of combinations therefore scales with capacity, not chunk count.
    """
    available = {length: count for length, count in histogram.items() if count}
    while available:
        longest = max(available)
        remaining = available | {longest: available[longest] - 1}
        combination = Counter({longest: 1}) + find_best_fit_combination(
            remaining, capacity - longest, slack
        )
        repeats = min(
            available[length] // copies for length, copies in combination.items()
        )
        for length, copies in combination.items():
            available[length] -= copies * repeats
            if not available[length]:
                del available[length]
        yield combination, repeats


def plan_sequences(
    histogram: Mapping[int, int], capacity: int
) -> list[tuple[Counter, int]]:
    """Return length combinations that cover ``histogram``, each with its sequence count.

    Filling every gap can consume short chunks that later sequences need more. Unless the zero-slack
    plan is provably optimal, Fleszar and Hindi's relaxed searches are also tried, and the first
    plan with the fewest sequences is returned.
    """
    lower_bound = -(
        -sum(length * count for length, count in histogram.items()) // capacity
    )
    plans = {}
    for slack in _SLACKS:
        plan = list(_greedy_combinations(histogram, capacity, slack))
        plans.setdefault(sum(repeats for _, repeats in plan), plan)
        if lower_bound in plans:
            break
    return plans[min(plans)]


def _plan_placements(
    histogram: Mapping[int, int], capacity: int
) -> tuple[pa.Table, int]:
    """Return a table mapping each length's rank ranges to sequences, and the sequence count."""
    placements = []
    next_rank = Counter()
    num_sequences = 0
    for combination, repeats in plan_sequences(histogram, capacity):
        offset = 0
        for length, copies in sorted(combination.items(), reverse=True):
            ranks = next_rank[length], next_rank[length] + copies * repeats
            placements.append(
                dict(
                    zip(
                        _PLACEMENT_FIELDS,
                        (length, *ranks, copies, num_sequences, offset),
                    )
                )
            )
            next_rank[length] += copies * repeats
            offset += copies * length
        num_sequences += repeats
    schema = pa.schema([(name, pa.int64()) for name in _PLACEMENT_FIELDS])
    return pa.Table.from_pylist(placements, schema), num_sequences


def _rank_within_length(chunks: DataFrame, salt_counts: DataFrame) -> DataFrame:
    """Add a zero-based ``rank`` per length, salting the window with ``lane`` to avoid skew."""
    salt_window = Window.partitionBy("length").orderBy("lane")
    preceding_count = F.sum("count").over(salt_window) - col("count")
    salt_offsets = salt_counts.select("length", "lane", preceding_count.alias("before"))
    rank_in_salt = row_number().over(
        Window.partitionBy("length", "lane").orderBy("row")
    )
    ranked = chunks.withColumn("rank", rank_in_salt - 1).join(
        salt_offsets, ["length", "lane"]
    )
    return ranked.withColumn("rank", col("before") + col("rank"))


def pack_pieces(chunks: DataFrame, capacity: int) -> DataFrame:
    """Pack rows into sequences by ``length``, adding or replacing ``sequence_id`` and ``offset``.

    Each sequence holds at most ``capacity`` tokens, contiguous from offset 0. Sequence ids are
    arbitrary. Every row, including duplicates, gets its own position, and rows of equal length are
    assigned in stored order. Both columns are null if the length is null, below 1 or above capacity.

    The input is materialized once. Chunks that fill an entire sequence are not shuffled.
    """
    spark = chunks.sparkSession
    chunks = chunks.drop("sequence_id", "offset")
    row_id_column = unique_column_name("row", chunks.columns)
    materialized = materialize_to_parquet(
        chunks.withColumn(row_id_column, monotonically_increasing_id()), "pieces"
    ).select(
        struct(*map(column, chunks.columns)).alias("piece"),
        col("length").cast("long"),
        col(row_id_column).alias("row"),
        pmod(
            xxhash64(row_id_column), _SALTS_PER_PARTITION * shuffle_partitions(spark)
        ).alias("lane"),
    )
    length = col("length")
    is_short = length.between(1, capacity - 1)
    salt_counts = checkpoint(
        materialized.filter(is_short).groupBy("length", "lane").count()
    )
    histogram = dict(salt_counts.groupBy("length").sum("count").collect())
    placements, num_planned_sequences = _plan_placements(histogram, capacity)

    relative_rank = col("rank") - col("first_rank")
    packed = (
        _rank_within_length(materialized.filter(is_short), salt_counts)
        .join(broadcast(spark.createDataFrame(placements)), "length")
        .filter((relative_rank >= 0) & (col("rank") < col("end_rank")))
        .select(
            "piece.*",
            expr("first_sequence + (rank - first_rank) div copies").alias(
                "sequence_id"
            ),
            (col("first_offset") + relative_rank % col("copies") * length).alias(
                "offset"
            ),
        )
    )
    full_or_invalid = materialized.filter(length.isNull() | ~is_short).select(
        "piece.*",
        when(length == capacity, num_planned_sequences + col("row")).alias(
            "sequence_id"
        ),
        when(length == capacity, lit(0).cast("long")).alias("offset"),
    )
    return packed.union(full_or_invalid)


def assemble_sequences(packed: DataFrame, id_column="doc_id") -> DataFrame:
    """Aggregate chunks into one row per ``sequence_id`` with ``ids``, ``length`` and ``members``.

    ``members`` lists each chunk's offset, length and document id, for building attention masks.
    """
    member = struct("offset", "length", column(id_column))
    sorted_chunks = array_sort(collect_list(struct(member.alias("member"), "ids")))
    sequences = (
        packed.filter(isnotnull("sequence_id"))
        .groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"), F.sum("length").alias("length"))
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, chunk_ids: concat(acc, chunk_ids)
    )
    members = col("pieces.member").alias("members")
    return sequences.select("sequence_id", ids.alias("ids"), "length", members)
