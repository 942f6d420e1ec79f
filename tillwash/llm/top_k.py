"""Exact top-k inner product search with coarse-to-fine pruning on segment statistics.

When two vectors are split into the same segments, their squared distance is at least the
width-weighted sum of the squared differences of the segment means and standard deviations (Hwang,
Han and Ahn, 2012). The statistics preserve the norm, so their inner product is an upper bound on
that of the vectors. Only pairs whose bound exceeds the query's k-th best score at every width are
scored, using integer arithmetic.

Queries and candidates are hash-partitioned into blocks of bounded size. Each task searches one pair
of blocks and keeps k rows per query, which avoids broadcasts and materializing all pairwise scores.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from tillwash.functions.rows import column
from tillwash.session import checkpoint_with_metrics

# Mean widths, from coarse to fine. The last splits eight components into seven segments, giving a
# bound tight enough to prune even vectors whose adjacent components are uncorrelated.
SEGMENT_WIDTHS = (32, 8, 2, 8 / 7)

# A tile's bounds take 8 MB, as do the vectors gathered for one batch of exact scores.
_QUERY_TILE = 256
_CANDIDATE_TILE = 4096
_GATHERED_VALUES = 2**19

# Added to every bound as a fraction of the product of the norms; well above any rounding error.
_ROUNDING_TOLERANCE = 1e-9

_INT64_INFO = np.iinfo(np.int64)
_LOWEST = int(_INT64_INFO.min)
_HIGHEST = int(_INT64_INFO.max)


def quantize(vector: Column, scale: float) -> Column:
    """Apply ``floor(scale * x)`` to each component. Return null if any is null or non-finite."""
    is_finite = forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return when(is_finite, transform(vector, lambda x: floor(x.cast("double") * scale)))


def compute_segment_statistics(vectors: np.ndarray, width: float) -> np.ndarray:
    """Return per-vector statistics whose inner products are upper bounds on those of ``vectors``.

    Segments start at multiples of ``width``, rounded down. The deviation is omitted for
    single-component segments.
    """
    values = vectors.astype(float)
    dimension = vectors.shape[1]
    starts = np.flatnonzero(np.diff(np.ceil(np.arange(dimension + 1) / width)))
    sizes = np.diff(starts, append=dimension)
    means = np.add.reduceat(values, starts, axis=1) / sizes
    sum_squares = np.add.reduceat(
        (values - np.repeat(means, sizes, axis=1)) ** 2, starts, axis=1
    )
    slack = np.linalg.norm(values, axis=1, keepdims=True) * math.sqrt(
        _ROUNDING_TOLERANCE
    )
    return np.hstack(
        [means * np.sqrt(sizes), np.sqrt(sum_squares[:, sizes > 1]), slack]
    )


@dataclass(frozen=True)
class _Block:
    """Vectors sorted by ascending id, with their segment statistics at every width."""

    ids: np.ndarray
    vectors: np.ndarray
    levels: list[np.ndarray]

    @classmethod
    def of(cls, table: pa.Table, dimension: int, widths: Sequence[float]) -> "_Block":
        table = table.sort_by("id")
        vectors = np.zeros((len(table), dimension), np.int64)
        has_value = (
            np.arange(dimension)
            < pc.list_value_length(table["vector"]).to_numpy()[:, None]
        )
        vectors[has_value] = pc.list_flatten(table["vector"]).to_numpy()
        levels = [compute_segment_statistics(vectors, width) for width in widths]
        return cls(table["id"].to_numpy(), vectors, levels)

    def tiles(self, initial_size: int, max_size: int) -> Iterator["_Block"]:
        """Yield consecutive tiles that double in size, so early ones set thresholds cheaply."""
        start, size = 0, initial_size
        while start < len(self.ids):
            span = slice(start, start + size)
            yield _Block(
                self.ids[span],
                self.vectors[span],
                [level[span] for level in self.levels],
            )
            start = start + size
            size = min(2 * size, max_size)


def _prune_candidate_pairs(
    queries: _Block, tile: _Block, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs whose upper bounds meet the query's threshold at every level."""
    rows = np.arange(len(queries.ids))
    columns = np.arange(len(tile.ids))
    pair_mask = queries.ids[:, None] != tile.ids
    for query_stats, tile_stats in zip(queries.levels, tile.levels):
        pair_mask &= query_stats[rows] @ tile_stats[columns].T >= thresholds[rows, None]
        row_mask = pair_mask.any(axis=1)
        column_mask = pair_mask.any(axis=0)
        if not (row_mask.all() and column_mask.all()):
            rows = rows[row_mask]
            columns = columns[column_mask]
            pair_mask = pair_mask[row_mask][:, column_mask]
    row_indices, column_indices = np.nonzero(pair_mask)
    return rows[row_indices], columns[column_indices]


def _compute_exact_scores(
    left: np.ndarray, right: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute the inner products of the given pairs, clamped to the int64 range."""
    max_abs = [np.abs(side.astype(float)).max() for side in (left, right)]
    may_overflow = max_abs[0] * max_abs[1] * left.shape[1] >= 2.0**62
    scores = np.empty(len(rows), np.int64)
    batch_size = max(_GATHERED_VALUES // left.shape[1], 1)
    for start in range(0, len(rows), batch_size):
        span = slice(start, start + batch_size)
        left_batch = left[rows[span]]
        right_batch = right[columns[span]]
        batch_scores = np.einsum("ij,ij->i", left_batch, right_batch)
        if may_overflow:
            unclamped = (left_batch.astype(object) * right_batch.astype(object)).sum(
                axis=1
            )
            batch_scores = np.clip(unclamped, _LOWEST, _HIGHEST)
        scores[span] = batch_scores
    return scores


def _compute_block_top_k(queries: _Block, candidates: _Block, k: int) -> pa.Table:
    """Return the top ``k`` candidates in one block for each query."""
    query_rows, ids, scores = (np.empty(0, np.int64) for _ in range(3))
    is_full = np.zeros(len(queries.ids), bool)
    kth_scores = np.zeros(len(queries.ids), np.int64)
    for tile in candidates.tiles(min(2 * k, _CANDIDATE_TILE), _CANDIDATE_TILE):
        # Ids increase across tiles, so a later candidate must strictly exceed the k-th best score.
        rows, columns = _prune_candidate_pairs(
            queries, tile, np.where(is_full, kth_scores + 1.0, -np.inf)
        )
        tile_scores = _compute_exact_scores(
            queries.vectors, tile.vectors, rows, columns
        )
        is_better = ~is_full[rows] | (tile_scores > kth_scores[rows])
        query_rows = np.concatenate([query_rows, rows[is_better]])
        ids = np.concatenate([ids, tile.ids[columns[is_better]]])
        scores = np.concatenate([scores, tile_scores[is_better]])
        order = np.lexsort((ids, ~scores, query_rows))
        rank = np.arange(len(order)) - np.searchsorted(
            query_rows[order], query_rows[order]
        )
        kth_indices = order[rank == k - 1]
        top_indices = order[rank < k]
        is_full[query_rows[kth_indices]], kth_scores[query_rows[kth_indices]] = (
            True,
            scores[kth_indices],
        )
        query_rows = query_rows[top_indices]
        ids = ids[top_indices]
        scores = scores[top_indices]
    return pa.table({"query_id": queries.ids[query_rows], "id": ids, "score": scores})


def _assign_blocks(
    df: DataFrame, id_column: str, vector_column: str, block_size: int
) -> tuple[DataFrame, int]:
    """Return one valid vector per id with its ``block`` number, and the number of blocks."""
    vector = column(vector_column).cast("array<long>").alias("vector")
    vectors_df = df.select(column(id_column).cast("long").alias("id"), vector)
    min_vector = F.min(when(forall("vector", isnotnull), col("vector"))).alias("vector")
    valid_df, metrics = checkpoint_with_metrics(
        vectors_df.groupBy("id").agg(min_vector).dropna(), count=F.count("*")
    )
    num_blocks = max(math.ceil(metrics["count"] / block_size), 1)
    return (
        valid_df.withColumn("block", pmod(xxhash64("id"), lit(num_blocks))),
        num_blocks,
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    id_column="vec_id",
    vector_column="vector",
    widths: Sequence[float] = SEGMENT_WIDTHS,
    query_block: int = 2_048,
    candidate_block: int = 16_384,
) -> DataFrame:
    """Return each query's top ``k`` candidates by inner product, or all if there are fewer.

    Both inputs have integer ids and integer vectors. The result has ``query_id``, a one-based
    ``rank``, the candidate's id column and ``score``. Candidates with the query's own id are
    excluded, and ties go to the smaller id. Rows are deduplicated by id, keeping the smallest
    vector. Rows with a null id, vector or component are dropped, and the result is empty if either
    input is. Shorter vectors are zero-padded, and scores are clamped to the int64 range. Other
    columns are ignored.

    A task holds about ``query_block + candidate_block`` vectors. Larger blocks shuffle less data.
    """
    queries_df, num_query_blocks = _assign_blocks(
        queries, id_column, vector_column, query_block
    )
    candidates_df, num_candidate_blocks = _assign_blocks(
        candidates, id_column, vector_column, candidate_block
    )

    def replicate_to_cells(
        df: DataFrame, is_query: bool, first_cell: Column, count: int, step: int
    ):
        cells = sequence(first_cell, first_cell + (count - 1) * step, lit(step))
        query_flag = lit(is_query).alias("is_query")
        return df.select("id", "vector", query_flag, explode(cells).alias("cell"))

    block = col("block")
    grid_df = replicate_to_cells(
        queries_df, True, block * num_candidate_blocks, num_candidate_blocks, 1
    ).union(
        replicate_to_cells(
            candidates_df, False, block, num_query_blocks, num_candidate_blocks
        )
    )

    def search_cell(cell: pa.Table) -> pa.Table:
        sides = cell.filter(cell["is_query"]), cell.filter(pc.invert(cell["is_query"]))
        if not all(map(len, sides)):
            return pa.table(
                dict.fromkeys(["query_id", "id", "score"], np.empty(0, np.int64))
            )
        dimension = max(pc.max(pc.list_value_length(cell["vector"])).as_py(), 1)
        cell_queries, cell_candidates = (
            _Block.of(side, dimension, widths) for side in sides
        )
        tiles = cell_queries.tiles(_QUERY_TILE, _QUERY_TILE)
        return pa.concat_tables(
            [_compute_block_top_k(tile, cell_candidates, k) for tile in tiles]
        )

    cell_top_k_df = grid_df.groupBy("cell").applyInArrow(
        search_cell, "query_id long, id long, score long"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    ranked_df = cell_top_k_df.withColumn("rank", rank).filter(col("rank") <= k)
    return ranked_df.select("query_id", "rank", col("id").alias(id_column), "score")
