"""Counting of the item pairs in basket tails, a batch at a time inside the task that has them."""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# The functions travel with the job, so executors do not need this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PAIRS_SCHEMA = "item long, other long, basket_count long, norm double"

_HELD_PAIRS = 1_000_000


def _iter_pair_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rows of item, other item and count. A batch's last item is held back, as it may go on."""
    keys = counts = np.empty(0, np.int64)
    for batch in batches:
        items = batch["item"].to_numpy()
        sizes = batch["tail"].value_lengths().to_numpy()
        pairs = (
            np.repeat(items.astype(np.int64) << 32, sizes)
            | batch["tail"].flatten().to_numpy()
        )
        pairs = np.concatenate([keys, pairs])
        weights = np.concatenate([counts, np.repeat(batch["weight"].to_numpy(), sizes)])
        keys, counts = np.unique(pairs, return_counts=True)
        heavy = weights > 1
        np.add.at(counts, np.searchsorted(keys, pairs[heavy]), weights[heavy] - 1)
        done = np.searchsorted(keys, int(items[-1]) << 32)
        yield np.column_stack(
            [keys[:done] >> 32, keys[:done] & 0xFFFFFFFF, counts[:done]]
        )
        keys, counts = keys[done:], counts[done:]
    yield np.column_stack([keys >> 32, keys & 0xFFFFFFFF, counts])


def strong_pairs(
    batches: Iterator[pa.RecordBatch],
    levels: list[tuple[int, int]],
    lane_baskets: int,
    min_count: int,
    strongest: int,
) -> Iterator[pa.RecordBatch]:
    """Each item's ``strongest`` frequent pairs among those of this task, ties included.

    ``batches`` have ``item``, ``tail`` and ``weight``, in item order. ``levels`` gives each number
    of baskets with the first item that is in so many. An item in more than ``lane_baskets`` is
    counted by several tasks, so all its partial counts are passed on.
    """
    level_baskets, level_starts = np.array(levels, np.int64).reshape(-1, 2).T

    def baskets_of(items: np.ndarray) -> np.ndarray:
        return level_baskets[np.searchsorted(level_starts, items, "right") - 1]

    def norms(pairs: np.ndarray) -> np.ndarray:
        return np.sqrt(baskets_of(pairs[:, 0]).astype(float) * baskets_of(pairs[:, 1]))

    def both_ways(pairs: np.ndarray) -> np.ndarray:
        return np.concatenate([pairs, pairs[:, [1, 0, 2]]])

    def best(pairs: np.ndarray) -> np.ndarray:
        cosines = pairs[:, 2] / norms(pairs)
        order = np.lexsort((-cosines, pairs[:, 0]))
        items, cosines = pairs[order, 0], cosines[order]
        _, starts, sizes = np.unique(items, return_index=True, return_counts=True)
        least = cosines[starts + np.minimum(sizes, strongest) - 1]
        return pairs[order[cosines >= np.repeat(least, sizes)]]

    def as_batch(pairs: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(
            [*pairs.T, norms(pairs)], ["item", "other", "basket_count", "norm"]
        )

    held = []
    for pairs in _iter_pair_counts(batches):
        is_partial = baskets_of(pairs[:, 0]) > lane_baskets
        if is_partial.any():
            yield as_batch(both_ways(pairs[is_partial]))
        held.append(both_ways(pairs[~is_partial & (pairs[:, 2] >= min_count)]))
        if sum(map(len, held)) > 2 * _HELD_PAIRS:
            held = [best(np.concatenate(held))]
            if len(held[0]) > _HELD_PAIRS:
                yield as_batch(held.pop())
    if held:
        yield as_batch(best(np.concatenate(held)))
