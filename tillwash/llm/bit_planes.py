"""Bit-sliced Hamming distance comparison of 64-bit fingerprints.

Plane ``b`` holds bit ``b`` of every fingerprint, packed 64 per machine word, so one bitwise
operation updates 64 distances in parallel.
"""

from collections.abc import Iterator

import numpy as np

from tillwash.llm.batches import concat_ranges

LANES = 64

# Target batch size. A block compares one probe with one word and uses a few words of memory.
_BLOCKS_PER_BATCH = 2**16

_ALL_LANES_MASK = np.uint64(2**64 - 1)


def unpack_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each word into a row of 64 bits, least significant bit first."""
    return np.unpackbits(words.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack each row of bits into 64-bit words, least significant bit first."""
    return np.ascontiguousarray(np.packbits(bits, axis=1, bitorder="little")).view(
        np.uint64
    )


def _compare(
    planes: np.ndarray,
    probes: np.ndarray,
    word_indices: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each probe with a word's active lanes; return the blocks and lanes within ``radius``.

    The distance counters are also bit-sliced, with one array per binary digit. They are initialized
    to overflow exactly when a distance exceeds the radius, which permanently masks out that lane.
    """
    num_digits = max(radius.bit_length(), 1)
    initial_count = 2**num_digits - 1 - radius
    counters = [
        np.full(
            len(lane_masks), _ALL_LANES_MASK * np.uint64(initial_count >> digit & 1)
        )
        for digit in range(num_digits)
    ]
    blocks = np.arange(len(lane_masks))
    for bit in range(0, 64, 2):
        low_diff, high_diff = (
            planes[b][word_indices] ^ (probes >> b & 1) * _ALL_LANES_MASK
            for b in (bit, bit + 1)
        )
        # A carry-save adder combines two planes, so only one carry needs to be propagated.
        partial_sum = low_diff ^ high_diff
        carry = low_diff & high_diff | partial_sum & counters[0]
        counters[0] ^= partial_sum
        for digit in range(1, num_digits):
            counters[digit], carry = counters[digit] ^ carry, counters[digit] & carry
        lane_masks = lane_masks & ~carry
        active = np.flatnonzero(lane_masks)
        if len(active) < len(lane_masks):
            state = blocks, probes, word_indices, lane_masks, *counters
            blocks, probes, word_indices, lane_masks, *counters = (
                values[active] for values in state
            )
        if not len(lane_masks):
            break
    row_indices, lane_indices = np.nonzero(unpack_bits(lane_masks))
    return blocks[row_indices], lane_indices


def find_hamming_pairs(
    fingerprints: np.ndarray, ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of all index pairs ``i < j < ends[i]`` within Hamming distance ``radius``."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % LANES))
    planes = pack_bits(unpack_bits(padded).T)
    starts = np.arange(1, len(fingerprints) + 1)
    word_counts = np.where(starts < ends, (ends - 1) // LANES - starts // LANES + 1, 0)
    batch_ids = np.cumsum(word_counts) // _BLOCKS_PER_BATCH
    for indices in np.split(starts - 1, np.flatnonzero(np.diff(batch_ids)) + 1):
        probe_indices = np.repeat(indices, word_counts[indices])
        word_indices = concat_ranges(starts[indices] // LANES, word_counts[indices])
        skip_low = np.maximum(starts[probe_indices] - word_indices * LANES, 0).astype(
            np.uint64
        )
        skip_high = np.maximum(
            (word_indices + 1) * LANES - ends[probe_indices], 0
        ).astype(np.uint64)
        lane_masks = (_ALL_LANES_MASK << skip_low) & (_ALL_LANES_MASK >> skip_high)
        blocks, lane_indices = _compare(
            planes, fingerprints[probe_indices], word_indices, lane_masks, radius
        )
        yield probe_indices[blocks], word_indices[blocks] * LANES + lane_indices
