"""Helpers for byte-level processing of text batches as flat NumPy arrays inside Spark tasks."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

SPACE_BYTE = 0x20

Converter = Callable[[pa.Array], pa.Array]


def chunk_texts(texts: pa.Array, chunk_bytes: int) -> Iterator[pa.Array]:
    """Yield consecutive chunks of at most ``chunk_bytes`` without splitting any text.

    A text over the limit gets its own chunk. Nulls become empty strings.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets = get_utf8_buffers(texts)
    start = 0
    while start < len(texts):
        end_within_limit = (
            int(np.searchsorted(offsets, offsets[start] + chunk_bytes, "right")) - 1
        )
        end = max(end_within_limit, start + 1)
        yield texts[start:end]
        start = end


def map_texts(
    text: Column,
    make_converter: Callable[[], Converter],
    result_type: str,
    chunk_bytes: int = 2**22,
) -> Column:
    """Map each text to a value with an Arrow UDF, using the converter from ``make_converter``.

    Each task creates the converter once and splits its batches with ``chunk_texts`` to bound
    memory usage. The UDF is marked nondeterministic so that filtering on the result does not make
    Spark evaluate it twice.
    """

    @arrow_udf(result_type)
    def convert_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        convert = make_converter()
        for texts in batches:
            yield pa.concat_arrays(
                [convert(chunk) for chunk in chunk_texts(texts, chunk_bytes)]
            )
            # Workers are reused across tasks, and Arrow's pool would otherwise retain freed memory.
            pa.default_memory_pool().release_unused()

    return convert_texts.asNondeterministic()(text)


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a large string or binary array, including the end offset."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def normalize_word_bytes(
    texts: pa.Array, translation: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Like ``get_utf8_buffers``, but translate bytes and end every word with exactly one space."""
    empty = pa.scalar("", texts.type)
    space = pa.scalar(" ", texts.type)
    data, offsets = get_utf8_buffers(pc.binary_join_element_wise(texts, empty, space))
    data = np.frombuffer(data.tobytes().translate(translation), np.uint8)
    is_extra_space = data == SPACE_BYTE
    is_extra_space[1:] &= data[:-1] == SPACE_BYTE
    return data[~is_extra_space], offsets - np.searchsorted(
        np.flatnonzero(is_extra_space), offsets
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = np.cumsum(lengths) - lengths
    return np.repeat(starts - offsets, lengths) + np.arange(lengths.sum())


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum consecutive integer segments of the given lengths. Empty segments sum to zero."""
    sums = np.zeros(len(lengths), np.int64)
    non_empty = lengths > 0
    sums[non_empty] = np.add.reduceat(
        values, (np.cumsum(lengths) - lengths)[non_empty], dtype=np.int64
    )
    return sums
