"""Tokenize documents and split the token ids into chunks that fit a training sequence.

Ids are stored as packed little-endian uint32 binary values. This is the layout that trainers
memory-map, and it is far cheaper for Spark to transfer than arrays.
"""

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    concat,
    explode,
    greatest,
    lit,
    octet_length,
    sequence,
)
from tokenizers import Tokenizer

from tillwash.functions.rows import column
from tillwash.llm.batches import SPACE_BYTE, map_texts, get_utf8_buffers

ID_BYTES = 4

# Per-task word cache limits (about 20 MB). Frequent words appear early, so the rest matter little.
_REMEMBERED_WORDS = 400_000
_LONGEST_REMEMBERED = 32

_WORDS_PER_CALL = 64

_LINE_FEED = 0x0A

# Trailing punctuation is split off so that it does not cause a cache miss for a known word.
_MARKS = ".,;:!?"
_IS_MARK = np.array([chr(byte) in _MARKS for byte in range(256)])
_IS_ALPHANUMERIC = np.array([bytes([byte]).isalnum() for byte in range(256)])


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file. The directory defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(tokenizer_dir, name)


def _encodes_word_by_word(config: dict) -> bool:
    """Return True if no token can span a word and the punctuation or whitespace after it."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens_are_safe = not any(
        token["rstrip"]
        or any(char.isspace() or char in _MARKS for char in token["content"])
        for token in config["added_tokens"]
    )
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and added_tokens_are_safe
    )


def _follows_non_whitespace(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the offsets whose preceding character is definitely not whitespace.

    In UTF-8, non-ASCII whitespace is two bytes starting with C2, or three starting with E1 to E3.
    """
    last, second_last, third_last = (
        data.take(offsets - lag, mode="clip") for lag in (1, 2, 3)
    )
    return (
        (last > SPACE_BYTE)
        & (second_last != 0xC2)
        & ((third_last < 0xE1) | (third_last > 0xE3))
    )


def _find_word_ends(data: np.ndarray) -> np.ndarray:
    """Return the offsets of word-ending spaces and line feeds, and of punctuation before them."""
    offsets = np.flatnonzero((data[2:] == SPACE_BYTE) | (data[2:] == _LINE_FEED)) + 2
    offsets = offsets[_follows_non_whitespace(data, offsets)]
    has_punctuation = _IS_MARK[data[offsets - 1]] & _IS_ALPHANUMERIC[data[offsets - 2]]
    return np.concatenate([offsets, offsets[has_punctuation] - 1])


def _slice_at_offsets(
    cuts: np.ndarray, data: np.ndarray, value_type: pa.DataType
) -> pa.Array:
    """Split ``data`` at the offsets in ``cuts`` into a zero-copy large string or binary array."""
    buffers = [None, pa.py_buffer(cuts), pa.py_buffer(data)]
    return pa.Array.from_buffers(value_type, len(cuts) - 1, buffers)


class _CachingEncoder:
    """Encodes texts to token ids, with a cache to avoid tokenizing repeated words again."""

    def __init__(self, tokenizer_json: str, by_word: bool):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.by_word = by_word
        self.known_words = pa.array([], pa.large_string())
        self.known_ids = pa.array([], pa.large_binary())
        # In a byte-level vocabulary, each character of a token represents one byte.
        vocabulary = self.tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def _encode_apart(self, words: pa.Array) -> pa.Array:
        encode = self.tokenizer.encode_batch_fast
        encoded = (
            encode([word], add_special_tokens=False)[0].ids
            for word in words.to_pylist()
        )
        return pa.array(
            [np.array(ids, "<u4").tobytes() for ids in encoded], pa.large_binary()
        )

    def _encode_joined(self, words: pa.Array) -> pa.Array:
        """Batch ``_encode_apart`` calls for words with leading but no trailing whitespace."""
        data, offsets = get_utf8_buffers(words)
        batch_offsets = np.append(offsets[::_WORDS_PER_CALL], offsets[-1])
        ids, _ = get_utf8_buffers(
            self._encode_apart(_slice_at_offsets(batch_offsets, data, words.type))
        )
        token_offsets = np.append(0, np.cumsum(self.token_bytes[ids.view("<u4")]))
        boundaries = np.searchsorted(token_offsets, offsets)
        if not np.array_equal(token_offsets.take(boundaries, mode="clip"), offsets):
            return self._encode_apart(words)
        return _slice_at_offsets(boundaries * ID_BYTES, ids, pa.large_binary())

    def _encode_each(self, words: pa.Array) -> pa.Array:
        data, offsets = get_utf8_buffers(words)
        if not (self.by_word and len(data)):
            return self._encode_apart(words)
        starts_with_space = np.isin(
            data.take(offsets[:-1], mode="clip"), [SPACE_BYTE, _LINE_FEED]
        )
        is_batchable = starts_with_space & _follows_non_whitespace(data, offsets[1:])
        batchable = np.flatnonzero(is_batchable)
        standalone = np.flatnonzero(~is_batchable)
        ids = [
            self._encode_joined(words.take(batchable)),
            self._encode_apart(words.take(standalone)),
        ]
        return pa.concat_arrays(ids).take(
            np.argsort(np.append(batchable, standalone), kind="stable")
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids. Cached words come first in the dictionary, new ones last."""
        num_cached = len(self.known_words)
        dict_encoded = pa.concat_arrays([self.known_words, words]).dictionary_encode()
        distinct_words = dict_encoded.dictionary
        ids = pa.concat_arrays(
            [self.known_ids, self._encode_each(distinct_words[num_cached:])]
        )
        if num_cached < _REMEMBERED_WORDS:
            is_short = pc.less_equal(
                pc.binary_length(distinct_words), _LONGEST_REMEMBERED
            )
            to_cache = pc.indices_nonzero(is_short)[:_REMEMBERED_WORDS]
            self.known_words, self.known_ids = distinct_words.take(to_cache), ids.take(
                to_cache
            )
        return ids.take(dict_encoded.indices[num_cached:])

    def __call__(self, texts: pa.Array) -> pa.Array:
        data, offsets = get_utf8_buffers(texts)
        boundaries = offsets
        if self.by_word:
            boundaries = np.sort(
                np.append(offsets, _find_word_ends(data)), kind="stable"
            )
        ids, word_offsets = get_utf8_buffers(
            self._ids_of(_slice_at_offsets(boundaries, data, texts.type))
        )
        text_offsets = word_offsets[np.searchsorted(boundaries, offsets)]
        return _slice_at_offsets(text_offsets, ids, pa.large_binary()).cast(pa.binary())


def tokenize(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    id_column="doc_id",
    text_column="text",
) -> DataFrame:
    """Return each row's id column and ``ids``, the text's token ids followed by ``eos_id``.

    No other special tokens are added. ``tokenizer_path`` is a ``tokenizers`` JSON file, which is
    read on the driver and broadcast to executors. A null or empty text yields only ``eos_id``.
    Duplicate rows and null ids are preserved, and other columns are dropped.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    by_word = _encodes_word_by_word(json.loads(tokenizer_json))
    broadcast_json = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    ids = map_texts(
        column(text_column),
        lambda: _CachingEncoder(broadcast_json.value, by_word),
        "binary",
    )
    eos_bytes = lit(eos_id.to_bytes(ID_BYTES, "little"))
    return docs.select(column(id_column), concat(ids, eos_bytes).alias("ids"))


def split_into_chunks(tokenized_df: DataFrame, capacity: int) -> DataFrame:
    """Split ``ids`` into chunks of ``capacity`` tokens; the first chunk may be shorter.

    Each chunk is a row with ``piece`` (zero-based index), ``start`` (token offset), ``length`` and
    ``ids``. Existing columns with those names are replaced, and others are copied to every chunk.
    """
    num_tokens = (octet_length("ids") / ID_BYTES).cast("long")
    num_chunks = greatest(ceil(num_tokens / capacity), lit(1)).cast("int")
    end = num_tokens - (num_chunks - 1 - col("piece")).cast("long") * capacity
    start = greatest(end - capacity, lit(0))
    ids = col("ids").substr(start * ID_BYTES + 1, (end - start) * ID_BYTES)
    exploded_df = tokenized_df.withColumn(
        "piece", explode(sequence(lit(0), num_chunks - 1))
    )
    return exploded_df.withColumns({"start": start, "length": end - start, "ids": ids})
