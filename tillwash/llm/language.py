"""Identify languages by cross-parsing entropy (Ziv and Merhav, 1993).

A text is greedily parsed into the longest phrases that occur in a language's training text.
Encoding a pointer to a phrase costs the logarithm of that text's length, which normalizes for
differing amounts of training data. The language with the lowest cost in bits is predicted.
"""

import string
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, length, lit, min_by, pmod, xxhash64

from tillwash.functions.rows import column, unique_column_name
from tillwash.llm.batches import (
    SPACE_BYTE,
    map_texts,
    chunk_texts,
    segment_sums,
    normalize_word_bytes,
)
from tillwash.llm.suffix_automata import (
    EDGE_DTYPE,
    PADDING_BYTE,
    count_phrases,
    build_suffix_automaton,
)

UNDETERMINED = "und"

# Texts are parsed in parallel windows of this many bytes. Phrases never cross a window boundary.
WINDOW_BYTES = 256

# Phrases average about six bytes for prose in a trained language, and one or two bytes for other
# scripts and random letters.
MIN_PHRASE_BYTES = 2.0

# A window of prose scores about 0.5. Below this threshold, the prediction is no better than chance.
MIN_SCORE = 0.05

# Bytes of text parsed per transition table build, and bytes preprocessed at a time. Preprocessing
# uses smaller chunks because it makes about ten copies of the data.
_PARSED_BYTES, _SHAPED_BYTES = 2**24, 2**19

_PREDICTION_TYPE = (
    "lang_pred string, score double, window_score double, phrase_bytes double"
)
_DEFAULT_PREDICTION = {
    "lang_pred": UNDETERMINED,
    "score": 0.0,
    "window_score": 0.0,
    "phrase_bytes": 0.0,
}

# Treat every non-letter ASCII byte as a word separator.
_LETTERS_ONLY = bytes(
    byte if byte > 0x7F or chr(byte) in string.ascii_lowercase else SPACE_BYTE
    for byte in range(256)
)


def _extract_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return normalize_word_bytes(pc.utf8_lower(texts), _LETTERS_ONLY)


def _train_language_model(excerpts: pa.Table) -> pa.Table:
    """Build the suffix automaton for one language's excerpts and record their length in bytes."""
    texts = excerpts.sort_by("slot")["excerpt"].combine_chunks().cast(pa.large_string())
    training_text, _ = _extract_letters(texts)
    edges = build_suffix_automaton(training_text.tobytes()).tobytes()
    return pa.table(
        {"lang": excerpts["lang"][:1], "size": [len(training_text)], "edges": [edges]}
    )


def _build_window_matrix(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a matrix with one padded window per column, and each text's window and byte counts."""
    data, offsets = _extract_letters(texts)
    lengths = np.diff(offsets)
    counts = -(-lengths // WINDOW_BYTES)
    window_lengths = np.full(counts.sum(), WINDOW_BYTES)
    window_lengths[np.cumsum(counts)[counts > 0] - 1] = (
        lengths[counts > 0] - 1
    ) % WINDOW_BYTES + 1
    windows = np.full((len(window_lengths), WINDOW_BYTES), PADDING_BYTE, np.uint8)
    windows[np.arange(WINDOW_BYTES) < window_lengths[:, None]] = data
    return np.ascontiguousarray(windows.T), counts, lengths


def _two_smallest(*rows: np.ndarray) -> np.ndarray:
    """Return the two smallest values in each column, in ascending order."""
    return np.sort(np.vstack(rows), axis=0)[:2]


def _predict(automata: list[tuple[str, int, bytes]], texts: pa.Array) -> pa.Array:
    chunks = map(_build_window_matrix, chunk_texts(texts, _SHAPED_BYTES))
    windows, counts, lengths = map(np.hstack, zip(*chunks))
    languages, sizes, edge_lists = zip(*automata)
    pointer_bits = np.log2(np.array(sizes) + 256.0)
    phrase_counts = np.empty((len(languages), len(texts)), np.int64)
    # Start from a baseline: the cost for a language that matches nothing.
    window_bits = np.count_nonzero(windows != PADDING_BYTE, axis=0) * pointer_bits.max()
    # Keep only one language's transition table in memory at a time.
    for lang_index, edges in enumerate(edge_lists):
        phrases_per_window = count_phrases(np.frombuffer(edges, EDGE_DTYPE), windows)
        phrase_counts[lang_index] = segment_sums(phrases_per_window, counts)
        window_bits = _two_smallest(
            window_bits, phrases_per_window * pointer_bits[lang_index]
        )
    bits = phrase_counts * pointer_bits[:, None]
    best_lang = bits.argmin(axis=0)
    best_bits, second_bits = _two_smallest(bits, lengths * pointer_bits.max())
    text_indices = np.repeat(np.arange(len(texts)), counts)
    best_window_bits, second_window_bits = (
        np.bincount(text_indices, row, len(texts)) for row in window_bits
    )
    has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
    best_phrase_counts = np.maximum(phrase_counts[best_lang, np.arange(len(texts))], 1)
    fields = {
        "lang_pred": np.where(
            has_letter, np.array(languages, object)[best_lang], UNDETERMINED
        ),
        "score": has_letter * (1 - best_bits / np.maximum(second_bits, 1)),
        "window_score": has_letter
        * (1 - best_window_bits / np.maximum(second_window_bits, 1)),
        "phrase_bytes": has_letter * lengths / best_phrase_counts,
    }
    return pa.StructArray.from_arrays(
        [pa.array(values) for values in fields.values()], [*fields]
    )


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier holding (name, training byte count, automaton) tuples in name order."""

    automata: list[tuple[str, int, bytes]]

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        text_column="text",
        label_column="lang",
        sample_rows: int = 256,
        excerpt_chars: int = 512,
        max_languages: int = 200,
    ) -> "LanguageModel":
        """Train on a sample of the rows that have a label and a text with at least one letter.

        For each language, up to ``sample_rows`` distinct texts each contribute one excerpt of up to
        ``excerpt_chars`` characters. Texts and excerpts are selected by text hash, so IDs, row
        order and duplicates have no effect. The defaults produce an automaton of about 3 MB per
        language. To bound model size, more than ``max_languages`` labels raise ``ValueError``.
        """
        text = column(text_column)
        label = column(label_column)
        text_hash = xxhash64(text)
        num_starts = greatest(length(text) - excerpt_chars, lit(0)) + 1
        excerpt = text.substr(
            pmod(xxhash64(text_hash), num_starts) + 1, lit(excerpt_chars)
        )
        sample_df = (
            labelled_df.filter(label.isNotNull() & text.rlike(r"\p{L}"))
            .groupBy(
                label.cast("string").alias("lang"),
                pmod(text_hash, sample_rows).alias("slot"),
            )
            .agg(min_by(excerpt, text_hash).alias("excerpt"))
        )
        automata_df = sample_df.groupBy("lang").applyInArrow(
            _train_language_model, "lang string, size long, edges binary"
        )
        automata = automata_df.orderBy("lang").take(max_languages + 1)
        if len(automata) > max_languages:
            raise ValueError(
                f"{label_column} names more than {max_languages} languages"
            )
        return cls([(name, size, bytes(edges)) for name, size, edges in automata])

    def predict(self, docs_df: DataFrame, text_column="text") -> DataFrame:
        """Add ``lang_pred`` and three confidence metrics, computed from each row's full text.

        ``score``, from 0 to 1, is the fraction of bits the best language saves over the second
        best. ``window_score`` is the same fraction with the top two chosen per window, so it stays
        high for mixed-language text. ``phrase_bytes`` is the mean phrase length for the predicted
        language.

        Ties are broken by language name, ascending. Null texts and texts without letters get
        ``und`` and zero metrics, as do all texts if the model has no languages. Existing columns
        with these four names are overwritten. No shuffle is required.
        """
        if not self.automata:
            return docs_df.withColumns(
                {name: lit(value) for name, value in _DEFAULT_PREDICTION.items()}
            )
        broadcast_automata = docs_df.sparkSession.sparkContext.broadcast(self.automata)
        text = column(text_column)
        prediction = map_texts(
            text,
            lambda: partial(_predict, broadcast_automata.value),
            _PREDICTION_TYPE,
            _PARSED_BYTES,
        )
        name = unique_column_name("prediction", docs_df.columns)
        fields = {field: col(name)[field] for field in _DEFAULT_PREDICTION}
        return docs_df.withColumn(name, prediction).withColumns(fields).drop(name)


def is_recognized(
    min_phrase_bytes: float = MIN_PHRASE_BYTES, min_score: float = MIN_SCORE
) -> Column:
    """Return whether a predicted row confidently matches a trained language or a mix of them."""
    is_confident = (col("phrase_bytes") >= min_phrase_bytes) & (
        col("window_score") >= min_score
    )
    return (col("lang_pred") != UNDETERMINED) & is_confident
