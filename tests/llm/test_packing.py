"""Tests for tokenization, chunking and packing, checked against the reference tokenizer and brute force."""

import json
import random
import zlib
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import AddedToken, Tokenizer

from tests.llm.corpus import TEXT_SCHEMA, edge_case_texts, read_table
from tests.support import assert_rows_equal, make_df
from tillwash.llm import queries, tokens
from tillwash.llm.batches import chunk_texts
from tillwash.llm.packing import (
    assemble_sequences,
    find_best_fit_combination,
    pack_pieces,
    plan_sequences,
)
from tillwash.llm.tokens import split_into_chunks, tokenize, get_tokenizer_path

HISTOGRAMS = st.dictionaries(st.integers(1, 40), st.integers(0, 5), max_size=5)


def as_bytes(ids) -> bytes:
    return np.array(ids, "<u4").tobytes()


def sequence_lengths(packed_rows, capacity) -> list[int]:
    """Assert that each sequence is contiguous and within capacity, and return the sorted lengths."""
    sequences = defaultdict(list)
    for row in packed_rows:
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    for chunks in sequences.values():
        offsets, lengths = zip(*sorted(chunks))
        assert list(offsets) == [sum(lengths[:i]) for i in range(len(lengths))]
        assert sum(lengths) <= capacity
    return sorted(sum(length for _, length in chunks) for chunks in sequences.values())


@given(HISTOGRAMS, st.integers(0, 80))
@settings(deadline=None)
def test_best_fit_combination_maximizes_fill(histogram, capacity):
    combinations = product(*[range(count + 1) for count in histogram.values()])
    totals = [
        sum(length * n for length, n in zip(histogram, counts))
        for counts in combinations
    ]
    best_fit = find_best_fit_combination(histogram, capacity)
    assert best_fit <= Counter(histogram)
    assert sum(best_fit.elements()) == max(
        total for total in totals if total <= capacity
    )


@given(HISTOGRAMS)
@settings(deadline=None)
def test_plan_uses_every_chunk_exactly_once(histogram):
    used_counts = Counter()
    for combination, repeats in plan_sequences(histogram, 40):
        assert sum(combination.elements()) <= 40
        used_counts.update(
            {length: count * repeats for length, count in combination.items()}
        )
    assert used_counts == +Counter(histogram)


def test_plan_beats_best_fit_decreasing_and_stays_compact_for_large_counts():
    # Best-fit decreasing pairs the long chunks, so it needs one-sixth more sequences.
    large_count = 10**12
    assert plan_sequences({4: large_count, 3: 2 * large_count}, 10) == [
        ({4: 1, 3: 2}, large_count)
    ]


def test_chunk_texts_batches_by_size_without_splitting_texts():
    batches = chunk_texts(
        pa.array(["skipped", "ab", None, "cd", "too long", "", "e"])[1:], 4
    )
    assert [batch.to_pylist() for batch in batches] == [
        ["ab", "", "cd"],
        ["too long"],
        ["", "e"],
    ]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_reference_tokenizer(spark, name):
    rng = random.Random(1)
    fragments = [
        *"  \n\n\t\r\x0b\x1c\x85\u00a0\u2003\u3000é€中.1",
        "the",
        "'s",
        "'",
        "<|endoftext|>",
    ]
    texts = edge_case_texts() + [
        "".join(rng.choices(fragments, k=40)) for _ in range(1_000)
    ]
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        for text in texts
    ]
    tokenized_df = tokenize(
        make_df(spark, enumerate(texts), TEXT_SCHEMA).coalesce(2),
        get_tokenizer_path(name),
        2,
    )
    assert_rows_equal(tokenized_df, enumerate(map(as_bytes, expected)))


@pytest.mark.parametrize(
    "added", [[], ["the."], [AddedToken("<mask>", lstrip=True)]], ids=str
)
@pytest.mark.parametrize("remembered", [0, 50, 100_000])
def test_word_cache_does_not_change_token_ids(monkeypatch, added, remembered):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", remembered)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.TOKENIZER))
    tokenizer.add_tokens(added)
    rng = random.Random(2)
    fragments = [
        *"    \n\t\x85\u00a0\u2003é中.,;:!?'1a",
        "the",
        "'s",
        "<mask>",
        "long" * 9,
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(2_000)
    ]
    tokenizer_json = tokenizer.to_str()
    encoder = tokens._CachingEncoder(
        tokenizer_json, tokens._encodes_word_by_word(json.loads(tokenizer_json))
    )
    actual = pa.concat_arrays(
        [encoder(batch) for batch in chunk_texts(pa.array(texts), 500)]
    )
    expected = [
        as_bytes(tokenizer.encode(text, add_special_tokens=False).ids) for text in texts
    ]
    assert actual.to_pylist() == expected
    assert encoder(pa.array(["", ""], pa.large_string())).to_pylist() == [b"", b""]


def test_unset_tokenizer_dir_raises_descriptive_error(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        get_tokenizer_path("any.json")


def test_splits_only_oversized_documents_with_remainder_first(spark):
    rows = [(n, as_bytes(range(n)), "replaced") for n in (1, 4, 5, 8)]
    chunks = split_into_chunks(
        make_df(spark, rows, "doc_id long, ids binary, start string"), 4
    )
    assert_rows_equal(
        chunks.select("doc_id", "piece", "start", "length", "ids"),
        [
            (1, 0, 0, 1, as_bytes([0])),
            (4, 0, 0, 4, as_bytes([0, 1, 2, 3])),
            (5, 0, 0, 1, as_bytes([0])),
            (5, 1, 1, 4, as_bytes([1, 2, 3, 4])),
            (8, 0, 0, 4, as_bytes([0, 1, 2, 3])),
            (8, 1, 4, 4, as_bytes([4, 5, 6, 7])),
        ],
    )


def test_packs_every_duplicate_row_when_lengths_are_skewed(spark, unfriendly):
    lengths = [3] * 600 + [4] * 300 + [10] * 5 + [None, 0, 11]
    rows = [(None, length, "own", "own", "own", "replaced") for length in lengths]
    schema = "doc_id long, length int, row string, lane string, `rank.x` string, offset string"
    packed_rows = pack_pieces(make_df(spark, rows, schema).repartition(5), 10).collect()
    assigned_rows = [row for row in packed_rows if row["sequence_id"] is not None]
    assert sequence_lengths(assigned_rows, 10) == [10] * 305
    assert {row["length"] for row in packed_rows if row["offset"] is None} == {
        None,
        0,
        11,
    }
    assert {row[2:5] for row in packed_rows} == {("own", "own", "own")}


def test_empty_input_returns_no_chunks(spark):
    assert (
        pack_pieces(
            queries.build_training_chunks(make_df(spark, [], TEXT_SCHEMA)), 8
        ).count()
        == 0
    )


def test_sequences_are_assembled_in_order(spark):
    rows = [(1, as_bytes([7])), (2, as_bytes([8, 9, 10]))]
    packed_df = pack_pieces(
        split_into_chunks(make_df(spark, rows, "doc_id long, ids binary"), 4), 4
    )
    (sequence,) = assemble_sequences(packed_df).collect()
    assert sequence["ids"] == as_bytes([8, 9, 10, 7])
    assert sequence["members"] == [(0, 3, 2), (3, 1, 1)]


def test_corpus_is_packed_losslessly_with_high_utilization(spark, medium_dir):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.TOKENIZER))
    expected = []
    for doc in read_table(medium_dir, "documents"):
        ids = tokenizer.encode(doc["text"] or "", add_special_tokens=False).ids + [2]
        ends = sorted(range(len(ids), 0, -1024))
        for chunk_index, (start, end) in enumerate(zip([0, *ends], ends)):
            checksum = zlib.crc32(as_bytes(ids[start:end]))
            expected.append((doc["doc_id"], chunk_index, start, end - start, checksum))
    packed_rows = queries.packed_sequences(spark, medium_dir).collect()
    assert sorted(row[:5] for row in packed_rows) == sorted(expected)
    lengths = sequence_lengths(packed_rows, 1024)
    assert sum(lengths) >= 0.995 * 1024 * len(lengths)
