"""Test harmonic bin packing: size classes, padding and lossless round trips of token IDs."""

import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from imageframe.llm import queries
from imageframe.llm.packing import (
    Piece,
    pack_harmonic_bins,
    pack_sequences,
    piece_lengths,
)
from tests.llm import corpus


def bin_lengths(lengths, capacity):
    pieces = (Piece(0, 0, length, length, b"") for length in lengths)
    return [
        [piece.length for piece in pieces]
        for pieces in pack_harmonic_bins(pieces, capacity)
    ]


def test_each_token_is_packed_exactly_once(spark, corpus_dir, ids_of):
    ids_by_doc = {
        n: np.array(ids_of(text), "<u4")
        for n, text in corpus.read_texts(corpus_dir).items()
    }
    rows = queries.packed_pieces(spark, corpus_dir).collect()
    doc_offsets = Counter()
    sequence_offsets = Counter()
    for row in sorted(rows):
        assert (row.start, row.doc_tokens) == (
            doc_offsets[row.doc_id],
            len(ids_by_doc[row.doc_id]),
        )
        assert row.ids_crc32 == zlib.crc32(
            ids_by_doc[row.doc_id][row.start :][: row.length]
        )
        doc_offsets[row.doc_id] += row.length
    assert doc_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_offsets[row.sequence_id] <= 4096 - row.length
        sequence_offsets[row.sequence_id] += row.length


def test_class_k_bins_hold_k_pieces_and_partial_bins_are_merged():
    assert bin_lengths([5, 4, 7, 6, 4, 4, 1, 5, 3], 12) == [
        [7],
        [5, 6],
        [4, 4, 4],
        [5, 3, 1],
    ]


@given(st.integers(1, 3000), st.integers(1, 500), st.sampled_from([0, 0.05, 0.3]))
def test_piece_lengths_sum_to_total_and_fill_their_size_class(
    n_tokens, capacity, max_padding
):
    lengths = list(piece_lengths(n_tokens, capacity, max_padding))
    assert sum(lengths) == n_tokens and 0 < min(lengths) <= max(lengths) <= capacity
    for length in lengths:
        k = capacity // length
        assert length == capacity // k or k * length >= (1 - max_padding) * capacity


@pytest.mark.parametrize(
    "max_padding, most_pieces, least_fill", [(0.05, 2.2, 0.97), (1, 1.1, 0.8)]
)
def test_splitting_into_more_pieces_reduces_padding(
    max_padding, most_pieces, least_fill
):
    doc_lengths = np.random.default_rng(0).lognormal(6.5, 1, 5000).astype(int) + 1
    lengths = [
        length
        for n in doc_lengths.tolist()
        for length in piece_lengths(n, 4096, max_padding)
    ]
    assert len(lengths) < most_pieces * len(doc_lengths)
    assert doc_lengths.sum() > least_fill * 4096 * len(bin_lengths(lengths, 4096))


@pytest.mark.parametrize("n_words, n_ids", [(3, 4), (4, 16)])
def test_sequences_are_padded_unless_length_is_power_of_two(
    spark, subwords, ids_of, n_words, n_ids
):
    docs_df = spark.createDataFrame(corpus.make_documents_table({1: "a " * n_words}))
    (row,) = pack_sequences(
        docs_df, subwords, capacity=16, max_padding=1, pad_id=9
    ).collect()
    assert (
        np.frombuffer(row.ids, "<u4").tolist()
        == [*ids_of("a " * n_words), *[9] * 16][:n_ids]
    )
