"""Harmonic bin packing (Lee and Lee 1985) of tokenized documents into training sequences.

A piece with length in (capacity / (k + 1), capacity / k] belongs to size class k, and a sequence
of that class holds exactly k pieces. Each task therefore keeps one open sequence per class and
runs independently of other tasks, with no sort or shuffle.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, substring

from imageframe.llm.frames import text_or_empty
from imageframe.llm.subwords import ID_TYPE, SubwordTokenizer
from imageframe.llm.words import ensure_min_partitions, rebatch_by_size
from imageframe.storage.tables import to_arrow_table, as_struct_type

SEQUENCE_SCHEMA = (
    "sequence_id long, n_tokens long, ids binary, "
    "pieces array<struct<doc_id long, start long, length long, doc_tokens long, offset long>>"
)

_SEQUENCES_PER_BATCH = 128
_NUMBER_BITS = 32


class Piece(NamedTuple):
    """A slice of ``length`` token ids at ``start`` in a document of ``doc_tokens`` tokens."""

    doc_id: int
    start: int
    length: int
    doc_tokens: int
    ids: bytes


def piece_lengths(n_tokens: int, capacity: int, max_padding: float) -> Iterator[int]:
    """Yield piece lengths for a document, limiting a full bin's padding ratio to ``max_padding``.

    A length at the low end of its size class would waste up to half of its slot. In that case,
    split off the longest piece of the next class and repeat on the remainder.
    """
    while n_tokens:
        pieces_per_bin = capacity // n_tokens
        within_limit = (
            pieces_per_bin and pieces_per_bin * n_tokens >= (1 - max_padding) * capacity
        )
        length = n_tokens if within_limit else capacity // (pieces_per_bin + 1)
        yield length
        n_tokens -= length


def _count_tokens(pieces: list[Piece]) -> int:
    return sum(piece.length for piece in pieces)


def pack_harmonic_bins(pieces: Iterable[Piece], capacity: int) -> Iterator[list[Piece]]:
    """Pack pieces into bins by size class, then merge partial bins using first-fit decreasing."""
    open_bins: dict[int, list[Piece]] = {}
    for piece in pieces:
        k = capacity // piece.length
        open_bins.setdefault(k, []).append(piece)
        if len(open_bins[k]) == k:
            yield open_bins.pop(k)
    merged_bins, free_space = [], []
    for partial_bin in sorted(open_bins.values(), key=_count_tokens, reverse=True):
        n_tokens = _count_tokens(partial_bin)
        idx = next(
            (i for i, free in enumerate(free_space) if free >= n_tokens),
            len(free_space),
        )
        if idx == len(free_space):
            merged_bins.append([])
            free_space.append(capacity)
        merged_bins[idx] += partial_bin
        free_space[idx] -= n_tokens
    yield from merged_bins


def _build_sequence_row(
    sequence_id: int, pieces: list[Piece], capacity: int, pad_id: int
) -> tuple:
    *offsets, n_tokens = itertools.accumulate(
        (piece.length for piece in pieces), initial=0
    )
    n_padding = 0 if n_tokens.bit_count() == 1 else capacity - n_tokens
    ids = b"".join(
        [
            *(piece.ids for piece in pieces),
            np.full(n_padding, pad_id, ID_TYPE).tobytes(),
        ]
    )
    piece_metadata = [
        (*piece[:-1], offset) for piece, offset in zip(pieces, offsets, strict=True)
    ]
    return sequence_id, n_tokens, ids, piece_metadata


def pack_sequences(
    docs: DataFrame,
    tokenizer: SubwordTokenizer,
    capacity: int = 4096,
    max_padding: float = 0.05,
    pad_id: int = 0,
) -> DataFrame:
    """Tokenize documents and pack them into training sequences.

    Returns one row per sequence with ``sequence_id``, ``n_tokens``, binary ``ids`` and ``pieces``.
    ``ids`` is padded to ``capacity`` unless ``n_tokens`` is a power of two, which is already a
    valid training length. If ``max_padding`` is 1, only documents longer than ``capacity`` are
    split. Sequence ids are unique but not consecutive.

    Every row with a non-null ``doc_id`` is packed, including duplicates, because source mixing
    intentionally repeats rows. Null or empty text produces only the end-of-text token.
    """
    schema = as_struct_type(SEQUENCE_SCHEMA)

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        for batch in rebatch_by_size(batches):
            encoded = tokenizer.encode(batch["text"])
            for row, doc_id in enumerate(batch["doc_id"].to_pylist()):
                ids, start = encoded[row], 0
                for length in piece_lengths(len(ids), capacity, max_padding):
                    yield Piece(
                        doc_id,
                        start,
                        length,
                        len(ids),
                        ids[start : start + length].tobytes(),
                    )
                    start += length

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_id = TaskContext.get().partitionId() << _NUMBER_BITS
        bins = enumerate(
            pack_harmonic_bins(split_documents(batches), capacity), first_id
        )
        rows = (
            _build_sequence_row(*indexed_bin, capacity, pad_id) for indexed_bin in bins
        )
        while batch_rows := list(itertools.islice(rows, _SEQUENCES_PER_BATCH)):
            yield from to_arrow_table(batch_rows, schema).to_batches()

    texts = docs.select(col("doc_id").cast("long"), text_or_empty()).dropna(
        subset="doc_id"
    )
    return ensure_min_partitions(texts).mapInArrow(pack_partition, schema)


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode :func:`pack_sequences` output into one row per piece, with its slice of ``ids``."""
    pieces = sequences.select("sequence_id", "ids", inline("pieces"))
    bytes_per_id = ID_TYPE.itemsize
    ids = substring(
        "ids", col("offset") * bytes_per_id + 1, col("length") * bytes_per_id
    )
    return pieces.select(
        "doc_id",
        "start",
        "length",
        "doc_tokens",
        "sequence_id",
        "offset",
        ids.alias("ids"),
    )
