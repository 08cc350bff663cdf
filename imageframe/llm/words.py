"""Batches of text, split into words inside a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from imageframe.llm.ragged import Ragged

BATCH_BYTES = 8 << 20
# What a row counts for beside its text, which bounds the rows in a batch of short texts.
ROW_BYTES = 256


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    max_bytes: int = BATCH_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Regroup rows, in order, into batches of ``max_bytes`` plus at most one more row.

    A task's memory then depends neither on the session's Arrow settings nor on its partition.
    """
    pending, room = [], max_bytes
    for batch in batches:
        sizes = pc.binary_length(batch[column]).to_numpy().astype(np.int64) + ROW_BYTES
        while len(sizes):
            n_rows = int(np.searchsorted(np.cumsum(sizes), room)) + 1
            pending.append(batch.slice(0, n_rows))
            room -= sizes[:n_rows].sum()
            batch, sizes = batch.slice(n_rows), sizes[n_rows:]
            if room <= 0:
                yield pa.concat_batches(pending)
                pending, room = [], max_bytes
    if pending:
        yield pa.concat_batches(pending)


def ensure_min_partitions(texts: DataFrame) -> DataFrame:
    """Deal out a scan that has fewer splits than there are cores; any other stays in place.

    Either way, a repeated task gets the same rows in the same order.
    """
    cores = texts.sparkSession.sparkContext.defaultParallelism
    if texts.rdd.getNumPartitions() >= cores:
        return texts
    return texts.repartition(cores).sortWithinPartitions("doc_id", "text")


class TokenizedTexts(NamedTuple):
    """The distinct words of some texts, and each text as a list of positions among them."""

    vocabulary: pa.Array
    texts: Ragged


class Postings(NamedTuple):
    """For each term the ascending numbers of the texts that hold it, and how often each does."""

    lists: Ragged
    frequencies: np.ndarray


def split_words(texts: pa.Array, lower: bool = False) -> TokenizedTexts:
    """Split texts at ASCII white space, after lower-casing A to Z if asked."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts) if lower else texts)
    # Arrow would find one empty word in an empty text, but finds none in a null.
    lists = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    encoded = pc.dictionary_encode(lists.flatten())
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return TokenizedTexts(
        encoded.dictionary, Ragged.of_lengths(encoded.indices.to_numpy(), lengths)
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """An unsigned 64-bit hash of each word that is the same in every process."""
    encoded = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(words))


def positions_in(words: pa.Array, known: pa.Array) -> np.ndarray:
    """Each of the distinct ``words``' position in ``known``, or -1.

    ``known`` is streamed past a hash table of the words, which suits a long, lasting list.
    """
    found = pc.index_in(known, value_set=words).fill_null(-1).to_numpy()
    hits = np.flatnonzero(found >= 0)
    positions = np.full(len(words), -1)
    positions[found[hits]] = hits
    return positions


def build_postings(texts: Ragged, n_terms: int) -> Postings:
    """Turn texts of term numbers into one posting list per term."""
    pairs, counts = np.unique(
        texts.values.astype(np.int64) << 32 | texts.owners(), return_counts=True
    )
    lengths = np.bincount(pairs >> 32, minlength=n_terms)
    return Postings(
        Ragged.of_lengths(pairs.astype(np.int32), lengths), counts.astype(np.int32)
    )
