"""Word shingle sets, ordered by corpus-wide document frequency.

One row per shingle would be many times larger than the corpus. Documents are therefore
hash-partitioned into blocks. Each block shuffles its distinct shingles as packed arrays to the
buckets that count them, and receives a one-byte frequency level per shingle. A shingle that occurs
in every document costs only one entry per block.
"""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64

from imageframe.llm.ragged import Ragged, lengths_to_offsets, concat_ranges
from imageframe.llm.words import ROW_BYTES, hash_words, split_words
from imageframe.runtime import prepare_session

# A token packs a shingle's frequency level above 56 bits of its hash, so tokens sort rarest first.
LEVEL_SHIFT = 56
LEVELS_PER_DOUBLING = 3
# Minimum number of prefix tokens that similar sets have in common.
PREFIX_OVERLAP = 2

_SHINGLE_SET_SCHEMA = "doc_id long, n_shingles long, n_shared long, digest binary, prefix array<long>, tokens binary"
_BLOCK_BYTES = 4 << 20
_MAX_LEVEL = 126
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Appended to every set so that single-shingle sets can still share two prefix tokens.
_SENTINEL_TOKEN = -1


def _hash_shingles(texts: pa.Array, n_words: int) -> Ragged:
    vocabulary, words = split_words(texts, lower=True)
    padded_lengths = np.maximum(words.lengths, n_words)
    offsets = lengths_to_offsets(padded_lengths)
    # Zero-pad short texts so that their only shingle differs from those of any longer text.
    padded = np.zeros(offsets[-1] + n_words, np.uint64)
    padded[concat_ranges(offsets[:-1], words.lengths)] = hash_words(vocabulary)[
        words.values
    ]
    hashes = np.zeros(offsets[-1], np.uint64)
    for shift in range(n_words):
        hashes *= _HASH_MULTIPLIER
        hashes += padded[shift : shift + len(hashes)]
    counts = np.where(words.lengths > 0, padded_lengths - n_words + 1, 0)
    return Ragged.of_lengths(hashes[concat_ranges(offsets[:-1], counts)], counts)


def _build_block_sets(block: pa.Table, n_words: int) -> tuple[np.ndarray, Ragged]:
    """Return a block's sorted distinct hashes and each document's set as indices into them."""
    shingles = _hash_shingles(block["text"].combine_chunks(), n_words)
    hashes, indices = np.unique(shingles.values, return_inverse=True)
    pairs = np.sort(shingles.owners() << 32 | indices)
    is_first = np.diff(pairs, prepend=-1) != 0
    return hashes, shingles.with_values(pairs.astype(np.int32)).keep(is_first)


def _count_bucket(parcels: pa.Table) -> pa.Table:
    """Return the frequency levels of each block's fingerprints; level 0 means a single document.

    Shingles with colliding fingerprints are counted together, which can only overestimate a count.
    """
    fingerprints = Ragged.from_binary(parcels["fingerprints"], np.uint32)
    _, indices = np.unique(fingerprints.values, return_inverse=True)
    doc_freqs = np.bincount(
        indices, Ragged.from_binary(parcels["counts"], np.uint8).values
    )
    levels = np.minimum(LEVELS_PER_DOUBLING * np.log2(doc_freqs), _MAX_LEVEL).astype(
        np.uint8
    )
    packed_levels = fingerprints.with_values(levels[indices]).to_binary()
    return parcels.select(["block", "bucket"]).append_column("levels", packed_levels)


def _build_ordered_sets(
    block: pa.Table, levels: np.ndarray, n_words: int, threshold: Fraction
) -> pa.Table:
    hashes, sets = _build_block_sets(block, n_words)
    tokens = levels.astype(np.int64) << LEVEL_SHIFT | (
        hashes >> 64 - LEVEL_SHIFT
    ).astype(np.int64)
    shared = sets.keep(levels[sets.values] > 0)
    min_overlap = -(-sets.lengths * threshold.numerator // threshold.denominator)
    slack = shared.lengths - min_overlap
    digests, prefixes, packed_tokens = ([None] * len(sets) for _ in range(3))
    for row in np.flatnonzero((slack >= 0) & (sets.lengths > 0)):
        sorted_tokens = np.sort(tokens[shared[row]])
        digests[row] = xxhash.xxh3_128_digest(
            np.append(sorted_tokens, len(sets[row])).tobytes()
        )
        prefixes[row] = np.append(sorted_tokens, _SENTINEL_TOKEN)[
            : slack[row] + PREFIX_OVERLAP
        ]
        packed_tokens[row] = sorted_tokens.tobytes()
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "n_shingles": sets.lengths,
            "n_shared": shared.lengths,
            "digest": pa.array(digests, pa.binary()),
            "prefix": pa.array(prefixes, pa.list_(pa.int64())),
            "tokens": pa.array(packed_tokens, pa.binary()),
        }
    )


def build_shingle_sets(
    texts: DataFrame, n_words: int, threshold: Fraction
) -> DataFrame:
    """Build each document's shingle set, pruned for a Jaccard similarity join at ``threshold``.

    ``n_shingles`` is the set size. ``tokens`` holds the ``n_shared`` shingles that also occur in
    other documents, as 64-bit integers. ``prefix`` holds the rarest of them, enough to guarantee
    that similar sets share two prefix tokens. Sets with the same size and tokens have the same
    ``digest`` and are equivalent: they are equally similar to any third set. Tokens, prefix and
    digest are null if a set has too few shared shingles to reach the threshold.
    """
    spark = texts.sparkSession
    prepare_session(spark)
    n_bytes = texts.agg(F.sum(octet_length("text") + ROW_BYTES)).first()[0] or 0
    n_blocks = max(
        math.ceil(n_bytes / _BLOCK_BYTES), 2 * spark.sparkContext.defaultParallelism
    )
    n_buckets = math.ceil(n_blocks / 2)

    def count_shingles(block: pa.Table) -> pa.Table:
        hashes, sets = _build_block_sets(block, n_words)
        buckets, sizes = np.unique((hashes >> 32) * n_buckets >> 32, return_counts=True)
        counts = np.bincount(sets.values).clip(max=255).astype(np.uint8)
        return pa.table(
            {
                "block": pa.repeat(block["block"][0], len(buckets)),
                "bucket": buckets.astype(np.int64),
                "fingerprints": Ragged.of_lengths(
                    hashes.astype(np.uint32), sizes
                ).to_binary(),
                "counts": Ragged.of_lengths(counts, sizes).to_binary(),
            }
        )

    def order_sets(block: pa.Table, block_levels: pa.Table) -> pa.Table:
        levels = Ragged.from_binary(
            block_levels.sort_by("bucket")["levels"], np.uint8
        ).values
        return _build_ordered_sets(block, levels, n_words, threshold)

    block_id = pmod(xxhash64("doc_id"), lit(n_blocks))
    blocks = texts.select("doc_id", "text", block_id.alias("block")).groupBy("block")
    key_schema = "block long, bucket long"
    counts_df = blocks.applyInArrow(
        count_shingles, f"{key_schema}, fingerprints binary, counts binary"
    )
    levels_df = counts_df.groupBy("bucket").applyInArrow(
        _count_bucket, f"{key_schema}, levels binary"
    )
    return blocks.cogroup(levels_df.groupBy("block")).applyInArrow(
        order_sets, _SHINGLE_SET_SCHEMA
    )
