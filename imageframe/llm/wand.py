"""Block-max WAND (Ding and Suel 2011) for a batch of queries on a single index shard.

Each posting list has a per-block upper bound on its term's BM25 impact. A long list stores one
maximum per block of 64 or more documents. A short list would have few postings in such a block, so
each posting is treated as its own block with an exact bound. Documents with similar common words,
such as those in one language, are clustered into the same blocks, which unrelated queries can skip.

A document is a *pivot* for a query if the weighted sum of its block maxima reaches the query's
threshold, the k-th best score so far. Long lists, which account for most of a query's postings,
are read only in blocks that contain a pivot, and each block read can raise the threshold. The
original algorithm advances one cursor per term; this one advances all queries block by block.

Each block is first scored in single precision. This gives a much tighter bound, and exact scores
are computed only for queries that still have a pivot.
"""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from imageframe.llm.ragged import (
    Ragged,
    top_k_per_group,
    lengths_to_offsets,
    concat_ranges,
)

BLOCK_DOCS = 64
# Scores are rounded so that floating-point summation order cannot break ties.
SCORE_DECIMALS = 6

_SCORE_TOLERANCE = 2 * 10.0**-SCORE_DECIMALS
_MIN_SCORE = np.finfo(float).tiny
# A posting list is long if it contains at least this fraction of the shard's documents.
_LONG_SHARE = 1 / 16
# Large shards use larger blocks, since matrix multiplication on small blocks is slow.
_MAX_BLOCKS = 48
_N_TOPICS = 8
_TOPIC_PASSES = 6


class Shard(NamedTuple):
    """One shard of an inverted index. Postings are indices into ``doc_ids``."""

    doc_ids: np.ndarray
    doc_lengths: np.ndarray
    terms: np.ndarray
    list_lengths: np.ndarray
    postings: np.ndarray
    frequencies: np.ndarray


class QueryBatch(NamedTuple):
    """Queries stored as (term, query index, weight) entries, sorted by query index.

    A term has the same weight in all queries. ``bar_scores`` and ``bar_ids`` hold the cutoff that
    a document must beat for each query: the score and id of the k-th best document in previously
    searched shards, or -1 until k documents have been found.
    """

    query_ids: np.ndarray
    bar_scores: np.ndarray
    bar_ids: np.ndarray
    terms: np.ndarray
    queries: np.ndarray
    weights: np.ndarray


def _row_norms(rows: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each row, or 1 for an all-zero row."""
    return np.sqrt(np.vecdot(rows, rows)) + ~rows.any(axis=1)


def _cluster_by_topic(impacts: np.ndarray) -> np.ndarray:
    """Assign each row a cluster using spherical k-means with farthest-first initialisation."""
    norms = _row_norms(impacts)
    centroids = np.zeros((_N_TOPICS, impacts.shape[1]))
    max_similarity = np.where(impacts.any(axis=1), 0, np.inf)
    for centroid in centroids:
        farthest = max_similarity.argmin()
        centroid[:] = impacts[farthest] / norms[farthest]
        max_similarity = np.maximum(max_similarity, impacts @ centroid / norms)
    for _ in range(_TOPIC_PASSES):
        topics = (impacts @ centroids.T).argmax(axis=1)
        centroids = (np.eye(_N_TOPICS)[topics].T / norms) @ impacts
        centroids /= _row_norms(centroids)[:, None]
    return topics


def _as_bytes(lists: Ragged) -> np.ndarray:
    """Convert each list to bytes, since joining bytes is much faster than gathering values."""
    return lists.to_binary().to_numpy(zero_copy_only=False)


class _TermFinder:
    """An index of sorted term hashes, bucketed by leading bits. Most lookups take one probe."""

    def __init__(self, terms: np.ndarray) -> None:
        self._n_bits = len(terms).bit_length() + 1
        self._firsts = lengths_to_offsets(
            np.bincount(self._bucket(terms), minlength=1 << self._n_bits)
        )
        self._firsts = self._firsts.astype(np.int32)
        self._terms = np.append(terms, np.iinfo(np.int64).max)

    def _bucket(self, terms: np.ndarray) -> np.ndarray:
        return (terms >> (64 - self._n_bits)) + (1 << (self._n_bits - 1))

    def find(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of the matched terms in ``terms`` and in the index."""
        positions = self._firsts.take(self._bucket(terms))
        probed = self._terms.take(positions)
        pending = np.flatnonzero(probed < terms)
        while len(pending):
            positions[pending] += 1
            probed[pending] = self._terms.take(positions[pending])
            pending = pending[probed[pending] < terms[pending]]
        matched = np.flatnonzero((probed == terms) & (positions < len(self._terms) - 1))
        return matched, positions[matched]


class ShardSearcher:
    """Searches a shard using impacts and block maxima computed from corpus-wide statistics.

    ``n_blocks_read`` and ``n_blocks_skipped`` count (query, block) pairs across all searches.
    """

    def __init__(self, shard: Shard, mean_length: float, k1: float, b: float) -> None:
        self.shard = shard
        self.n_blocks_read = self.n_blocks_skipped = 0
        self._finder = _TermFinder(shard.terms)
        self._starts = lengths_to_offsets(shard.list_lengths)
        self._k1 = k1
        self._damping = k1 * (1 - b + b * shard.doc_lengths / mean_length)

        n_docs = len(shard.doc_ids)
        self._block_docs = BLOCK_DOCS * -(-n_docs // (BLOCK_DOCS * _MAX_BLOCKS))
        self._n_blocks = -(-n_docs // self._block_docs)
        n_slots = self._n_blocks * self._block_docs
        long_lists = np.flatnonzero(shard.list_lengths >= _LONG_SHARE * n_slots)
        self._long_number = np.full(len(shard.terms), -1, np.int32)
        self._long_number[long_lists] = np.arange(len(long_lists))
        entries = concat_ranges(
            self._starts[long_lists], shard.list_lengths[long_lists]
        )
        docs = shard.postings[entries]
        impacts = self._impacts(entries)
        columns = np.repeat(np.arange(len(long_lists)), shard.list_lengths[long_lists])
        impact_matrix = np.zeros((n_slots, len(long_lists)))
        impact_matrix[docs, columns] = impacts

        order = np.lexsort(
            (shard.doc_lengths, _cluster_by_topic(impact_matrix[:n_docs]))
        )
        self._doc_ids = shard.doc_ids[order]
        self._slots = np.argsort(order).astype(shard.postings.dtype)
        impact_matrix.fill(0)
        impact_matrix[self._slots[docs], columns] = impacts
        self._weights = np.full(len(shard.terms), np.nan)
        self._slot_bytes, self._gain_bytes = np.empty((2, len(shard.terms)), object)
        self._long_blocks = impact_matrix.reshape(
            self._n_blocks, self._block_docs, len(long_lists)
        )
        self._rough_blocks = self._long_blocks.astype(np.float32)
        self._block_maxima = self._rough_blocks.max(axis=1)
        # Compensate for the worst-case rounding error of a single-precision dot product.
        self._margin = 1 + (len(long_lists) + 4) * float(np.finfo(np.float32).eps)

    def _impacts(self, entries: np.ndarray) -> np.ndarray:
        term_freqs = self.shard.frequencies[entries]
        docs = self.shard.postings[entries]
        return term_freqs * (self._k1 + 1.0) / (term_freqs + self._damping[docs])

    def _weigh(self, list_ids: np.ndarray, weights: np.ndarray) -> None:
        """Cache the slots and weighted impacts of these posting lists for reuse across batches."""
        stale = np.flatnonzero(self._weights[list_ids] != weights)
        self._weights[list_ids[stale]] = weights[stale]
        list_ids = np.sort(list_ids[stale])
        list_ids = list_ids[np.diff(list_ids, prepend=-1) > 0]
        lengths = self.shard.list_lengths[list_ids]
        entries = concat_ranges(self._starts[list_ids], lengths)
        slots = self._slots[self.shard.postings[entries]]
        weighted_impacts = self._impacts(entries) * np.repeat(
            self._weights[list_ids], lengths
        )
        self._slot_bytes[list_ids] = _as_bytes(Ragged.of_lengths(slots, lengths))
        self._gain_bytes[list_ids] = _as_bytes(
            Ragged.of_lengths(weighted_impacts, lengths)
        )

    def _short_scores(self, list_ids: Ragged) -> np.ndarray:
        """Sum the cached impacts of each query's short lists into a (query, block, doc) array."""
        scores = np.empty((len(list_ids), self._n_blocks * self._block_docs))
        slot_bytes = self._slot_bytes[list_ids.values].tolist()
        impact_bytes = self._gain_bytes[list_ids.values].tolist()
        for row, (start, end) in zip(scores, pairwise(list_ids.offsets.tolist())):
            slots = np.frombuffer(b"".join(slot_bytes[start:end]), self._slots.dtype)
            weighted_impacts = np.frombuffer(b"".join(impact_bytes[start:end]))
            row.fill(0)
            np.add.at(row, slots.astype(np.intp), weighted_impacts)
        return scores.reshape(len(list_ids), self._n_blocks, self._block_docs)

    def top_k(
        self, batch: QueryBatch, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query ids, document ids and scores for each query's top ``k`` in this shard."""
        n_queries = len(batch.query_ids)
        matched, list_ids = self._finder.find(batch.terms)
        queries = batch.queries[matched]
        weights = batch.weights[matched]
        long_cols = self._long_number[list_ids]
        long_idx = np.flatnonzero(long_cols >= 0)
        short_idx = np.flatnonzero(long_cols < 0)
        long_weights = np.zeros((n_queries, self._block_maxima.shape[1]))
        long_weights[queries[long_idx], long_cols[long_idx]] = weights[long_idx]
        approx_weights = (self._margin * long_weights).astype(np.float32)
        self._weigh(list_ids[short_idx], weights[short_idx])
        n_short = np.bincount(queries[short_idx], minlength=n_queries)
        short_scores = self._short_scores(
            Ragged.of_lengths(list_ids[short_idx], n_short)
        )
        upper_bounds = short_scores.max(axis=2) + approx_weights @ self._block_maxima.T

        top_scores = np.repeat(batch.bar_scores[:, None], k, axis=1)
        candidates = []
        thresholds = np.maximum(batch.bar_scores - _SCORE_TOLERANCE, _MIN_SCORE)
        for block in np.argsort(-upper_bounds.sum(axis=0)):
            active = np.flatnonzero(upper_bounds[:, block] >= thresholds)
            self.n_blocks_read += len(active)
            self.n_blocks_skipped += n_queries - len(active)
            approx_scores = short_scores[active, block]
            approx_scores += approx_weights[active] @ self._rough_blocks[block].T
            active = active[approx_scores.max(axis=1) >= thresholds[active]]
            scores = (
                short_scores[active, block]
                + long_weights[active] @ self._long_blocks[block].T
            )
            meets_threshold = scores >= thresholds[active, None]
            rows, docs = np.nonzero(meets_threshold)
            candidates.append(
                (active[rows], block * self._block_docs + docs, scores[rows, docs])
            )
            improved = meets_threshold.any(axis=1)
            updated = active[improved]
            top_scores[updated] = np.sort(
                np.hstack([top_scores[updated], scores[improved]])
            )[:, -k:]
            thresholds[updated] = np.maximum(
                top_scores[updated, 0] - _SCORE_TOLERANCE, _MIN_SCORE
            )

        queries, docs, scores = map(np.concatenate, zip(*candidates, strict=True))
        doc_ids = self._doc_ids[docs]
        scores = scores.round(SCORE_DECIMALS)
        cutoffs = batch.bar_scores[queries]
        beats_cutoff = (scores > cutoffs) | (
            (scores == cutoffs) & (doc_ids < batch.bar_ids[queries])
        )
        keep_mask = beats_cutoff & (scores + _SCORE_TOLERANCE >= thresholds[queries])
        queries = queries[keep_mask]
        doc_ids = doc_ids[keep_mask]
        scores = scores[keep_mask]
        top_idx = top_k_per_group(queries, (-scores, doc_ids), k)
        return batch.query_ids[queries[top_idx]], doc_ids[top_idx], scores[top_idx]
