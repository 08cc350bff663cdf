"""Train a small causal self-attention model on a corpus, and score texts with it.

Training is one pass over every token of every training document. Each task runs Adam on its own
partition, and Spark averages the tasks' weights after each of three rounds. The rounds get longer,
so that the tasks' hidden units are aligned before they train independently for long.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, size, when

from imageframe.llm.attention import Architecture, Weights
from imageframe.llm.frames import select_texts
from imageframe.llm.ragged import Ragged, lengths_to_offsets, concat_ranges
from imageframe.llm.subwords import ID_TYPE, SubwordTokenizer
from imageframe.llm.words import ensure_min_partitions, rebatch_by_size
from imageframe.runtime import new_scratch_folder
from imageframe.storage.tables import read_parquet
from imageframe.training.adam import Adam
from imageframe.training.sums import sum_over_partitions

# Each round's fraction of the training documents, in 32nds, and its learning rate.
_TRAINING_SCHEDULE = ((2, 0.02), (8, 0.01), (22, 0.004))
_HELD_OUT = -1
_WINDOWS_PER_STEP = 96
# Id lookups are batched over many steps, as each step evicts the lookup tables from the CPU cache.
_WINDOWS_PER_LOOKUP = 64 * _WINDOWS_PER_STEP
# When clustering tokens into classes, a token's context is the previous id modulo this.
_N_CONTEXTS = 127
_CLUSTERING_STEPS = 15


def _classes_by_frequency(probs: np.ndarray, n_classes: int) -> np.ndarray:
    """Split descending ``probs`` into non-empty classes of roughly equal probability mass."""
    cdf, starts = np.cumsum(np.append(0, probs)), [0]
    for n_remaining in range(n_classes, 1, -1):
        target = cdf[starts[-1]] + (1 - cdf[starts[-1]]) / n_remaining
        starts.append(max(starts[-1] + 1, np.searchsorted(cdf, target) - 1))
    return np.repeat(np.arange(n_classes), np.diff(starts, append=len(probs)))


def _classes_by_context(counts: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Iteratively reassign each subword to the class under which its contexts are most likely.

    Each class keeps its first member, so that none becomes empty.
    """
    classes = classes.copy()
    seen = np.flatnonzero(counts.any(axis=1))
    counts = counts[seen]
    for _ in range(_CLUSTERING_STEPS):
        class_ids, first_members = np.unique(classes, return_index=True)
        class_counts = counts.T @ (classes[seen, None] == class_ids) + 0.1
        classes[seen] = (
            counts @ np.log(class_counts / class_counts.sum(axis=0))
        ).argmax(axis=1)
        classes[first_members] = class_ids
    return classes


@dataclass(frozen=True)
class Vocabulary:
    """A count-based mapping from subwords to the model's embedding rows and output classes.

    Frequent subwords have a dedicated embedding row. An output class groups subwords with similar
    contexts, and its probability is divided among them by their smoothed counts, so the
    probabilities of all subwords sum to 1 (Goodman 2001). The per-id lookup tables have one extra
    entry for the padding id.
    """

    input_rows: np.ndarray
    classes: np.ndarray
    log_shares: np.ndarray
    class_log_shares: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray, architecture: Architecture) -> Vocabulary:
        """Assign embedding rows and output classes from id-by-context co-occurrence counts."""
        n_classes = architecture.n_classes
        n_rows = architecture.n_embeddings - 1
        if len(counts) < n_classes:
            raise ValueError(f"{len(counts)} ids cannot fill {n_classes} classes")
        smoothed = counts.sum(axis=1) + 0.1
        probs = smoothed / smoothed.sum()
        by_rank = np.argsort(-probs, kind="stable")
        ranks = np.argsort(by_rank)
        init_classes = _classes_by_frequency(probs[by_rank], n_classes)
        classes = _classes_by_context(counts[by_rank], init_classes)[ranks]
        class_probs = np.bincount(classes, probs)
        n_dedicated = 3 * n_rows // 4
        rows = np.where(
            ranks < n_dedicated, ranks, n_dedicated + ranks % (n_rows - n_dedicated)
        )
        log_probs = np.log(probs / class_probs[classes])
        padded = np.append(rows, n_rows), np.append(classes, 0), np.append(log_probs, 0)
        return cls(*padded, np.log(class_probs))

    @property
    def padding(self) -> int:
        """The id used to pad windows before and after a text."""
        return len(self.classes) - 1


def _iter_token_ids(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, Ragged]]:
    for batch in rebatch_by_size(batches, "ids"):
        yield batch, Ragged.from_binary(batch["ids"], ID_TYPE)


def _iter_chunks(chunk_size: int, *arrays: np.ndarray) -> Iterator[list[np.ndarray]]:
    for start in range(0, len(arrays[0]), chunk_size):
        yield [array[start : start + chunk_size] for array in arrays]


def _unflatten(flat: np.ndarray, like: Weights) -> Weights:
    parts = np.split(flat, np.cumsum([values.size for values in like.values()])[:-1])
    return {
        name: part.reshape(like[name].shape)
        for name, part in zip(like, parts, strict=True)
    }


@dataclass(frozen=True)
class LanguageModel:
    """A language model over token ids, with about 35,000 weights regardless of corpus size."""

    architecture: Architecture
    vocabulary: Vocabulary
    weights: Weights

    def _windows(self, texts: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Return sliding windows, each extended by the next id, and the window count per text.

        Every token is among the last ``stride`` ids of exactly one window.
        """
        window = self.architecture.window
        stride = self.architecture.stride
        n_windows = -(-texts.lengths // stride)
        left_pad = window - stride + 1
        offsets = lengths_to_offsets(left_pad + n_windows * stride)
        padded = np.full(offsets[-1], self.vocabulary.padding, np.int32)
        padded[concat_ranges(offsets[:-1] + left_pad, texts.lengths)] = texts.values
        window_starts = np.repeat(offsets[:-1], n_windows) + stride * concat_ranges(
            0, n_windows
        )
        return sliding_window_view(padded, window + 1)[window_starts], n_windows

    def _looked_up(self, windows: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the embedding rows, target classes and target ids for each chunk of windows."""
        rows = self.vocabulary.input_rows
        classes = self.vocabulary.classes
        for (chunk,) in _iter_chunks(_WINDOWS_PER_LOOKUP, windows):
            targets = chunk[:, -self.architecture.stride :].astype(np.intp)
            yield rows.take(chunk[:, :-1]), classes.take(targets), targets

    def _steps(self, windows: np.ndarray) -> Iterator[list[np.ndarray]]:
        """Yield the embedding rows, target classes and loss mask for each training step."""
        for inputs, classes, targets in self._looked_up(windows):
            loss_mask = targets != self.vocabulary.padding
            yield from _iter_chunks(_WINDOWS_PER_STEP, inputs, classes, loss_mask)

    def log10_probabilities(self, texts: Ragged) -> np.ndarray:
        """Return the log10 probability of each non-empty sequence of ids."""
        vocabulary = self.vocabulary
        log_likelihoods = self.architecture.log_likelihoods
        windows, n_windows = self._windows(texts)
        window_scores = []
        for inputs, classes, targets in self._looked_up(windows):
            batches = _iter_chunks(_WINDOWS_PER_STEP, inputs, classes)
            logp = np.concatenate(
                [log_likelihoods(self.weights, *batch) for batch in batches]
            )
            logp = (logp + vocabulary.log_shares.take(targets)) * (
                targets != vocabulary.padding
            )
            window_scores.append(logp.sum(axis=1))
        return Ragged.of_lengths(
            np.concatenate(window_scores), n_windows
        ).reduce() / math.log(10)

    def _after_turn(
        self, tokens: DataFrame, learning_rate: float, seed: int
    ) -> LanguageModel:
        init_weights = np.concatenate(
            [values.ravel() for values in self.weights.values()]
        )

        def train(batches: Iterator[pa.RecordBatch]) -> list[np.ndarray]:
            optimiser = Adam.fresh(init_weights)
            rng = np.random.default_rng(seed)
            n_tokens = 0
            weights = _unflatten(optimiser.weights, self.weights)
            for _, texts in _iter_token_ids(batches):
                n_tokens += len(texts.values)
                for minibatch in self._steps(rng.permutation(self._windows(texts)[0])):
                    grads = self.architecture.gradients(weights, *minibatch)
                    flat_grads = np.concatenate(
                        [grads[name].ravel() for name in weights],
                        dtype=init_weights.dtype,
                    )
                    optimiser.update([flat_grads], learning_rate)
            return [np.append(optimiser.weights, 1.0) * n_tokens] if n_tokens else []

        sums = sum_over_partitions(
            tokens, train, tokens.rdd.getNumPartitions(), 2 * init_weights.nbytes
        )
        if not sums:
            return self
        mean_weights = (sums[0][:-1] / sums[0][-1]).astype(init_weights.dtype)
        return replace(self, weights=_unflatten(mean_weights, self.weights))

    def score(self, tokens: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score``, the log10 probability of the ``ids`` column.

        Each token is scored once, and texts are scored independently of each other.
        """
        broadcast_model = tokens.sparkSession.sparkContext.broadcast(self)

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch, texts in _iter_token_ids(batches):
                scores = broadcast_model.value.log10_probabilities(texts)
                yield pa.record_batch({"doc_id": batch["doc_id"], "score": scores})

        return tokens.select("doc_id", "ids").mapInArrow(
            score_batches, "doc_id long, score double"
        )


def tokenize_corpus(
    docs: DataFrame, is_training: Column, tokenizer: SubwordTokenizer
) -> DataFrame:
    """Tokenize documents and store them as Parquet, partitioned by training round.

    Returns ``doc_id``, ``ids`` and the training round as ``turn``. A null or empty text yields only
    the end-of-text id. Invalid or duplicate document ids follow the package's input rules.
    """
    spark = docs.sparkSession
    rounds = lit(
        [
            i
            for i, (n_buckets, _) in enumerate(_TRAINING_SCHEDULE)
            for _ in range(n_buckets)
        ]
    )
    assigned_round = rounds[pmod(F.hash("doc_id"), size(rounds))]
    round_col = when(is_training, assigned_round).otherwise(_HELD_OUT).alias("turn")
    tokens = tokenizer.tokenize(ensure_min_partitions(select_texts(docs, round_col)))
    folder = new_scratch_folder(spark, "token-ids")
    tokens.write.partitionBy("turn").parquet(folder)
    return read_parquet(spark, [folder], tokens.schema)


def _count_cooccurrences(tokens: DataFrame, vocab_size: int) -> np.ndarray:
    """Return the id-by-context count matrix, whose size depends only on the tokenizer."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size * _N_CONTEXTS, np.int64)
        for _, texts in _iter_token_ids(batches):
            # Every text ends with the end-of-text id, so that is the context of each first token.
            np.add.at(
                counts,
                texts.values * _N_CONTEXTS + np.roll(texts.values, 1) % _N_CONTEXTS,
                1,
            )
        yield pa.record_batch({"cell": np.flatnonzero(counts), "n": counts[counts > 0]})

    partial_counts = tokens.select("ids").mapInArrow(
        count_partition, "cell long, n long"
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    cells, counts = (column.to_numpy() for column in totals.columns)
    return np.bincount(cells, counts, vocab_size * _N_CONTEXTS).reshape(
        vocab_size, _N_CONTEXTS
    )


def train_language_model(
    corpus: DataFrame,
    vocab_size: int,
    architecture: Architecture | None = None,
    seed: int = 0,
) -> LanguageModel:
    """Train on the training split from :func:`tokenize_corpus`, with ids below ``vocab_size``.

    If there are no training documents, the model predicts a uniform distribution over ids.
    """
    architecture = architecture or Architecture()
    counts = _count_cooccurrences(corpus.filter(col("turn") != _HELD_OUT), vocab_size)
    vocabulary = Vocabulary.from_counts(counts, architecture)
    weights = architecture.initial_weights(vocabulary.class_log_shares, seed)
    model = LanguageModel(architecture, vocabulary, weights)
    for round_index, (_, learning_rate) in enumerate(_TRAINING_SCHEDULE):
        round_tokens = corpus.filter(col("turn") == round_index).select("ids")
        model = model._after_turn(round_tokens, learning_rate, seed + round_index)
    return model
