"""A unigram model with add-one smoothing, used as the baseline for language model scores."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    lit,
    log10,
    log2,
    octet_length,
    when,
)

from imageframe.llm.frames import materialize, select_texts
from imageframe.llm.ragged import Ragged
from imageframe.llm.words import (
    TokenizedTexts,
    build_postings,
    ensure_min_partitions,
    positions_in,
    rebatch_by_size,
    split_words,
)
from imageframe.runtime import prepare_session

MAX_BROADCAST_WORDS = 500_000

_MAX_BROADCAST_WORD_BYTES = 32
# Words are never empty, so the empty string is safe to use as the end-of-text token.
_END_TOKEN = ""


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    vocabulary, words = split_words(texts, lower=True)
    ids_with_end = np.insert(words.values, words.offsets[1:], len(vocabulary))
    vocabulary = pa.concat_arrays([vocabulary, pa.array([_END_TOKEN], vocabulary.type)])
    return TokenizedTexts(
        vocabulary, Ragged.of_lengths(ids_with_end, words.lengths + 1)
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches):
        vocabulary, tokens = _tokenize(batch["text"])
        yield pa.record_batch({"word": vocabulary, "seen": np.bincount(tokens.values)})


def _compute_vocabulary_stats(
    counts: DataFrame, max_words: int
) -> tuple[int, int, Column]:
    """Return token count, vocabulary size and a filter for at most ``max_words`` frequent words."""
    level = floor(4 * log2("seen"))
    histogram = counts.groupBy(level).agg(count("*"), F.sum("seen")).collect()
    n_tokens = 0
    n_distinct = 0
    is_frequent = lit(False)
    for min_level, n_words, n_occurrences in sorted(histogram, reverse=True):
        n_tokens = n_tokens + n_occurrences
        n_distinct = n_distinct + n_words
        if n_distinct <= max_words:
            is_frequent = level >= min_level
    return (
        n_tokens,
        n_distinct,
        is_frequent & (octet_length("word") <= _MAX_BROADCAST_WORD_BYTES),
    )


def _look_up(
    batch: pa.RecordBatch, words: pa.Array, word_counts: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield, per text, one aggregate row for frequent words and one row per distinct other word."""
    vocabulary, tokens = _tokenize(batch["text"])
    counts = np.append(word_counts, 0)[positions_in(vocabulary, words)]
    log_counts = tokens.with_values(np.log10(counts + 1)[tokens.values])
    rare_tokens = tokens.keep(log_counts.values == 0)
    names = ["doc_id", "word", "n_tokens", "log_counts"]
    # The dummy join key contains a space so it matches no word, and varies by text to avoid skew.
    dummy_keys = pc.binary_join_element_wise(batch["doc_id"].cast(pa.string()), "", " ")
    n_frequent = tokens.lengths - rare_tokens.lengths
    yield pa.record_batch(
        [batch["doc_id"], dummy_keys, n_frequent, log_counts.reduce()], names=names
    )
    postings, term_freqs = build_postings(rare_tokens, len(vocabulary))
    keys = [
        batch["doc_id"].take(postings.values),
        vocabulary.take(postings.owners()).cast(pa.string()),
    ]
    null_log_counts = pa.nulls(len(term_freqs), pa.float64())
    yield pa.record_batch(
        [*keys, term_freqs.astype(np.int64), null_log_counts], names=names
    )


def unigram_scores(
    docs: DataFrame, is_training: Column, max_broadcast_words: int = MAX_BROADCAST_WORDS
) -> DataFrame:
    """Score every text using word counts from the documents that match ``is_training``.

    A text's tokens are its ASCII-lowercased words followed by an end token. Given N training tokens
    (``train_tokens``), vocabulary size V and a token's training count c, ``base_score`` is the sum
    of log10((c + 1) / (N + V + 1)) over the text's ``n_tokens``, of which ``n_known`` have c > 0.

    Up to ``max_broadcast_words`` frequent words are broadcast, which removes the hot keys from the
    join that looks up the rest. A null or empty text has only the end token, and without training
    documents every score is 0. Document ids follow the package's rules for invalid input.
    """
    spark = docs.sparkSession
    prepare_session(spark)
    texts = ensure_min_partitions(select_texts(docs, is_training.alias("is_training")))
    train_df = texts.filter("is_training").select("text")
    partial_df = train_df.mapInArrow(_count_tokens, "word string, seen long")
    counts = materialize(
        partial_df.groupBy("word").agg(F.sum("seen").alias("seen")), "word-counts"
    )
    n_train, n_distinct, is_frequent = _compute_vocabulary_stats(
        counts, max_broadcast_words
    )
    frequent_bc = spark.sparkContext.broadcast(
        counts.filter(is_frequent).toArrow().combine_chunks()
    )

    def look_up_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches):
            yield from _look_up(
                batch, frequent_bc.value["word"], frequent_bc.value["seen"].to_numpy()
            )

    schema = "doc_id long, word string, n_tokens long, log_counts double"
    partial_scores = texts.select("doc_id", "text").mapInArrow(look_up_batches, schema)
    n_tokens = col("n_tokens")
    log_counts = coalesce("log_counts", n_tokens * log10(col("seen") + 1))
    score = F.sum(log_counts) - F.sum(n_tokens) * math.log10(n_train + n_distinct + 1)
    return (
        partial_scores.join(counts.filter(~is_frequent), "word", "left")
        .groupBy("doc_id")
        .agg(
            F.sum(n_tokens).alias("n_tokens"),
            F.sum(when(log_counts.isNotNull(), n_tokens)).alias("n_known"),
            lit(n_train).cast("long").alias("train_tokens"),
            score.alias("base_score"),
        )
    )
