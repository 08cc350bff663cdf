"""A toxicity classifier: boosted trees over dense text features, with isotonic calibration.

The lexicon for the density features is learned from all labelled texts, so it adapts to their
languages. Featurizing a text with a lexicon it contributed to would leak its label, so the trees
are trained on out-of-fold features.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    greatest,
    length,
    lit,
    pmod,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

from imageframe.llm.boosting import CalibratedTrees
from imageframe.llm.frames import materialize, select_texts
from imageframe.llm.toxicity_features import (
    WEIGHT_THRESHOLDS,
    Lexicon,
    extract_text_features,
    extract_lexicon_entries,
)
from imageframe.llm.words import (
    build_postings,
    ensure_min_partitions,
    rebatch_by_size,
    split_words,
)
from imageframe.operators.partitioning import broadcast_if_small
from imageframe.operators.ranking import select_random_subset
from imageframe.runtime import prepare_session

MAX_TREE_ROWS = 20_000
MAX_LEXICON_ENTRIES = 50_000

_COUNTS_SCHEMA = "entry string, fold long, n long, n_toxic double"
_N_FOLDS = 4
_MAX_ENTRY_LENGTH = 64
# Z-score for the Wilson lower bound on an entry's toxicity rate.
_WILSON_Z = 2.0


def _build_feature_matrix(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    return np.column_stack(list(extract_text_features(texts, lexicon).values()))


def _split_by_fold(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in rebatch_by_size(batches):
        for fold in pc.unique(batch["fold"]).to_pylist():
            yield fold, batch.filter(pc.equal(batch["fold"], fold))


def _count_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for fold, batch in _split_by_fold(batches):
        for entries, texts in extract_lexicon_entries(split_words(batch["text"])):
            postings = build_postings(texts, len(entries)).lists
            n_toxic = postings.with_values(
                batch["label"].to_numpy()[postings.values]
            ).reduce()
            counts = {
                "fold": np.full(len(entries), fold),
                "n": postings.lengths,
                "n_toxic": n_toxic,
            }
            yield pa.record_batch({"entry": entries, **counts})


def _lexicon_weight(is_included: Column, base_rate: float) -> Column:
    """Rescale the Wilson lower bound on an entry's toxicity rate from [base_rate, 1] to [0, 1]."""
    n, n_toxic = (F.sum(when(is_included, col(name))) for name in ("n", "n_toxic"))
    margin = _WILSON_Z * sqrt(n_toxic * (n - n_toxic) / n + _WILSON_Z**2 / 4)
    lower_bound = (n_toxic + _WILSON_Z**2 / 2 - margin) / (n + _WILSON_Z**2)
    return greatest(try_divide(lower_bound - base_rate, lit(1 - base_rate)), lit(0.0))


def _learn_lexicons(examples: DataFrame, max_entries: int) -> list[Lexicon]:
    """Return one lexicon per held-out fold, followed by one learned from all examples."""
    base_rate = examples.agg(avg("label")).first()[0] or 0.0
    counts = ensure_min_partitions(examples).mapInArrow(_count_entries, _COUNTS_SCHEMA)
    counts = counts.filter(length("entry") <= _MAX_ENTRY_LENGTH)
    names = [f"without_{fold}" for fold in range(_N_FOLDS + 1)]
    weights = (
        _lexicon_weight(col("fold") != fold, base_rate).alias(name)
        for fold, name in enumerate(names)
    )
    max_weight = greatest(*names)
    candidates = (
        counts.groupBy("entry").agg(*weights).filter(max_weight >= WEIGHT_THRESHOLDS[0])
    )
    table = candidates.orderBy(max_weight.desc(), "entry").limit(max_entries).toArrow()
    entries = table["entry"].combine_chunks()
    return [Lexicon(entries, table[name].to_numpy()) for name in names]


def _fit_trees(
    examples: DataFrame, lexicons: list[Lexicon], max_rows: int
) -> CalibratedTrees:
    lexicons_bc = examples.sparkSession.sparkContext.broadcast(lexicons)

    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for fold, batch in _split_by_fold(batches):
            features = _build_feature_matrix(batch["text"], lexicons_bc.value[fold])
            yield batch.drop_columns("text").append_column(
                "features", pa.array(list(features))
            )

    sample = select_random_subset(
        examples, "doc_id", xxhash64("doc_id"), lambda _: max_rows
    )
    sampled_df = ensure_min_partitions(examples.filter(sample.is_chosen))
    schema = "doc_id long, label double, fold long, features array<double>"
    table = sampled_df.mapInArrow(featurize_batches, schema).toArrow().sort_by("doc_id")
    features = np.array(list(table["features"].to_numpy()))
    return CalibratedTrees.fit(
        features, table["label"].to_numpy(), table["fold"].to_numpy()
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity classifier. A document's score depends only on its text."""

    lexicon: Lexicon
    trees: CalibratedTrees

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_tree_rows: int = MAX_TREE_ROWS,
        max_lexicon_entries: int = MAX_LEXICON_ENTRIES,
    ) -> ToxicityModel:
        """Train on ``docs`` joined to ``labels`` on ``doc_id``, where ``toxic`` is 0 or 1.

        The lexicon holds the ``max_lexicon_entries`` highest-weighted words and stems across all
        labelled texts. The trees are fitted on a random sample of at most ``max_tree_rows`` texts.

        Other label values are ignored, and a document with both labels is toxic. Identical texts
        are deduplicated and take the majority label, with ties counted as toxic. With only one
        class, every score equals that class; with no labels, every score is 0. Document ids follow
        the package's rules for invalid input.
        """
        prepare_session(docs.sparkSession)
        label = col("toxic").cast("int")
        doc_labels = (
            labels.filter(label.isin(0, 1))
            .groupBy("doc_id")
            .agg(F.max(label).alias("label"))
        )
        labelled_df = select_texts(docs).join(broadcast_if_small(doc_labels), "doc_id")
        examples = labelled_df.groupBy("text").agg(
            F.min("doc_id").alias("doc_id"),
            (avg("label") >= 0.5).cast("double").alias("label"),
        )
        fold = pmod(xxhash64("text"), lit(_N_FOLDS))
        examples = materialize(examples.withColumn("fold", fold), "toxicity-examples")
        lexicons = _learn_lexicons(examples, max_lexicon_entries)
        return cls(lexicons[-1], _fit_trees(examples, lexicons, max_tree_rows))

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``score`` (toxicity probability) and ``predicted`` (1 if >= 0.5).

        Null texts are scored as empty. Document ids follow the package's rules for invalid input.
        """
        prepare_session(docs.sparkSession)
        model_bc = docs.sparkSession.sparkContext.broadcast(self)

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            lexicon = model_bc.value.lexicon
            trees = model_bc.value.trees
            for batch in rebatch_by_size(batches):
                features = _build_feature_matrix(batch["text"], lexicon)
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"], "score": trees.predict(features)}
                )

        scores = ensure_min_partitions(select_texts(docs)).mapInArrow(
            score_batches, "doc_id long, score double"
        )
        return scores.withColumn("predicted", (col("score") >= 0.5).cast("int"))
