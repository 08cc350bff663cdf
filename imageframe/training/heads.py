"""A linear binary classification head for feature vectors, and its training loop."""

from __future__ import annotations

import time
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count,
    lit,
    posexplode,
    when,
    zip_with,
)

from imageframe.functions.draws import RowRandomizer
from imageframe.functions.labels import DOG
from imageframe.operators.metrics import compute_quality_metrics
from imageframe.operators.partitioning import cached
from imageframe.operators.sampling import Split
from imageframe.storage.tables import read_small_table, write_small_table
from imageframe.storage.versions import VersionedFolder
from imageframe.training.objectives import HeadObjective
from imageframe.training.parallel import EpochTrainer, TrainingSettings
from imageframe.training.runs import EpochResult

# A single layer has a convex loss, so shards cannot diverge and averaging once per epoch is enough.
HEAD_SETTINGS = TrainingSettings(learning_rate=1e-4)

_HEAD_SCHEMA = "label int, weights array<double>, bias double"
# Added to every row's weight in both classes, so a missing class falls back to the overall mean.
_VARIANCE_EPSILON = 1e-30


class LinearHead(NamedTuple):
    """A linear layer, ``logits = weight @ features + bias``, with one row per class (cat, dog)."""

    weight: np.ndarray
    bias: np.ndarray

    @classmethod
    def from_matrix(cls, matrix: np.ndarray) -> LinearHead:
        """Create a head from a matrix whose last column is the bias."""
        return cls(matrix[:, :-1].copy(), matrix[:, -1].copy())

    def margin(self, features_col: Column | str = "features") -> Column:
        """Return the dog logit minus the cat logit, summed in a fixed order in the JVM."""
        # Pass one string literal, which Catalyst folds to an array, to avoid a JVM call per weight.
        weights_csv = ",".join(map(repr, (self.weight[1] - self.weight[0]).tolist()))
        weights = F.split(lit(weights_csv), ",").cast("array<double>")
        products = zip_with(features_col, weights, lambda value, weight: value * weight)
        bias_diff = lit(float(self.bias[1] - self.bias[0]))
        return aggregate(products, bias_diff, lambda acc, product: acc + product)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the head as the latest version at ``path``, in a table with one row per class."""
        with VersionedFolder(spark, path).replace() as version:
            write_small_table(version, list(zip(range(2), *self)), _HEAD_SCHEMA)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LinearHead:
        """Load the latest head saved at ``path``."""
        rows = read_small_table(VersionedFolder(spark, path).latest())
        return cls.from_matrix(
            np.array([[*row["weights"], row["bias"]] for row in rows])
        )


def _init_from_class_means(labelled_df: DataFrame) -> np.ndarray:
    """Initialise the weights as a nearest-centroid classifier on standardised features.

    At a low learning rate, zero or random initialisation spends the few available epochs learning
    the class balance. This initialisation costs one aggregation and starts in a useful direction.
    """
    vector = array_to_vector("features")
    is_dog = (col("label") == DOG).cast("double")
    class_means = (
        Summarizer.mean(vector, weight)
        for weight in (1 - is_dog + _VARIANCE_EPSILON, is_dog + _VARIANCE_EPSILON)
    )
    n_rows, *moments = labelled_df.agg(
        count("*"), *class_means, Summarizer.variance(vector)
    ).first()
    cat_mean, dog_mean, variance = (moment.toArray() for moment in moments)
    variance = variance * (n_rows - 1) / n_rows
    direction = (
        (dog_mean - cat_mean)
        / (variance + 0.01 * variance.mean() + 1e-12)
        / len(variance)
    )
    dog_params = np.append(direction, -direction @ (cat_mean + dog_mean) / 2) / 2
    return np.concatenate([-dog_params, dog_params])


def _build_examples(vectors: DataFrame, draws: RowRandomizer) -> DataFrame:
    example = col("features")
    if "mirrored_features" in vectors.columns:
        example = when(draws.flip(), col("mirrored_features")).otherwise(example)
    return vectors.select("label", example.alias("example"))


def train_heads(
    vectors: DataFrame,
    key_col: str,
    n_features: int,
    split: Split,
    settings: TrainingSettings,
    learning_rates: Sequence[float],
    resume_from: LinearHead | None = None,
) -> Iterator[list[tuple[EpochResult, LinearHead]]]:
    """Train one head per learning rate, yielding each head's metrics and weights after every epoch.

    All heads start from the same weights and share each pass over the data. If ``vectors`` has a
    ``mirrored_features`` column, each epoch randomly picks it or ``features`` for each row.
    """
    objective = HeadObjective(n_features)
    train_df = vectors.filter(~split.held_out)
    settings = settings.resolved(vectors.sparkSession)
    trainer = EpochTrainer(
        train_df, key_col, split.n_train, _build_examples, objective, settings
    )
    per_weight_rates = np.repeat(learning_rates, 2 * (n_features + 1))
    initial_weights = (
        np.column_stack(resume_from).ravel()
        if resume_from
        else _init_from_class_means(train_df)
    )
    weights = np.tile(initial_weights, len(learning_rates))
    with cached(
        vectors.filter(split.held_out).select("label", "features")
    ) as validation_df:
        for epoch in range(1, settings.epochs + 1):
            start_time = time.perf_counter()
            weights, losses = trainer.train(epoch, weights, per_weight_rates)
            heads = [
                LinearHead.from_matrix(matrix) for matrix in objective.layers(weights)
            ]
            margins = posexplode(array(*(head.margin() for head in heads)))
            scored_df = validation_df.select("label", margins.alias("head", "margin"))
            metrics = sorted(compute_quality_metrics(scored_df, ["head"]).collect())
            elapsed = time.perf_counter() - start_time
            yield [
                (
                    EpochResult(
                        epoch, float(loss), row.accuracy, row.dog_precision, elapsed
                    ),
                    head,
                )
                for loss, row, head in zip(losses, metrics, heads)
            ]
