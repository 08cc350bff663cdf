"""Train linear heads on a table of saved ``features`` with a unique ``sample_id`` and a ``label``.

Vectors that do not contain exactly ``n_features`` finite values are ignored throughout.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, when

from imageframe.functions.labels import is_known_label
from imageframe.functions.logits import dog_probability, is_finite_vector
from imageframe.operators.partitioning import cached
from imageframe.operators.sampling import Split
from imageframe.storage.tables import (
    read_small_table,
    create_local_df,
    write_small_table,
)
from imageframe.storage.versions import VersionedFolder, replace_table
from imageframe.training.adam import Adam
from imageframe.training.heads import HEAD_SETTINGS, LinearHead, train_heads
from imageframe.training.newton import fit_logistic_per_group
from imageframe.training.objectives import HeadObjective
from imageframe.training.parallel import TrainingSettings, full_gradient
from imageframe.training.runs import EpochResult, TrainingRun

DEFAULT_L2 = 0.005

_GRADIENT_BATCH = 4096
_SEARCH_SCHEMA = (
    "learning_rate double, n_train bigint, n_val bigint, best_epoch int, val_accuracy double, "
    "val_precision double, chosen boolean"
)
_STEP_SCHEMA = (
    "step int, n_rows bigint, mean_loss double, weight_norm double, learning_rate double, "
    "weights array<double>, mean array<double>, square array<double>, gradient array<double>"
)


def filter_valid_vectors(vectors: DataFrame, n_features: int) -> DataFrame:
    """Keep rows with a valid feature vector, and set any ``label`` other than 0 or 1 to null."""
    valid_df = vectors.filter(is_finite_vector("features", n_features))
    return valid_df.withColumn("label", when(is_known_label(), col("label")))


def _filter_labelled_vectors(vectors: DataFrame, n_features: int) -> DataFrame:
    return filter_valid_vectors(vectors.filter(is_known_label()), n_features)


def _create_split(
    run: TrainingRun, valid_df: DataFrame, settings: TrainingSettings
) -> Split:
    return run.draw_split(
        valid_df, "sample_id", when(isnull("label"), "unlabelled"), settings
    )


def _select_best_epoch(
    epochs: Iterable[tuple[EpochResult, LinearHead]],
) -> tuple[EpochResult, LinearHead]:
    """Return the first epoch with the highest validation accuracy."""
    return max(epochs, key=lambda epoch: epoch[0].val_accuracy)


def train_linear_head(
    vectors: DataFrame,
    n_features: int,
    output: str,
    settings: TrainingSettings = HEAD_SETTINGS,
    *,
    resume_from: LinearHead | None = None,
) -> DataFrame:
    """Train a linear head, save the best epoch's head, and classify every vector with it.

    Returns ``sample_id``, ``label``, ``split``, ``dog_probability`` and ``pred``. Vectors without a
    label are excluded from training and assigned the split ``unlabelled``. ``resume_from``
    warm-starts from a saved head, with a fresh optimiser.
    """
    run = TrainingRun(vectors.sparkSession, output)
    valid_df = filter_valid_vectors(vectors, n_features)
    split = _create_split(run, valid_df, settings)
    labelled = _filter_labelled_vectors(vectors, n_features)
    rates = [settings.learning_rate]
    epochs = train_heads(
        labelled, "sample_id", n_features, split, settings, rates, resume_from
    )
    for ((result, head),) in epochs:
        if run.is_best(result):
            best_head = head
            best_head.save(run.spark, run.model_folder)
        run.record(result)

    scored_df = valid_df.select(
        "sample_id",
        "label",
        when(isnull("label"), "unlabelled").otherwise(split.name()).alias("split"),
        dog_probability(best_head.margin()).alias("dog_probability"),
    )
    return scored_df.withColumn("pred", (col("dog_probability") > 0.5).cast("int"))


def search_learning_rate(
    vectors: DataFrame,
    n_features: int,
    output: str,
    learning_rates: Sequence[float],
    settings: TrainingSettings = HEAD_SETTINGS,
) -> DataFrame:
    """Sweep learning rates on one split, at the cost of a single run, and save the best head.

    Returns each rate's best epoch. The rate with the highest validation accuracy is marked
    ``chosen``, with ties going to the lowest rate, and its epochs become the run's history.
    """
    run = TrainingRun(vectors.sparkSession, output)
    rates = sorted(set(learning_rates))
    split = _create_split(run, filter_valid_vectors(vectors, n_features), settings)
    labelled = _filter_labelled_vectors(vectors, n_features)
    epoch_results = train_heads(
        labelled, "sample_id", n_features, split, settings, rates
    )
    epochs_by_rate = dict(zip(rates, zip(*epoch_results)))

    best_by_rate = {
        rate: _select_best_epoch(epochs) for rate, epochs in epochs_by_rate.items()
    }
    best_rate = max(rates, key=lambda rate: best_by_rate[rate][0].val_accuracy)
    best_by_rate[best_rate][1].save(run.spark, run.model_folder)
    for result, _ in epochs_by_rate[best_rate]:
        run.record(result)
    split_sizes = split.n_train, split.n_val
    summary = [
        (
            rate,
            *split_sizes,
            best.epoch,
            best.val_accuracy,
            best.val_precision,
            rate == best_rate,
        )
        for rate, (best, _) in best_by_rate.items()
    ]
    return create_local_df(run.spark, summary, _SEARCH_SCHEMA)


def _resume_adam(state: dict) -> Adam:
    """Restore the optimiser from a saved step and apply that step's gradient update."""
    adam = Adam(
        *(np.array(state[name]) for name in ("weights", "mean", "square")),
        state["step"],
    )
    adam.update([state["gradient"]], state["learning_rate"])
    return adam


def train_head_full_batch(
    vectors: DataFrame,
    n_features: int,
    output: str,
    steps: int = 20,
    learning_rate: float = HEAD_SETTINGS.learning_rate,
) -> DataFrame:
    """Train a zero-initialized head with full-batch Adam over all labelled vectors.

    Each step is checkpointed under ``output`` with the optimiser state, so a later call on the same
    folder resumes and reaches the same result. The final head is saved to ``<output>/model``.
    Returns one row per zero-based ``step``, with ``n_rows``, ``mean_loss`` and ``weight_norm``.
    """
    spark = vectors.sparkSession
    objective = HeadObjective(n_features)
    step_log = VersionedFolder(spark, f"{output}/steps")

    def load_latest_checkpoint() -> dict | None:
        return read_small_table(step_log.latest())[0] if step_log.current() else None

    checkpoint = load_latest_checkpoint()
    with cached(
        _filter_labelled_vectors(vectors, n_features).select("label", "features")
    ) as labelled:
        examples = labelled.withColumnRenamed("features", "example")
        while checkpoint is None or checkpoint["step"] < steps:
            adam = (
                _resume_adam(checkpoint)
                if checkpoint
                else Adam.fresh(np.zeros(2 * (n_features + 1)))
            )
            gradient = full_gradient(examples, objective, adam.weights, _GRADIENT_BATCH)
            if gradient is None:
                break
            metrics = (
                adam.step,
                gradient.n_rows,
                gradient.mean_loss,
                np.linalg.norm(adam.weights),
            )
            state = learning_rate, adam.weights, adam.mean, adam.square, gradient.values
            with step_log.append() as folder:
                write_small_table(folder, [(*metrics, *state)], _STEP_SCHEMA)
            checkpoint = load_latest_checkpoint()
    if checkpoint:
        (matrix,) = objective.layers(np.array(checkpoint["weights"]))
        LinearHead.from_matrix(matrix).save(spark, f"{output}/model")
    return step_log.read(schema=_STEP_SCHEMA).select(
        "step", "n_rows", "mean_loss", "weight_norm"
    )


def fit_regularized_heads(
    vectors: DataFrame,
    n_features: int,
    output: str,
    group_col: str | None = None,
    l2: float = DEFAULT_L2,
) -> DataFrame:
    """Fit and save the optimal L2-regularized logistic head, globally or per ``group_col`` value.

    Returns the saved table of ``n_rows``, ``objective``, ``weights`` and ``bias``, where
    ``weights . features + bias`` is the dog logit minus the cat logit.
    """
    columns = ["features", "label"]
    if group_col:
        columns += [
            col(group_col).cast("string").alias("group"),
            col("sample_id").alias("key"),
        ]
    train_df = _filter_labelled_vectors(vectors, n_features).select(columns)
    heads_df = fit_logistic_per_group(train_df, n_features, l2)
    result_df = (
        heads_df.withColumnRenamed("group", group_col)
        if group_col
        else heads_df.drop("group")
    )
    return replace_table(result_df, output)
