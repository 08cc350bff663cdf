"""Reports on the epoch logs of training runs.

A run saves a checkpoint whenever validation accuracy exceeds 0 and that of every earlier epoch, so
its final checkpoint comes from the earliest epoch with the highest accuracy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bitwise_not,
    col,
    count,
    greatest,
    isnotnull,
    lit,
    max_by,
    nanvl,
    shiftright,
    struct,
    when,
)

# Compare epochs in buckets of 1,024 to keep window partitions small for long runs.
_EPOCH_BUCKET_BITS = 10


def _sanitized_accuracy() -> Column:
    """Return validation accuracy with null, NaN and negative values set to 0, so never the best."""
    return greatest(nanvl("val_accuracy", lit(0.0)), lit(0.0))


def _best_epoch_agg(*columns: str) -> Column:
    """Aggregate to a struct of the best epoch's accuracy, number and ``columns``, or null."""
    sort_key = struct(
        "val_accuracy", bitwise_not("epoch").alias("earliness"), "epoch", *columns
    )
    return F.max(when(_sanitized_accuracy() > 0, sort_key))


def flag_best_epochs(history_df: DataFrame) -> DataFrame:
    """Return one row per run and epoch, flagging ``improved`` (new best) and ``kept`` (best)."""
    bucket_key = ["training_id", "stretch"]
    epochs_df = history_df.select(
        "training_id",
        "epoch",
        shiftright("epoch", _EPOCH_BUCKET_BITS).alias("stretch"),
        _sanitized_accuracy().alias("accuracy"),
    )
    run_window = Window.partitionBy("training_id")
    preceding_rows = (Window.unboundedPreceding, -1)
    thresholds_df = (
        epochs_df.groupBy(*bucket_key)
        .agg(F.max("accuracy").alias("top"))
        .select(
            *bucket_key,
            F.max("top")
            .over(run_window.orderBy("stretch").rowsBetween(*preceding_rows))
            .alias("top_before"),
            F.max("top").over(run_window).alias("top_of_run"),
        )
    )
    bucket_window = (
        Window.partitionBy(*bucket_key).orderBy("epoch").rowsBetween(*preceding_rows)
    )
    previous_best = greatest(
        F.max("accuracy").over(bucket_window), "top_before", lit(0.0)
    )
    joined_df = epochs_df.distinct().join(thresholds_df, bucket_key, "left")
    flagged_df = joined_df.withColumn("improved", col("accuracy") > previous_best)
    is_best = col("improved") & (col("accuracy") == col("top_of_run"))
    return flagged_df.select("training_id", "epoch", "improved", is_best.alias("kept"))


def best_epoch_per_run(history_df: DataFrame) -> DataFrame:
    """Return ``n_epochs``, ``best_epoch`` and ``best_accuracy`` per run. Supports streaming."""
    epochs_df = history_df.select(
        "training_id", "epoch", _sanitized_accuracy().alias("val_accuracy")
    ).distinct()
    runs_df = epochs_df.groupBy("training_id").agg(
        count("*").alias("n_epochs"), _best_epoch_agg().alias("best")
    )
    return runs_df.select(
        "training_id",
        "n_epochs",
        col("best.epoch").alias("best_epoch"),
        col("best.val_accuracy").alias("best_accuracy"),
    )


def compare_settings(history_df: DataFrame) -> DataFrame:
    """Aggregate the runs' best-epoch metrics by architecture and learning rate."""
    hyperparameter_cols = ["architecture", "learning_rate"]
    best_epochs_df = (
        history_df.groupBy("training_id")
        .agg(_best_epoch_agg(*hyperparameter_cols).alias("best"))
        .filter(isnotnull("best"))
        .select("training_id", "best.*")
    )
    accuracy_then_lowest_id = struct("val_accuracy", bitwise_not("training_id"))
    return best_epochs_df.groupBy(*hyperparameter_cols).agg(
        count("*").alias("n_runs"),
        avg("val_accuracy").alias("mean_accuracy"),
        F.max("val_accuracy").alias("top_accuracy"),
        avg("epoch").alias("mean_epoch"),
        max_by("training_id", accuracy_then_lowest_id).alias("top_training_id"),
    )
