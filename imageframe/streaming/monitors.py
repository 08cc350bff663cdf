"""Streaming reports over model outputs and training logs.

These jobs apply the batch operators to a stream. They set no watermark because late rows must be
counted and duplicates dropped, no matter how late they arrive. State is keyed by individual item,
which avoids skew when one run produces most of the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, window

from imageframe.functions.labels import CAT, DOG
from imageframe.operators.history import best_epoch_per_run
from imageframe.operators.metrics import (
    OUTPUT_KEY,
    get_labelled_outputs,
    compute_quality_metrics,
    filter_valid_outputs,
)
from imageframe.operators.predictions import pair_predictions
from imageframe.streaming.runner import StreamingJob, upsert_stream


def hourly_class_counts(
    outputs: DataFrame, output: str, interval: str | None = None
) -> StreamingJob:
    """Maintain cat and dog prediction counts per model and UTC hour."""
    hour_start = window("scored_at", "1 hour").start.alias("hour_start")
    counts = (
        filter_valid_outputs(outputs)
        .select(*OUTPUT_KEY, hour_start, "pred")
        .distinct()
        .groupBy("hour_start", "model")
        .agg(
            count_if(col("pred") == CAT).alias("n_cat"),
            count_if(col("pred") == DOG).alias("n_dog"),
        )
    )
    return upsert_stream(counts, output, ["hour_start", "model"], interval)


def running_metrics(
    outputs: DataFrame, output: str, interval: str | None = None
) -> StreamingJob:
    """Maintain accuracy, dog-class precision and mean loss per run and model."""
    key_cols = ["run_id", "model"]
    return upsert_stream(
        compute_quality_metrics(get_labelled_outputs(outputs), key_cols),
        output,
        key_cols,
        interval,
    )


def model_disagreements(
    outputs: DataFrame, output: str, interval: str | None = None
) -> StreamingJob:
    """Maintain a table of items on which the two models disagree, regardless of arrival order."""
    disagreements = pair_predictions(outputs).filter(
        col("cnn_pred") != col("resnet50_pred")
    )
    return upsert_stream(disagreements, output, ["run_id", "item_no"], interval)


def best_epochs(
    history: DataFrame, output: str, interval: str | None = None
) -> StreamingJob:
    """Maintain the epoch count and best epoch per training run."""
    return upsert_stream(best_epoch_per_run(history), output, ["training_id"], interval)
