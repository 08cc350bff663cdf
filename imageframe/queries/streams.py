"""Streaming queries that run until all available input has been processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from imageframe.models.checkpoints import load_checkpoint
from imageframe.queries import inputs
from imageframe.queries.archives import describe_members
from imageframe.queries.reports import (
    BEST_EPOCHS_CTE,
    LABELLED_OUTPUTS_CTE,
    PAIRED_OUTPUTS_CTE,
    VALID_OUTPUTS_CTE,
)
from imageframe.runtime import new_scratch_folder
from imageframe.sources.tables import stream_table
from imageframe.streaming import monitors, pictures


def _prepare_stream(
    spark: SparkSession, data_dir: str, table: str
) -> tuple[DataFrame, str]:
    """Return a streaming DataFrame for the table and a new output folder."""
    return stream_table(spark, data_dir, table), new_scratch_folder(spark, "stream")


def stream_ingest_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack each URI's first delivery on arrival and describe its members."""
    job = pictures.ingest_archives(*_prepare_stream(spark, data_dir, "image_archives"))
    return describe_members(job.result())


def stream_classify_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each delivery's images with both models on arrival."""
    cnn, resnet50 = inputs.load_serving_checkpoints(spark, data_dir)
    job = pictures.classify_archives(
        *_prepare_stream(spark, data_dir, "image_archives"), cnn, resnet50
    )
    pred_columns = ["cnn_pred", "resnet50_pred"]
    return job.result().select(
        "delivery_id", "member_idx", "uri", "path", *pred_columns
    )


def stream_label_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append predicted labels to a CSV output as image files arrive and return its records."""
    resnet50 = load_checkpoint(spark, data_dir, "resnet50")
    return pictures.label_files(
        *_prepare_stream(spark, data_dir, "image_files"), resnet50
    ).result()


def stream_hourly_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cat and dog predictions per model and hour."""
    return monitors.hourly_class_counts(
        *_prepare_stream(spark, data_dir, "model_outputs")
    ).result()


HOURLY_CLASS_COUNTS_SQL = f"""
    WITH {VALID_OUTPUTS_CTE}
    SELECT date_trunc('hour', scored_at AT TIME ZONE 'UTC') AS hour_start, model,
           count(*) FILTER (pred = 0) AS n_cat, count(*) FILTER (pred = 1) AS n_dog
    FROM usable WHERE scored_at IS NOT NULL GROUP BY ALL
"""


def stream_running_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running accuracy, dog precision and loss per run and model."""
    return monitors.running_metrics(
        *_prepare_stream(spark, data_dir, "model_outputs")
    ).result()


RUNNING_METRICS_SQL = f"""
    WITH {LABELLED_OUTPUTS_CTE}
    SELECT run_id, model, count(*) AS n_rows, count(*) FILTER (pred = label) / n_rows AS accuracy,
           count(*) FILTER (pred + label = 2) / greatest(count(*) FILTER (pred = 1), 1)
               AS dog_precision,
           avg(loss) AS mean_loss
    FROM labelled GROUP BY run_id, model
"""


def stream_model_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the images for which the two models predict different classes."""
    return monitors.model_disagreements(
        *_prepare_stream(spark, data_dir, "model_outputs")
    ).result()


MODEL_DISAGREEMENTS_SQL = f"""
    WITH {PAIRED_OUTPUTS_CTE} SELECT * FROM pairs WHERE cnn_pred <> resnet50_pred
"""


def stream_best_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best epoch of each training run."""
    return monitors.best_epochs(
        *_prepare_stream(spark, data_dir, "epoch_history")
    ).result()


BEST_EPOCH_PER_RUN_SQL = f"""
    WITH {BEST_EPOCHS_CTE}
    SELECT training_id, n_epochs, epoch AS best_epoch, val_accuracy AS best_accuracy
    FROM (SELECT training_id, count(*) AS n_epochs FROM epochs GROUP BY training_id)
    LEFT JOIN kept USING (training_id)
"""
