"""Schemas and readers for the standard image tables, stored at ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from imageframe.storage.tables import escape_glob, read_parquet

SCHEMAS = {
    "image_files": (
        "path string, dataset string, modified_at timestamp, size_bytes bigint, content binary"
    ),
    "image_archives": "delivery_id bigint, uri string, delivered_at timestamp, content binary",
    "pixel_frames": (
        "frame_id bigint, "
        "image struct<origin string, height int, width int, n_channels int, mode int, data binary>"
    ),
    "model_specs": (
        "model string, architecture string, input_size int, base_width int, preset string, "
        "n_classes int, in_channels int"
    ),
    "model_weights": "model string, tensor string, shape array<int>, chunk int, data array<float>",
    "scoring_runs": (
        "run_id bigint, started_at timestamp, n_workers int, n_partitions int, batch_size int, "
        "n_files bigint, elapsed_sec double"
    ),
    "model_outputs": (
        "run_id bigint, item_no bigint, model string, path string, logits array<float>, "
        "label int, scored_at timestamp"
    ),
    "epoch_history": (
        "training_id bigint, epoch int, architecture string, learning_rate double, "
        "train_loss double, val_accuracy double, val_precision double, elapsed_sec double, "
        "logged_at timestamp"
    ),
    "feature_vectors": "sample_id bigint, dataset string, features array<float>, label int",
    "exported_models": "model string, input_size int, preset string, class_names array<string>",
    "exported_chunks": "model string, chunk int, data binary",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a standard table using its declared schema."""
    return read_parquet(spark, [f"{folder}/{name}.parquet"], SCHEMAS[name])


def stream_table(
    spark: SparkSession, folder: str, name: str, max_files_per_batch: int = 1000
) -> DataFrame:
    """Read a standard table as a stream of incoming Parquet files."""
    # A streaming source must be a folder or a glob. Using a glob also supports a single file.
    pattern = f"{escape_glob(str(folder))}/{{{name}.parquet}}"
    reader = spark.readStream.schema(SCHEMAS[name])
    return reader.option("maxFilesPerTrigger", max_files_per_batch).parquet(pattern)
