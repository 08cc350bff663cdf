"""Shared helpers for reading query inputs from the standard tables."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from imageframe.functions import paths
from imageframe.functions.labels import label_by_prefix
from imageframe.models.checkpoints import Checkpoint, load_checkpoint
from imageframe.operators.decoding import decode_images, filter_valid_frames
from imageframe.operators.partitioning import rebalance_scan
from imageframe.plans.evaluate import get_labelled_files
from imageframe.sources.tables import read_table

# Queries that demonstrate incremental loads ingest rows before this cutoff first, then the rest.
FIRST_LOAD_END = datetime(2025, 3, 15, tzinfo=timezone.utc)
SERVING_PRESETS = {"cnn": "serve_cnn", "resnet50": "serve_resnet"}


def image_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all standalone files, rebalanced across cores to process their content in parallel."""
    return rebalance_scan(read_table(spark, data_dir, "image_files"))


def deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all archive deliveries, rebalanced across cores to process their content in parallel."""
    return rebalance_scan(read_table(spark, data_dir, "image_archives"))


def read_valid_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw pixel frames, filtering out invalid ones."""
    return filter_valid_frames(
        rebalance_scan(read_table(spark, data_dir, "pixel_frames"))
    )


def read_decoded_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``path`` and ``image`` of every decodable file, regardless of filename."""
    return decode_images(image_files(spark, data_dir), "drop").select("path", "image")


def read_flat_training_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``*.jp*g`` files directly in each dataset's ``train`` folder, labelled by prefix."""
    is_training_file = paths.in_dataset_folder("train") & paths.has_jpeg_name()
    return (
        image_files(spark, data_dir)
        .filter(is_training_file)
        .withColumn("label", label_by_prefix())
    )


def read_labelled_tree_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read files with a JPEG suffix, at any depth, that can be labelled by filename or folder."""
    return get_labelled_files(image_files(spark, data_dir).filter(paths.has_suffix()))


def load_serving_checkpoints(
    spark: SparkSession, data_dir: str, *models: str
) -> list[Checkpoint]:
    """Load checkpoints for the given models (both by default) with their serving presets."""
    checkpoints = (
        load_checkpoint(spark, data_dir, model) for model in models or SERVING_PRESETS
    )
    return [
        checkpoint.with_preset(SERVING_PRESETS[checkpoint.spec.model])
        for checkpoint in checkpoints
    ]
