"""Evaluate checkpoints on a full dataset, on a sample, or across two preprocessing presets."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    struct,
)

from imageframe.functions.draws import DEFAULT_SEED
from imageframe.functions.labels import label_by_name_or_folder
from imageframe.functions.logits import dog_margin
from imageframe.functions.presets import TRAINING_PRESET
from imageframe.models.checkpoints import Checkpoint
from imageframe.models.networks import distribute_networks
from imageframe.operators.decoding import decode_images
from imageframe.operators.metrics import compute_quality_metrics
from imageframe.operators.sampling import sample_decodable
from imageframe.operators.scoring import explode_logits, score_images

# The CNN's hidden layer does not fit in CPU cache and is read from memory once per batch.
_BATCH_SIZE = 32


def get_labelled_files(image_files: DataFrame) -> DataFrame:
    """Add a ``label`` inferred from the file name or folder, and drop unlabelled files."""
    return image_files.withColumn("label", label_by_name_or_folder()).filter(
        isnotnull("label")
    )


def evaluate_checkpoints(
    labelled: DataFrame, checkpoints: Iterable[Checkpoint]
) -> DataFrame:
    """Compute each model's quality metrics on labelled files, decoding them once for all models."""
    networks = distribute_networks(labelled.sparkSession, checkpoints)
    images_df = decode_images(labelled, "drop").select("label", "image")
    scored_df = score_images(images_df, networks, _BATCH_SIZE)
    return compute_quality_metrics(
        explode_logits(scored_df).withColumn("margin", dog_margin()), ["model"]
    )


def estimate_accuracy(
    labelled: DataFrame,
    checkpoints: Iterable[Checkpoint],
    sample_size: int = 1000,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Run :func:`evaluate_checkpoints` on a uniform sample.

    With 1,000 images, the margin of error is about +-0.03.
    """
    sample_df = sample_decodable(
        labelled.select("path", "label", "content"), sample_size, seed
    )
    return evaluate_checkpoints(sample_df, checkpoints)


def preset_mismatch(
    image_files: DataFrame, checkpoints: Iterable[Checkpoint]
) -> DataFrame:
    """Count predictions changed by training-serving preprocessing skew, per dataset and model.

    Each checkpoint is broadcast once and run with both the training preset and its own preset.
    """
    serving = distribute_networks(image_files.sparkSession, checkpoints)
    networks = {f"serve/{name}": network for name, network in serving.items()}
    networks |= {
        f"eval/{name}": network.with_preset(TRAINING_PRESET)
        for name, network in serving.items()
    }
    images_df = decode_images(image_files, "drop").select("dataset", "image")
    scored_df = score_images(images_df, networks, _BATCH_SIZE)

    predictions = (
        struct(
            lit(name).alias("model"),
            (dog_margin(col("outputs")[f"eval/{name}"]) > 0).alias("dog_in_training"),
            (dog_margin(col("outputs")[f"serve/{name}"]) > 0).alias("dog_in_service"),
        )
        for name in serving
    )
    eval_is_dog = col("dog_in_training")
    serve_is_dog = col("dog_in_service")
    return (
        scored_df.select("dataset", inline(array(*predictions)))
        .groupBy("dataset", "model")
        .agg(
            count("*").alias("n_images"),
            count_if(eval_is_dog).alias("eval_dogs"),
            count_if(serve_is_dog).alias("serve_dogs"),
            count_if(~eval_is_dog & serve_is_dog).alias("cat_to_dog"),
            count_if(eval_is_dog & ~serve_is_dog).alias("dog_to_cat"),
        )
    )
