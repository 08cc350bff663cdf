"""Batch inference on images, running all networks in one pass with per-network preprocessing."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    explode,
    format_string,
    isnull,
    lit,
    map_from_arrays,
    raise_error,
    when,
)
from pyspark.sql.types import ArrayType, FloatType, StructType

from imageframe.functions import pixels
from imageframe.functions.arrays import (
    batch_udf,
    read_cells,
    read_native_frames,
    write_cells,
)
from imageframe.functions.logits import argmax_class
from imageframe.functions.presets import PRESETS
from imageframe.models.networks import Network
from imageframe.operators.decoding import (
    decode_images,
    decode_failure_reason,
    with_column_evaluated_once,
)
from imageframe.sources.archives import is_member

DEFAULT_BATCH_SIZE = 8
LOGITS = ArrayType(FloatType())

_SCORES = StructType().add("outputs", ArrayType(LOGITS)).add("opens_batch", "boolean")


def _iter_batches(
    images: Iterable[np.ndarray | None], batch_size: int
) -> Iterator[list]:
    """Yield consecutive batches of up to ``batch_size`` images; nulls are kept but not counted."""
    batch, n_images = [], 0
    for image in images:
        batch.append(image)
        n_images += image is not None
        if n_images == batch_size:
            yield batch
            batch, n_images = [], 0
    if batch:
        yield batch


def _run_networks(
    images: list[np.ndarray], networks: list[Network]
) -> Iterator[np.ndarray]:
    """Yield each network's outputs for a batch, reusing resized images where settings match.

    Tensors are built lazily so that each is still in the CPU cache when its network reads it.
    """
    resized = {}
    for network in networks:
        preset, size = PRESETS[network.preset], network.input_size
        if (preset.resize, size) not in resized:
            resized[preset.resize, size] = [
                preset.resize(image, size, size) for image in images
            ]
        views = (
            pixels.mirror(image, network.mirrored)
            for image in resized[preset.resize, size]
        )
        yield network.run(map(preset.tensor, views))


def score_images(
    images_df: DataFrame,
    networks: Mapping[str, Network],
    batch_size: int = DEFAULT_BATCH_SIZE,
) -> DataFrame:
    """Replace ``image`` with ``outputs``, a map from each network's name to its raw outputs.

    Pixels are serialized to Python once, as bytes, and tensors stay in the Python worker. Every
    batch has exactly ``batch_size`` images, except a task's last; ``opens_batch`` flags the first
    image of each batch. A null image produces null outputs.
    """
    if batch_size < 1:
        raise ValueError("batch_size must be at least 1")
    models = list(networks.values())

    def score_batches(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        images = (image for array in arrays for image in read_cells(array))
        for batch in _iter_batches(images, batch_size):
            results = [None] * len(batch)
            valid_indices = [i for i, image in enumerate(batch) if image is not None]
            if valid_indices:
                outputs = list(_run_networks([batch[i] for i in valid_indices], models))
                for row, i in enumerate(valid_indices):
                    results[i] = {
                        "outputs": [out[row] for out in outputs],
                        "opens_batch": row == 0,
                    }
            yield write_cells(results, _SCORES)

    model_names = lit(list(networks)).cast("array<string>")
    return (
        with_column_evaluated_once(
            images_df, "scores", batch_udf(score_batches, _SCORES)("image")
        )
        .withColumn("outputs", map_from_arrays(model_names, "scores.outputs"))
        .withColumn("opens_batch", col("scores.opens_batch"))
        .drop("image", "scores")
    )


def score_native_frames(
    frames_df: DataFrame,
    networks: Iterable[Network],
    batch_size: int = DEFAULT_BATCH_SIZE,
) -> DataFrame:
    """Replace each valid frame with ``logits`` from the network matching its channel count.

    Frames are not converted to RGB: a network receives greyscale, RGB or RGBA. A frame with no
    matching network gets null logits.
    """
    networks_by_channels = {network.in_channels: network for network in networks}

    def score_frames(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        frames = (frame for array in arrays for frame in read_native_frames(array))
        for batch in _iter_batches(frames, batch_size):
            logits = {}
            for n_channels, network in networks_by_channels.items():
                indices = [
                    i for i, frame in enumerate(batch) if frame.shape[2] == n_channels
                ]
                if indices:
                    logits.update(
                        zip(
                            indices,
                            *_run_networks([batch[i] for i in indices], [network]),
                        )
                    )
            yield write_cells([logits.get(i) for i in range(len(batch))], LOGITS)

    logits = batch_udf(score_frames, LOGITS)("image")
    return with_column_evaluated_once(frames_df, "logits", logits).drop("image")


def explode_logits(scored_df: DataFrame) -> DataFrame:
    """Explode ``outputs`` into one row per image and ``model``, with its ``logits``."""
    return scored_df.select("*", explode("outputs").alias("model", "logits")).drop(
        "outputs"
    )


def with_predictions(scored_df: DataFrame, models: Iterable[str]) -> DataFrame:
    """Replace ``outputs`` with one ``<model>_pred`` predicted class column per model."""
    pred_cols = {
        f"{model}_pred": argmax_class(col("outputs")[model]) for model in models
    }
    return scored_df.withColumns(pred_cols).drop("outputs")


def score_files(
    df: DataFrame,
    networks: Mapping[str, Network],
    batch_size: int = DEFAULT_BATCH_SIZE,
    *,
    strict: bool = False,
) -> DataFrame:
    """Decode and score standalone files or ``unpack_archives`` output, preserving every row.

    ``outcome`` is ``scored``, ``undecodable``, or ``archive`` for an archive's own row. ``reason``
    describes why a file or archive is invalid; if ``strict``, any invalid row fails the job.
    """
    outcome = when(isnull("image"), "undecodable").otherwise("scored")
    reason = decode_failure_reason()
    location = col("path")
    if "readable" in df.columns:
        outcome = when(is_member(), outcome).otherwise("archive")
        reason = when(is_member(), reason).when(~col("readable"), "unreadable")
        location = concat_ws(" in ", "path", "uri")
    if strict:
        error = raise_error(format_string("Cannot use %s: %s", location, reason))
        outcome = when(reason.isNull(), outcome).otherwise(error)
    decoded_df = decode_images(df).withColumns({"outcome": outcome, "reason": reason})
    return score_images(decoded_df.drop("content", "readable"), networks, batch_size)
