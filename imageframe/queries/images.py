"""Queries for image decoding, resizing, tensor conversion and augmentation.

The operators return full images and tensors. These queries summarise them as dimensions, checksums
and sums, which is enough to verify that preprocessing is consistent across runs and machines.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from functools import lru_cache

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, get, isnotnull, lit, posexplode_outer, sha2, when

from imageframe.functions import images, pixels
from imageframe.functions.arrays import array_udf
from imageframe.functions.codec import image_format
from imageframe.functions.draws import RowRandomizer
from imageframe.functions.presets import PRESETS
from imageframe.operators import augmentation, decoding
from imageframe.queries import inputs

_EPOCHS = 5
_IMAGE_FIELDS = "height int, width int, pixel_sha256 string"
_TENSOR_FIELDS = (
    "shape string, n_values bigint, min_value double, max_value double, value_sum double, "
    "weighted_sum double"
)
_INPUT_FIELDS = f"{_IMAGE_FIELDS}, {_TENSOR_FIELDS}"
_COLOURS = ("mean_red", "mean_green", "mean_blue")
_COLOUR_FIELDS = ", ".join(f"{name} double" for name in _COLOURS)


def _describe_image(picture: np.ndarray) -> dict:
    checksum = hashlib.sha256(np.ascontiguousarray(picture)).hexdigest()
    return {
        "height": picture.shape[0],
        "width": picture.shape[1],
        "pixel_sha256": checksum,
    }


@lru_cache(maxsize=1)
def _positions(n_values: int) -> np.ndarray:
    return np.arange(1.0, n_values + 1)


def _describe_tensor(tensor: np.ndarray) -> dict:
    """Summarise a tensor. ``weighted_sum`` weights magnitudes by position to detect reordering."""
    values = tensor.ravel().astype(np.float64)
    return {
        "shape": "x".join(map(str, tensor.shape)),
        "n_values": len(values),
        "min_value": float(tensor.min()),
        "max_value": float(tensor.max()),
        "value_sum": values.sum(),
        "weighted_sum": _positions(len(values)) @ np.abs(values, out=values),
    }


def _describe_input(prepared: dict) -> dict:
    return _describe_image(prepared["resized"]) | _describe_tensor(prepared["tensor"])


def _mean_colour(picture: np.ndarray) -> dict:
    return {name: picture[..., channel].mean() for channel, name in enumerate(_COLOURS)}


def _describe_round_trip(tensor: np.ndarray) -> dict:
    return _describe_image(pixels.unscale(tensor)) | _describe_tensor(tensor)


def _describe_resized(prepared: dict) -> dict:
    return _describe_image(prepared["resized"])


def _left_half_mean_colour(prepared: dict) -> dict:
    """Compute channel means over the left half only, so that horizontal flips are detectable."""
    tensor = prepared["tensor"]
    left_half = tensor[..., : tensor.shape[2] // 2]
    return dict(zip(_COLOURS, left_half.mean(axis=(1, 2), dtype=np.float64)))


def _with_stats(
    df: DataFrame, stats_fn: Callable, fields: str, column: Column | str
) -> DataFrame:
    """Add the fields returned by ``stats_fn``, which runs in the worker computing ``column``."""
    stats_df = df.withColumn("facts", array_udf(stats_fn, fields)(column))
    return stats_df.select(*df.columns, "facts.*")


def _explode_with_stats(
    df: DataFrame, stats_fn: Callable, fields: str, column: Column | str
) -> DataFrame:
    """Like :func:`_with_stats`, but explode an array into rows with a zero-based ``position``."""

    def compute_element_stats(elements: list) -> list[dict]:
        return list(map(stats_fn, elements))

    stats_df = df.withColumn(
        "listed", array_udf(compute_element_stats, f"array<struct<{fields}>>")(column)
    )
    # With a non-outer explode, Catalyst would add a filter that evaluates the Python UDF twice.
    exploded = posexplode_outer("listed").alias("position", "facts")
    return stats_df.select("*", exploded).select("*", "facts.*")


def _with_image_stats(df: DataFrame) -> DataFrame:
    return _with_stats(df, _describe_image, _IMAGE_FIELDS, "image").drop("image")


def _with_tensor_stats(df: DataFrame, tensor: Column | str) -> DataFrame:
    return _with_stats(df, _describe_tensor, _TENSOR_FIELDS, tensor)


def _transformed_frames(
    spark: SparkSession, data_dir: str, *steps: images.TransformStep
) -> DataFrame:
    frames_df = inputs.read_valid_frames(spark, data_dir)
    return _with_image_stats(augmentation.transform_images(frames_df, *steps))


def _crop_box() -> list[Column]:
    names = ("top", "left", "height", "width")
    return [col("crop")[name].alias(f"crop_{name}") for name in names]


def decode_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's format, dimensions and pixel checksum, or nulls if decoding fails."""
    return decoding.decode_images(inputs.image_files(spark, data_dir)).select(
        "path",
        when(isnotnull("image"), image_format("content")).alias("format"),
        "image.height",
        "image.width",
        sha2("image.rgb", 256).alias("pixel_sha256"),
    )


def drop_undecodable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the undecodable files that every job would reject, with the rejection reason."""
    _, rejected_df = decoding.drop_undecodable(inputs.image_files(spark, data_dir))
    return rejected_df.select("path", "dataset", "reason")


def to_rgb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert greyscale, BGR and BGRA frames to RGB."""
    frames_df = inputs.read_valid_frames(spark, data_dir)
    return _with_image_stats(frames_df.withColumn("image", images.to_rgb("image")))


TO_RGB_SQL = r"""
    SELECT frame_id, image.height, image.width,
           sha256(unhex(CASE image.n_channels
               WHEN 1 THEN regexp_replace(hex(image.data), '(..)', '\1\1\1', 'g')
               WHEN 3 THEN regexp_replace(hex(image.data), '(..)(..)(..)', '\3\2\1', 'g')
               ELSE regexp_replace(hex(image.data), '(..)(..)(..)..', '\3\2\1', 'g')
           END)) AS pixel_sha256
    FROM pixel_frames
    WHERE image.height > 0 AND image.width > 0 AND image.n_channels IN (1, 3, 4)
          AND octet_length(image.data) = image.height::BIGINT * image.width * image.n_channels
"""


def resize_bilinear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resize frames to 224 x 224 without antialiasing, as in serving."""
    return _transformed_frames(spark, data_dir, images.resize(antialias=False))


def resize_antialias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resize frames to 224 x 224 with antialiasing, as in training and labelling."""
    return _transformed_frames(spark, data_dir, images.resize())


def resize_shorter_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resize frames so the shorter side is 256 pixels, preserving the aspect ratio."""
    return _transformed_frames(spark, data_dir, images.resize_shorter_side())


def scale_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale frames to floats in [0, 1] and return statistics and a round-trip pixel checksum."""
    frames_df = inputs.read_valid_frames(spark, data_dir)
    scaled = images.scale_pixels("image")
    return _with_stats(frames_df, _describe_round_trip, _INPUT_FIELDS, scaled).select(
        "frame_id",
        "n_values",
        "min_value",
        "max_value",
        (col("value_sum") / col("n_values")).alias("mean_value"),
        col("pixel_sha256").alias("restored_sha256"),
    )


def to_chw_tensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert frames to the channel-first (CHW) tensors that the networks expect."""
    stats_df = _with_tensor_stats(
        inputs.read_valid_frames(spark, data_dir), images.to_chw_tensor("image")
    )
    return stats_df.select("frame_id", "shape", "value_sum", "weighted_sum")


def normalize_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise frames per channel, as in ResNet-50 serving."""
    tensor = images.normalize_channels(images.to_chw_tensor("image"))
    stats_df = _with_tensor_stats(inputs.read_valid_frames(spark, data_dir), tensor)
    return stats_df.select("frame_id", "min_value", "max_value", "weighted_sum")


def preprocess_presets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preprocess every decodable file into a network input with each of the three presets."""
    images_df = inputs.read_decoded_images(spark, data_dir)
    preprocessed = images.preprocess_each("image", list(PRESETS))
    stats_df = _explode_with_stats(
        images_df, _describe_input, _INPUT_FIELDS, preprocessed
    )
    preset = get(lit(list(PRESETS)), "position").alias("preset")
    checksum = col("pixel_sha256").alias("resized_sha256")
    return stats_df.select(
        "path", preset, checksum, "min_value", "max_value", "weighted_sum"
    )


def random_resized_crop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the first epoch's random crop to each frame and resize it to 224 x 224."""
    cropped_df = augmentation.random_resized_crop(
        inputs.read_valid_frames(spark, data_dir), RowRandomizer("frame_id")
    )
    stats_df = _with_image_stats(cropped_df)
    return stats_df.select("frame_id", *_crop_box(), "crop.fallback", "pixel_sha256")


def random_hflip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the first epoch's random horizontal flip to each frame."""
    flipped_df = augmentation.random_hflip(
        inputs.read_valid_frames(spark, data_dir), RowRandomizer("frame_id")
    )
    stats_df = _with_image_stats(flipped_df)
    return stats_df.select("frame_id", "height", "width", "flipped", "pixel_sha256")


def color_jitter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each frame's first-epoch colour jitter parameters and the resulting channel means."""
    jittered_df = augmentation.color_jitter(
        inputs.read_valid_frames(spark, data_dir), RowRandomizer("frame_id")
    )
    stats_df = _with_stats(jittered_df, _mean_colour, _COLOUR_FIELDS, "image")
    return stats_df.select("frame_id", "jitter.*", *_COLOURS)


def _describe_augmented_epochs(
    labelled_df: DataFrame, augment: Callable, stats_fn: Callable, fields: str
) -> DataFrame:
    decoded_df = decoding.decode_images(labelled_df, "drop").select(
        "path", "label", "image"
    )
    stats_df = _explode_with_stats(
        augment(decoded_df, RowRandomizer("path"), _EPOCHS), stats_fn, fields, "inputs"
    )
    stats_df = stats_df.withColumns(
        {"epoch": col("position") + 1, "choice": get("choices", "position")}
    )
    return stats_df.select("path", "epoch", "label", "choice.*", "facts.*")


def augment_cnn_epochs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each image's CNN training inputs and augmentation parameters for five epochs."""
    labelled_df = inputs.read_flat_training_files(spark, data_dir)
    stats_df = _describe_augmented_epochs(
        labelled_df,
        augmentation.cnn_epoch_inputs,
        _left_half_mean_colour,
        _COLOUR_FIELDS,
    )
    return stats_df.select(
        "path", "epoch", "label", *_crop_box(), "flipped", "jitter.*", *_COLOURS
    )


def augment_head_epochs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each image's augmented inputs for five epochs of classifier head training."""
    labelled_df = inputs.read_labelled_tree_files(spark, data_dir)
    stats_df = _describe_augmented_epochs(
        labelled_df, augmentation.head_epoch_inputs, _describe_resized, _IMAGE_FIELDS
    )
    return stats_df.select("path", "epoch", "label", "flipped", "pixel_sha256")


def _pad_to_square(picture: np.ndarray) -> np.ndarray:
    """Centre an image on a black square so that resizing preserves its aspect ratio."""
    padding = [max(picture.shape[:2]) - length for length in picture.shape[:2]]
    return np.pad(picture, [*((n // 2, n - n // 2) for n in padding), (0, 0)])


def apply_user_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chain a user-defined transform (here, padding to a square) with the built-in resize."""
    images_df = inputs.read_decoded_images(spark, data_dir)
    letterboxed_df = augmentation.transform_images(
        images_df, _pad_to_square, images.resize()
    )
    return _with_image_stats(letterboxed_df)
