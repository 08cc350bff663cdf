"""Column functions for image transforms and preprocessing.

Each accepts an RGB image column, or a column of raw frames validated by :func:`valid_frame`, and
propagates nulls.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import call_function, col, least, length, lit, struct, when
from pyspark.sql.types import ArrayType, StructType

from imageframe.functions import pixels
from imageframe.functions.arrays import IMAGE_SCHEMA, TENSOR_SCHEMA, array_udf
from imageframe.functions.presets import INPUT_SIZE, get_preset

SHORTER_SIDE = 256
PREPROCESSED_SCHEMA = (
    StructType().add("resized", IMAGE_SCHEMA).add("tensor", TENSOR_SCHEMA)
)


class TransformStep(NamedTuple):
    """An image transform function and the columns that supply its extra arguments."""

    function: Callable[..., np.ndarray]
    arguments: Sequence[Column] = ()


def valid_frame(frame: Column | str, channels: str = "n_channels") -> Column:
    """Return a grayscale, BGR or BGRA frame if its shape matches its byte length, otherwise null.

    Pass ``channels="nChannels"`` for rows from Spark's built-in ``image`` data source.
    """
    frame = col(frame) if isinstance(frame, str) else frame
    height, width, n_channels, data = (
        frame[name] for name in ("height", "width", channels, "data")
    )
    is_complete = length(data) == height.cast("double") * width * n_channels
    fields = {"height": height, "width": width, "n_channels": n_channels, "data": data}
    return when(
        (height > 0) & (width > 0) & n_channels.isin(1, 3, 4) & is_complete,
        struct(*(value.alias(name) for name, value in fields.items())),
    )


def _as_image_array(result: object) -> np.ndarray:
    array = np.asarray(result)
    if array.dtype != np.uint8 or array.shape[2:] != (3,) or array.size == 0:
        raise ValueError(
            f"A step must return height x width x 3 uint8 samples, not {array.dtype} {array.shape}"
        )
    return array


def apply_steps(
    image: Column | str, *steps: TransformStep | Callable[[np.ndarray], np.ndarray]
) -> Column:
    """Apply transform steps in order, using a single Python call per image.

    A step can be any custom function that takes and returns a height x width x 3 ``uint8`` array.
    Custom functions receive a copy of the image, so they can safely modify it in place.
    """
    pipeline = _compose_steps(steps)
    return array_udf(pipeline.function, IMAGE_SCHEMA)(image, *pipeline.arguments)


def apply_variants(
    image: Column | str,
    shared_steps: Sequence[TransformStep],
    variants: Sequence[Sequence[TransformStep]],
) -> Column:
    """Apply ``shared_steps`` once, then apply each variant's steps to the result.

    Returns an array with one struct per variant: the ``resized`` image and its CHW ``tensor``.
    """
    shared = _compose_steps(shared_steps)
    branches = [_compose_steps(steps) for steps in variants]
    (shared_func, n_shared), *branch_specs = [
        (step.function, len(step.arguments)) for step in (shared, *branches)
    ]

    def generate_variants(picture, *args):
        picture = shared_func(picture, *args[:n_shared])
        args = args[n_shared:]
        results = []
        for func, n_args in branch_specs:
            variant = func(picture, *args[:n_args])
            args = args[n_args:]
            results.append({"resized": variant, "tensor": _to_chw_array(variant)})
        return results

    columns = [
        column for pipeline in (shared, *branches) for column in pipeline.arguments
    ]
    return array_udf(generate_variants, ArrayType(PREPROCESSED_SCHEMA))(image, *columns)


def _compose_steps(
    steps: Sequence[TransformStep | Callable[[np.ndarray], np.ndarray]],
) -> TransformStep:
    steps = [
        step if isinstance(step, TransformStep) else _with_input_copy(step)
        for step in steps
    ]
    step_specs = [(step.function, len(step.arguments)) for step in steps]

    def transform_image(picture, *args):
        for func, n_args in step_specs:
            picture = _as_image_array(func(picture, *args[:n_args]))
            args = args[n_args:]
        return picture

    return TransformStep(
        transform_image, [column for step in steps for column in step.arguments]
    )


def _with_input_copy(func: Callable[[np.ndarray], np.ndarray]) -> TransformStep:
    return TransformStep(lambda picture: func(picture.copy()))


def to_rgb(frame: Column | str) -> Column:
    """Convert a grayscale, BGR or BGRA frame to RGB, dropping alpha without blending."""
    return apply_steps(frame)


def resize(
    height: int = INPUT_SIZE, width: int = INPUT_SIZE, *, antialias: bool = True
) -> TransformStep:
    """Return a step that resizes to a fixed size, with optional antialiasing when downscaling."""
    resize_func = pixels.resize_antialias if antialias else pixels.resize_bilinear
    return TransformStep(lambda picture: resize_func(picture, height, width))


def size_by_shorter_side(
    image: Column, shorter_side: int = SHORTER_SIDE
) -> tuple[Column, Column]:
    """Compute the output height and width of :func:`resize_shorter_side` for an image."""
    dims = image["height"], image["width"]
    height, width = (
        call_function("div", dim.cast("long") * shorter_side, least(*dims)).cast("int")
        for dim in dims
    )
    return height, width


def resize_shorter_side(
    shorter_side: int = SHORTER_SIDE, box: Column | None = None
) -> TransformStep:
    """Return a step that scales the shorter side to ``shorter_side``, preserving aspect ratio.

    The longer side is rounded down. Passing ``box`` is equivalent to a subsequent :func:`crop`,
    but avoids upscaling the whole image when its aspect ratio is extreme.
    """

    def resize_keep_aspect(
        picture: np.ndarray, crop_box: dict | None = None
    ) -> np.ndarray:
        dims = picture.shape[:2]
        if crop_box and min(dims) == shorter_side:
            return pixels.crop(picture, crop_box)
        return pixels.resize_antialias(
            picture, *(shorter_side * dim // min(dims) for dim in dims), crop_box
        )

    return TransformStep(resize_keep_aspect, [] if box is None else [box])


def resize_before_crops(shorter_side: int, n_crops: int) -> TransformStep:
    """Return a step that resizes once for ``n_crops`` later :func:`resize_shorter_side` crops.

    This optimization does not change their output. It is skipped when the aspect ratio is so
    extreme that resizing each crop separately is cheaper.
    """
    resize_keep_aspect = resize_shorter_side(shorter_side).function

    def maybe_resize(picture: np.ndarray) -> np.ndarray:
        dims = picture.shape[:2]
        return (
            picture if max(dims) > n_crops * min(dims) else resize_keep_aspect(picture)
        )

    return TransformStep(maybe_resize)


def crop(box: Column) -> TransformStep:
    """Return a step that crops to a box from ``RowRandomizer.crop_box``."""
    return TransformStep(pixels.crop, [box])


def horizontal_flip(should_flip: Column) -> TransformStep:
    """Return a step that flips the image horizontally where ``should_flip`` is true."""
    return TransformStep(pixels.mirror, [should_flip])


def jitter(params: Column) -> TransformStep:
    """Return a step that applies color jitter parameters from ``RowRandomizer.colour_change``."""
    return TransformStep(pixels.jitter, [params])


def scale_pixels(image: Column | str) -> Column:
    """Convert an image to a height x width x 3 float tensor scaled to [0, 1]."""
    return array_udf(pixels.scale, TENSOR_SCHEMA)(image)


def restore_pixels(tensor: Column | str) -> Column:
    """Convert a scaled tensor back to an image; inverse of :func:`scale_pixels`."""
    return array_udf(pixels.unscale, IMAGE_SCHEMA)(tensor)


def _to_chw_array(picture: np.ndarray) -> np.ndarray:
    return pixels.scale(pixels.channels_first(picture))


def to_chw_tensor(image: Column | str) -> Column:
    """Convert an image to a [0, 1] float tensor in the 3 x height x width layout models expect."""
    return array_udf(_to_chw_array, TENSOR_SCHEMA)(image)


def normalize_channels(
    tensor: Column | str,
    mean: Sequence[float] = pixels.IMAGENET_MEAN,
    std: Sequence[float] = pixels.IMAGENET_STD,
) -> Column:
    """Normalize each channel of a CHW tensor as ``(value - mean) / std``."""

    def standardize(chw_array: np.ndarray) -> np.ndarray:
        return pixels.standardize(chw_array, mean, std)

    return array_udf(standardize, TENSOR_SCHEMA)(tensor)


def prepare_picture(
    picture: np.ndarray, preset: str, size: int
) -> dict[str, np.ndarray]:
    """Preprocess a single image; the per-row implementation of :func:`preprocess`."""
    config = get_preset(preset)
    resized = config.resize(picture, size, size)
    return {"resized": resized, "tensor": config.tensor(resized)}


def preprocess(
    image: Column | str, preset: Column | str, size: int = INPUT_SIZE
) -> Column:
    """Apply a preset and return a struct of the ``resized`` image and the model input ``tensor``.

    ``preset`` is a preset name or a column of preset names.
    """
    return array_udf(prepare_picture, PREPROCESSED_SCHEMA)(
        image, lit(preset), lit(size)
    )


def preprocess_each(
    image: Column | str, presets: Sequence[str], size: int = INPUT_SIZE
) -> Column:
    """Return an array of :func:`preprocess` results, one per preset, resizing once per method."""
    configs = [get_preset(preset) for preset in presets]

    def apply_presets(picture: np.ndarray) -> list[dict[str, np.ndarray]]:
        resized_by_method = {
            method: method(picture, size, size)
            for method in {config.resize for config in configs}
        }
        pairs = ((config, resized_by_method[config.resize]) for config in configs)
        return [
            {"resized": resized, "tensor": config.tensor(resized)}
            for config, resized in pairs
        ]

    return array_udf(apply_presets, ArrayType(PREPROCESSED_SCHEMA))(image)
