"""Deterministic random sampling, computed in the JVM from a hash of seed, epoch and row key.

Unlike ``rand()``, the results are independent of row order, partitioning and task retries.
"""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    exp,
    floor,
    get,
    least,
    lit,
    sequence,
    shiftright,
    shiftrightunsigned,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

DEFAULT_SEED = 123

_CROP_ATTEMPTS = 10
_JITTER_ORDERS = ["".join(order) for order in itertools.permutations("bcsh")]


@dataclass(frozen=True, eq=False)
class RowRandomizer:
    """Per-row random number generator for one epoch. Each named stream is independent."""

    key: Column | str
    seed: int = DEFAULT_SEED
    epoch: Column | int = 1

    def bits(self, stream: str, attempt: Column | int = 0) -> Column:
        """Return 64 random bits, usable as a sort key for shuffling rows."""
        counters = (
            lit(value).cast("long") for value in (self.seed, self.epoch, attempt)
        )
        return xxhash64(lit(stream), *counters, self.key)

    def uniform(
        self,
        stream: str,
        low: float = 0.0,
        high: float = 1.0,
        attempt: Column | int = 0,
    ) -> Column:
        """Sample a float uniformly from ``[low, high)``."""
        fraction = shiftrightunsigned(self.bits(stream, attempt), 11) / 2.0**53
        return low + (high - low) * fraction

    def below(self, stream: str, high: Column | int) -> Column:
        """Sample an integer uniformly from ``[0, high)``."""
        return floor(self.uniform(stream) * high).cast("int")

    def flip(self, probability: float = 0.5) -> Column:
        """Sample whether to flip the image horizontally."""
        return self.uniform("flip") < probability

    def crop_box(
        self,
        height: Column,
        width: Column,
        area_range: tuple[float, float] = (0.8, 1.0),
        ratio_range: tuple[float, float] = (3 / 4, 4 / 3),
    ) -> Column:
        """Sample a crop as a struct of ``top``, ``left``, ``height``, ``width`` and ``fallback``.

        Candidates have a uniform area fraction and a log-uniform aspect ratio (width / height).
        The first that fits is positioned at random. If none fits, fall back to a center crop at
        the nearest allowed aspect ratio.
        """

        def build_size(box_height: Column, box_width: Column, fallback: bool) -> Column:
            return struct(
                floor(box_height + 0.5).cast("int").alias("height"),
                floor(box_width + 0.5).cast("int").alias("width"),
                lit(fallback).alias("fallback"),
            )

        def sample_size(index: Column) -> Column:
            area = (
                self.uniform("crop_area", *area_range, attempt=index) * height * width
            )
            ratio = exp(
                self.uniform("crop_ratio", *map(math.log, ratio_range), attempt=index)
            )
            return build_size(sqrt(area / ratio), sqrt(area * ratio), fallback=False)

        def fits_image(box: Column) -> Column:
            return box["height"].between(1, height) & box["width"].between(1, width)

        def position_box(box: Column) -> Column:
            def sample_offset(name: str, max_offset: Column) -> Column:
                offset = self.below(f"crop_{name}", max_offset + 1)
                return (
                    when(box["fallback"], shiftright(max_offset, 1))
                    .otherwise(offset)
                    .alias(name)
                )

            return struct(
                sample_offset("top", height - box["height"]),
                sample_offset("left", width - box["width"]),
                *(box[name].alias(name) for name in ("height", "width", "fallback")),
            )

        candidates = F.filter(
            transform(sequence(lit(1), lit(_CROP_ATTEMPTS)), sample_size), fits_image
        )
        center_crop = build_size(
            least(height, width / ratio_range[0]),
            least(width, height * ratio_range[1]),
            True,
        )
        selected = F.slice(array_append(candidates, center_crop), 1, 1)
        return transform(selected, position_box)[0]

    def colour_change(
        self,
        brightness: float = 0.2,
        contrast: float = 0.2,
        saturation: float = 0.2,
        hue: float = 0.1,
    ) -> Column:
        """Sample color jitter parameters.

        Returns a struct of brightness, contrast and saturation factors centered on 1, a hue shift
        as a fraction of a full rotation, and the order in which to apply them.
        """
        deltas = {
            "brightness": brightness,
            "contrast": contrast,
            "saturation": saturation,
        }
        factors = (
            self.uniform(name, 1 - delta, 1 + delta).alias(name)
            for name, delta in deltas.items()
        )
        order = get(lit(_JITTER_ORDERS), self.below("step_order", len(_JITTER_ORDERS)))
        hue_shift = self.uniform("hue", -hue, hue)
        return struct(*factors, hue_shift.alias("hue"), order.alias("step_order"))
