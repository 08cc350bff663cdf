"""Preprocessing presets that convert an image to a model input tensor."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from imageframe.functions import pixels

INPUT_SIZE = 224


class Preset(NamedTuple):
    """Resize to a square, scale to [0, 1], transpose to CHW and optionally standardise."""

    resize: Callable[[np.ndarray, int, int], np.ndarray]
    standardized: bool

    def tensor(self, resized: np.ndarray) -> np.ndarray:
        """Build the model input tensor from the output of ``resize``."""
        planes = pixels.scale(pixels.channels_first(resized))
        return pixels.standardize(planes) if self.standardized else planes


PRESETS = {
    "serve_cnn": Preset(pixels.resize_bilinear, standardized=False),
    "serve_resnet": Preset(pixels.resize_bilinear, standardized=True),
    "eval": Preset(pixels.resize_antialias, standardized=False),
}
# Both training jobs use this preset for validation and save it with their checkpoints.
TRAINING_PRESET = "eval"


def get_preset(name: str) -> Preset:
    """Return the named preset, or raise a ``ValueError`` listing the valid names."""
    if name not in PRESETS:
        raise ValueError(f"Unknown preset {name!r}; choose from {', '.join(PRESETS)}")
    return PRESETS[name]
