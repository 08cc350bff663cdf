"""NumPy transforms for a single image, given as a height x width x 3 ``uint8`` RGB array."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import lru_cache
from typing import Any, NamedTuple

import numpy as np

# Per-channel (RGB) ImageNet statistics, used to standardise ResNet-50 inputs.
IMAGENET_MEAN = (0.485, 0.456, 0.406)
IMAGENET_STD = (0.229, 0.224, 0.225)
# RGB-to-greyscale weights (ITU-R BT.601).
LUMA_WEIGHTS = np.float32([0.299, 0.587, 0.114])

_BAND_SIZE = 16
_MAX_EXACT_FLOAT32_INT = 1 << 24
# Convert to float in strips of about this many samples, with enough lines for an efficient matmul.
_STRIP_SAMPLES = 1 << 18
_STRIP_LINES = 32
# Filters for longer axes use more memory and are much cheaper to build than to apply.
_MAX_CACHED_FILTER_LENGTH = 512


class _Filter(NamedTuple):
    """Resampling weights that map the ``inputs`` along one axis to ``length`` outputs.

    Each band is a tuple of (output slice, input slice, weight matrix). ``totals`` holds the
    divisors that normalise weighted sums to 8-bit levels, or None if weights are pre-normalised.
    """

    inputs: slice
    length: int
    dtype: type
    bands: list[tuple[slice, slice, np.ndarray]]
    totals: np.ndarray | None

    def sums(self, lines: np.ndarray, out: np.ndarray) -> None:
        """Resample each column and write the raw weighted sums to ``out``."""
        for output_slice, input_slice, matrix in self.bands:
            np.matmul(matrix, lines[input_slice], out=out[output_slice])

    def levels(self, lines: np.ndarray, out: np.ndarray) -> None:
        """Resample each column and round half up to 8-bit levels."""
        self.sums(lines, out)
        if self.totals is None:
            np.rint(out, out=out)
        else:
            out += self.totals // 2
            out /= self.totals
            np.floor(out, out=out)


def _triangle_filter(
    old: int, new: int, antialias: bool, wanted: range, per_level: int | None
) -> _Filter:
    """Build a filter for the ``wanted`` outputs of an axis resized from ``old`` to ``new`` pixels.

    Distances are in units of ``1 / (2 * new)`` pixels so that they are integers. Weights are stored
    in bands, omitting the zeros far from the diagonal. ``per_level`` is the number of input units
    per 8-bit level; pass None to get unnormalised integer sums instead of levels.
    """
    support = 2 * (max(old, new) if antialias else new)
    src_centres = (2.0 * np.arange(old) + 1) * new
    dst_indices = np.arange(wanted.start, wanted.stop, _BAND_SIZE)[:, None] + np.arange(
        _BAND_SIZE
    )
    dst_centres = ((2.0 * np.minimum(dst_indices, wanted[-1]) + 1) * old).clip(
        src_centres[0], src_centres[-1]
    )
    src_starts = src_centres.searchsorted(dst_centres[:, 0] - support)
    width = int(
        (src_centres.searchsorted(dst_centres[:, -1] + support) - src_starts).max()
    )
    src_starts = np.minimum(src_starts, old - width)
    tap_centres = src_centres[src_starts[:, None, None] + np.arange(width)]
    distances = abs(tap_centres - dst_centres[..., None]).reshape(-1, width)[
        : len(wanted)
    ]
    weights = np.maximum(0, support - distances)
    totals = weights @ np.full((width, 1), float(per_level or 1))
    dtype = np.float32 if 256 * totals.max() < _MAX_EXACT_FLOAT32_INT else np.float64
    # A weighted mean is either a rounding tie or at least 1 / (2 * total) away from one. If float
    # error cannot close that gap, pre-normalise the weights and bias them so that ties round up.
    rounding_bias = (support // new + 4) * float(np.finfo(dtype).epsneg)
    if per_level and 1024 * totals.max() * rounding_bias < 1:
        matrix, totals = (weights * ((1 + rounding_bias) / totals)).astype(dtype), None
    else:
        matrix, totals = weights.astype(dtype), totals.astype(dtype)
    # Keep each input's weights contiguous so that matmul computes all outputs of a band at once.
    matrix = np.asfortranarray(matrix)
    bands = [
        (
            slice(start, start + _BAND_SIZE),
            slice(src_start, src_start + width),
            matrix[start : start + _BAND_SIZE],
        )
        for start, src_start in zip(
            range(0, len(wanted), _BAND_SIZE), (src_starts - src_starts[0]).tolist()
        )
    ]
    return _Filter(
        slice(src_starts[0], src_starts[-1] + width), len(wanted), dtype, bands, totals
    )


_cached_triangle_filter = lru_cache(maxsize=1024)(_triangle_filter)


def _get_filter(
    old: int,
    new: int,
    antialias: bool,
    wanted: range | None = None,
    per_level: int | None = 1,
) -> _Filter:
    is_cacheable = wanted is None and max(old, new) <= _MAX_CACHED_FILTER_LENGTH
    build_filter = _cached_triangle_filter if is_cacheable else _triangle_filter
    return build_filter(
        old, new, antialias and old > new, wanted or range(new), per_level
    )


def _iter_strips(n_lines: int, samples_per_line: int) -> Iterator[slice]:
    step = max(_STRIP_LINES, _STRIP_SAMPLES // samples_per_line)
    return (slice(start, start + step) for start in range(0, n_lines, step))


def _resample(
    pixels: np.ndarray, x_filter: _Filter, y_filter: _Filter, round_twice: bool
) -> np.ndarray:
    """Resample horizontally, then vertically.

    Results match exact arithmetic, so they are identical on every machine. Each row is stored in
    planar channel order, which is how downstream steps read it.
    """
    rows = pixels[y_filter.inputs, x_filter.inputs].transpose(0, 2, 1)
    height = y_filter.length
    n_channels = pixels.shape[2]
    width = x_filter.length
    first_pass = x_filter.levels if round_twice else x_filter.sums
    intermediate = np.empty((len(rows), n_channels * width), x_filter.dtype)
    for strip in _iter_strips(len(rows), rows[0].size):
        lines = rows[strip].astype(x_filter.dtype, order="C").reshape(-1, rows.shape[2])
        first_pass(lines.T, out=intermediate[strip].reshape(-1, width).T)
    result = np.empty((height, n_channels * width), np.uint8)
    for strip in _iter_strips(n_channels * width, max(height, len(rows))):
        levels = np.empty(result[:, strip].shape, y_filter.dtype)
        y_filter.levels(
            intermediate[:, strip].astype(y_filter.dtype, copy=False), out=levels
        )
        result[:, strip] = levels
    return result.reshape(height, n_channels, width).transpose(0, 2, 1)


def resize_antialias(
    pixels: np.ndarray, height: int, width: int, box: Mapping[str, int] | None = None
) -> np.ndarray:
    """Resize with a triangle filter whose support scales with the downsampling factor.

    The horizontal pass runs first, and each pass rounds to 8 bits. If ``box`` is given, only that
    region of the output is computed.
    """
    rows = box and range(box["top"], box["top"] + box["height"])
    columns = box and range(box["left"], box["left"] + box["width"])
    x_filter = _get_filter(pixels.shape[1], width, antialias=True, wanted=columns)
    y_filter = _get_filter(pixels.shape[0], height, antialias=True, wanted=rows)
    return _resample(pixels, x_filter, y_filter, round_twice=True)


def resize_bilinear(pixels: np.ndarray, height: int, width: int) -> np.ndarray:
    """Resize with bilinear interpolation, rounding to 8 bits once at the end."""
    x_filter = _get_filter(pixels.shape[1], width, antialias=False, per_level=None)
    y_filter = _get_filter(
        pixels.shape[0], height, antialias=False, per_level=2 * width
    )
    return _resample(pixels, x_filter, y_filter, round_twice=False)


def crop(pixels: np.ndarray, box: Mapping[str, int]) -> np.ndarray:
    """Crop to a box given by ``top``, ``left``, ``height`` and ``width``."""
    top, left = box["top"], box["left"]
    return pixels[top : top + box["height"], left : left + box["width"]]


def mirror(pixels: np.ndarray, flipped: bool = True) -> np.ndarray:
    """Flip the image horizontally if ``flipped`` is true."""
    return pixels[:, ::-1] if flipped else pixels


def _rotate_hue(planes: np.ndarray, turns: float) -> np.ndarray:
    """Rotate the hue without converting to HSV.

    Multiples of 120 degrees only permute the channels. Over the remainder (at most 60 degrees),
    each channel follows a single linear ramp clamped to the pixel's minimum and maximum; the other
    two channels determine the sign of its slope.
    """
    thirds = round(3 * turns)
    sixths = 6 * turns - 2 * thirds
    direction = 1 if sixths >= 0 else -1
    low, high = planes.min(axis=0), planes.max(axis=0)
    midpoint = (high + low) * 0.5
    offset = (high - low) * (0.5 - abs(sixths))
    apply_offset = np.add if abs(sixths) <= 0.5 else np.subtract
    rotated = np.empty_like(planes)
    for channel in range(3):
        current, following, preceding = (
            planes[(channel + step * direction) % 3] for step in range(3)
        )
        ramp = rotated[(channel + thirds) % 3]
        np.subtract(following, preceding, out=ramp)
        apply_offset(midpoint, np.copysign(offset, ramp, out=ramp), out=ramp)
        ramp += current
        ramp -= following
        np.minimum(np.maximum(ramp, low, out=ramp), high, out=ramp)
    return rotated


def jitter(pixels: np.ndarray, change: Mapping[str, Any]) -> np.ndarray:
    """Adjust brightness (b), contrast (c), saturation (s) and hue (h) in ``step_order``."""
    planes = channels_first(pixels).astype(np.float32, order="C").reshape(3, -1)
    for step in change["step_order"]:
        if step == "h":
            planes = _rotate_hue(planes, change["hue"])
            continue
        if step == "b":
            planes *= change["brightness"]
        else:
            factor = change["contrast" if step == "c" else "saturation"]
            luma = LUMA_WEIGHTS @ (planes.mean(axis=1) if step == "c" else planes)
            planes *= factor
            planes += (1 - factor) * luma
        planes.clip(0, 255, out=planes)
    levels = np.rint(planes, out=planes).astype(np.uint8)
    return levels.T.reshape(pixels.shape)


def scale(pixels: np.ndarray, dtype: type = np.float32) -> np.ndarray:
    """Scale 8-bit pixel values to floats in [0, 1]."""
    values = pixels.astype(dtype, order="C")
    values /= 255
    return values


def unscale(values: np.ndarray) -> np.ndarray:
    """Invert :func:`scale`. All 256 levels round-trip exactly despite the truncating cast."""
    return (values * np.float32(255)).astype(np.uint8)


def channels_first(values: np.ndarray) -> np.ndarray:
    """Transpose from HWC (height, width, channel) to CHW order."""
    return values.transpose(2, 0, 1)


def to_interleaved(pixels: np.ndarray) -> np.ndarray:
    """Return the image as a C-contiguous HWC array, copying only if needed."""
    if pixels.flags.c_contiguous:
        return pixels
    interleaved = np.empty(pixels.shape, pixels.dtype)
    for plane, values in zip(channels_first(interleaved), channels_first(pixels)):
        plane[...] = values
    return interleaved


def standardize(
    planes: np.ndarray,
    mean: Sequence[float] = IMAGENET_MEAN,
    std: Sequence[float] = IMAGENET_STD,
) -> np.ndarray:
    """Subtract ``mean`` from each channel of a CHW tensor and divide by ``std``."""
    centred = np.subtract(planes, np.float32(mean)[:, None, None], order="C")
    centred /= np.float32(std)[:, None, None]
    return centred
