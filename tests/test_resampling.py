"""Tests for resize memory usage, filter caching and exact rounding."""

import numpy as np
import pytest

from imageframe.functions import pixels
from tests import brute_force as brute
from tests.builders import make_noise_image
from tests.memory import measure_peak_bytes

METHODS = ["resize_bilinear", "resize_antialias"]


@pytest.mark.parametrize("name", METHODS)
def test_resize_avoids_full_float_copy_of_large_image(name):
    image = np.full((2000, 2000, 3), 200, np.uint8)
    assert measure_peak_bytes(getattr(pixels, name), image, 12, 12) < image.nbytes


def test_filters_for_common_sizes_are_cached():
    images = [make_noise_image(side, side, 1) for side in range(100, 500)]
    pixels._cached_triangle_filter.cache_clear()
    for image in images * 2:
        pixels.resize_antialias(image, 224, 224)
    assert pixels._cached_triangle_filter.cache_info().misses == len(images) + 1


@pytest.mark.parametrize("side", [100, 400, 1400])
def test_filter_weights_are_contiguous_per_input_pixel(side):
    bands = pixels._get_filter(side, 224, antialias=True).bands
    assert all(matrix[:, 0].flags.c_contiguous for _, _, matrix in bands)


@pytest.mark.parametrize("name", METHODS)
@pytest.mark.parametrize("side", [56, 112, 223, 256, 336, 420, 448, 500, 896])
def test_bright_pixels_round_exactly_at_and_near_ties(name, side):
    image = make_noise_image(side, side, side) | 0xE0
    resized = getattr(pixels, name)(image, 224, 224)
    np.testing.assert_array_equal(resized, getattr(brute, name)(image))
