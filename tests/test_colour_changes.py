"""Tests that colour jitter returns planar output and applies any hue shift correctly."""

import itertools

import numpy as np
import pytest
from pyspark.sql import Row

from imageframe.functions import pixels
from tests import brute_force as brute
from tests.builders import make_noise_image

COLOUR_JITTER_PARAMS = {
    "brightness": 1.1,
    "contrast": 0.9,
    "saturation": 1.2,
    "hue": 0.07,
    "step_order": "bchs",
}


def test_jittered_image_is_contiguous_in_channels_first_layout():
    assert pixels.channels_first(
        pixels.jitter(make_noise_image(1), COLOUR_JITTER_PARAMS)
    ).flags.c_contiguous


@pytest.mark.parametrize(
    "turns", [-1.1, -0.5, -1 / 6, -0.1, -0.03, 0, 1 / 12, 0.1, 1 / 3, 0.45]
)
def test_hue_shift_matches_reference_for_equal_or_close_channels(turns):
    colours = np.uint8([list(itertools.product([0, 1, 90, 128, 254, 255], repeat=3))])
    params = COLOUR_JITTER_PARAMS | {"hue": turns, "step_order": "h"}
    assert (
        abs(pixels.jitter(colours, params) - brute.jitter(colours, Row(**params))).max()
        < 0.501
    )
