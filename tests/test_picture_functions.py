"""Tests for pixel operations, image column functions and random augmentation parameters."""

import colorsys
import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql import Row
from pyspark.sql.functions import lit, rand

from imageframe.functions import images, pixels
from imageframe.functions.draws import RowRandomizer
from imageframe.operators.decoding import decode_images, filter_valid_frames
from tests import brute_force as brute
from tests.builders import make_files_df, make_noise_image, encode_png, write_files

SIDES = st.integers(1, 80)
HUE_SHIFTS = st.floats(-0.5, 0.5)
PICTURES = arrays(np.uint8, st.tuples(SIDES, SIDES, st.just(3)))


def make_grey_row(*levels):
    return np.uint8(levels)[None, :, None].repeat(3, axis=2)


def as_array(struct):
    if "rgb" in struct:
        return np.frombuffer(struct.rgb, np.uint8).reshape(
            struct.height, struct.width, 3
        )
    return np.reshape(struct.data, struct.shape)


@pytest.fixture
def one_picture(spark):
    return decode_images(
        make_files_df(spark, {"a.png": encode_png(make_noise_image(1))})
    )


def test_resize_matches_hand_computed_values():
    assert pixels.resize_bilinear(make_grey_row(0, 100), 1, 4)[0, :, 0].tolist() == [
        0,
        25,
        75,
        100,
    ]
    assert pixels.resize_bilinear(make_grey_row(0, 0, 0, 200), 1, 1)[0, 0, 0] == 0
    assert pixels.resize_antialias(make_grey_row(0, 0, 0, 200), 1, 1)[0, 0, 0] == 42
    for resize in (pixels.resize_bilinear, pixels.resize_antialias):
        assert resize(make_grey_row(2, 3), 1, 1)[0, 0, 0] == 3


@given(PICTURES, SIDES, SIDES)
def test_resize_matches_brute_force(image, height, width):
    for name in ("resize_bilinear", "resize_antialias"):
        resized = getattr(pixels, name)(image, height, width)
        np.testing.assert_array_equal(
            resized, getattr(brute, name)(image, height, width)
        )
        np.testing.assert_array_equal(
            getattr(pixels, name)(resized, height, width), resized
        )


def test_resize_is_exact_when_sums_exceed_float32_precision():
    wide_image = make_noise_image(2, 40, 9000) | 0xF0
    for name in ("resize_bilinear", "resize_antialias"):
        resized = getattr(pixels, name)(wide_image, 224, 224)
        np.testing.assert_array_equal(resized, getattr(brute, name)(wide_image))


def test_scale_round_trip_is_lossless():
    levels = make_grey_row(*range(256))
    np.testing.assert_array_equal(pixels.unscale(pixels.scale(levels)), levels)


@given(
    PICTURES, st.permutations("bcsh"), st.tuples(*[st.floats(0.8, 1.2)] * 3), HUE_SHIFTS
)
def test_jitter_matches_brute_force(image, order, factors, hue):
    params = dict(
        zip(("brightness", "contrast", "saturation"), factors),
        hue=hue,
        step_order=order,
    )
    assert (
        abs(pixels.jitter(image, params) - brute.jitter(image, Row(**params))).max()
        < 0.51
    )


@given(st.tuples(*[st.integers(0, 255)] * 3), HUE_SHIFTS)
def test_hue_shift_matches_hsv_rotation(colour, hue_shift):
    hue, saturation, value = colorsys.rgb_to_hsv(*colour)
    shifted = pixels.jitter(np.uint8([[colour]]), {"step_order": "h", "hue": hue_shift})
    expected = colorsys.hsv_to_rgb((hue + hue_shift) % 1, saturation, value)
    assert shifted[0, 0].tolist() == pytest.approx(expected, abs=0.51)


def test_tensor_columns_have_expected_values_and_layout(one_picture):
    chw_col = images.to_chw_tensor("image")
    scaled, chw, normalized, preprocessed = one_picture.select(
        images.scale_pixels("image"),
        chw_col,
        images.normalize_channels(chw_col, mean=(0, 0.5, 1), std=(1, 2, 4)),
        images.preprocess("image", "serve_resnet", size=6),
    ).first()
    expected = make_noise_image(1) / 255
    np.testing.assert_allclose(as_array(scaled), expected, rtol=1e-6)
    np.testing.assert_allclose(as_array(chw), expected.transpose(2, 0, 1), rtol=1e-6)
    expected_normalized = (expected - [0, 0.5, 1]) / [1, 2, 4]
    np.testing.assert_allclose(
        as_array(normalized), expected_normalized.transpose(2, 0, 1), atol=1e-6
    )
    np.testing.assert_array_equal(
        as_array(preprocessed.resized), brute.resize_bilinear(make_noise_image(1), 6, 6)
    )
    expected_tensor = brute.preprocess(make_noise_image(1), "serve_resnet", 6)
    np.testing.assert_allclose(
        as_array(preprocessed.tensor), expected_tensor, atol=1e-5
    )


def test_column_functions_propagate_nulls(spark):
    df = decode_images(
        make_files_df(
            spark, {"a": None, "b": encode_png(make_noise_image(1)), "c": b""}
        )
    ).coalesce(1)
    result_cols = [
        images.to_rgb("image"),
        images.restore_pixels(images.scale_pixels("image")),
        images.preprocess("image", "eval", size=2),
    ]
    for path, *values in df.select("path", *result_cols).collect():
        assert [value is None for value in values] == [path != "b"] * 3


def test_accepts_frames_from_spark_image_source(spark, tmp_path):
    folder = write_files(
        tmp_path, {"a.png": encode_png(make_noise_image(1)), "b.png": b"made-up junk"}
    )
    frames_df = filter_valid_frames(spark.read.format("image").load(folder))
    ((image,),) = frames_df.select(images.to_rgb("image")).collect()
    np.testing.assert_array_equal(as_array(image), make_noise_image(1))


def sample_augmentation_params(df, **settings):
    randomizer = RowRandomizer("id", **settings)
    box = randomizer.crop_box(lit(300), lit(340))
    jitter = randomizer.colour_change()
    params_df = df.select(
        "id", randomizer.flip().alias("flip"), box.alias("b"), jitter.alias("c")
    )
    return (
        params_df.select("id", "flip", "b.*", "c.*")
        .toPandas()
        .set_index("id")
        .sort_index()
    )


def test_augmentation_params_depend_only_on_seed_epoch_and_key(spark):
    baseline = sample_augmentation_params(spark.range(2000))
    assert baseline.equals(
        sample_augmentation_params(
            spark.range(2000).repartition(5).sortWithinPartitions(rand())
        )
    )
    for overrides in ({"seed": 7}, {"epoch": 2}):
        assert (
            0.45
            < (
                baseline.flip
                == sample_augmentation_params(spark.range(2000), **overrides).flip
            ).mean()
            < 0.55
        )


def test_augmentation_params_follow_expected_distributions(spark):
    params = sample_augmentation_params(spark.range(12_000))
    tolerance = 5 / math.sqrt(12 * len(params))
    ranges = dict.fromkeys(["brightness", "contrast", "saturation"], (0.8, 1.2))
    ranges["hue"] = -0.1, 0.1
    for name, (low, high) in ranges.items():
        normalized = (params[name] - low) / (high - low)
        assert 0 <= normalized.min() < 0.01 and 0.99 < normalized.max() <= 1
        assert normalized.mean() == pytest.approx(0.5, abs=tolerance)
    assert abs(params[list(ranges)].corr().to_numpy() - np.eye(4)).max() < 0.05
    order_counts = Counter(params.step_order)
    assert len(order_counts) == 24 and min(order_counts.values()) > 400

    boxes = params[~params.fallback & (params.width < 340) & (params.height < 300)]
    assert (boxes.left / (340 - boxes.width)).mean() == pytest.approx(0.5, abs=0.02)
    assert (boxes.top / (300 - boxes.height)).mean() == pytest.approx(0.5, abs=0.02)
    assert (boxes.left + boxes.width).max() == 340 and boxes.top.min() == 0


@pytest.mark.parametrize(("width", "ahead"), [(13, (32, 41)), (51, (10, 51))])
def test_precomputed_resize_gives_identical_crops(width, ahead):
    image = make_noise_image(3, 10, width)
    box = {"top": 2, "left": 5, "height": 29, "width": 33}
    prepared = images.resize_before_crops(32, 5).function(image)
    resize = images.resize_shorter_side(32).function
    assert prepared.shape[:2] == ahead
    np.testing.assert_array_equal(
        resize(prepared, box), pixels.crop(resize(image), box)
    )
    assert np.shares_memory(resize(prepared, box), prepared) == (prepared is not image)
