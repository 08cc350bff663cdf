"""Test decode, resize, tensor and augmentation queries against brute-force references."""

import math

import numpy as np
import pytest

from imageframe.queries import images
from tests import brute_force as brute
from tests.checks import assert_rows_equal


def get_size_and_hash(image):
    return *image.shape[:2], brute.sha256(image)


def mirrored(image, flipped):
    return image[:, ::-1] if flipped else image


def crop_and_resize(image, row):
    crop = image[row.crop_top :, row.crop_left :][: row.crop_height, : row.crop_width]
    assert min(row.crop_top, row.crop_left) >= 0
    assert crop.shape[:2] == (row.crop_height, row.crop_width)
    return brute.resize_antialias(crop)


def mean_colour(row):
    return [row.mean_red, row.mean_green, row.mean_blue]


def test_decode_images(spark, data_dir):
    expected = []
    for row in brute.rows_of(data_dir, "image_files"):
        image = brute.decode(row["content"])
        if image is None:
            expected.append((row["path"], None, None, None, None))
        else:
            image_format = "png" if b"PNG" in row["content"][:4] else "jpeg"
            expected.append((row["path"], image_format, *get_size_and_hash(image)))
    assert_rows_equal(images.decode_images(spark, data_dir), expected)


def test_drop_undecodable(spark, data_dir):
    def get_failure_reason(content):
        if not content:
            return "missing" if content is None else "empty"
        return (
            "damaged" if content.startswith((b"\xff\xd8", b"\x89PNG")) else "not_image"
        )

    expected = [
        (row["path"], row["dataset"], get_failure_reason(row["content"]))
        for row in brute.rows_of(data_dir, "image_files")
        if brute.decode(row["content"]) is None
    ]
    assert_rows_equal(images.drop_undecodable(spark, data_dir), expected)


@pytest.mark.parametrize(
    "name", ["resize_bilinear", "resize_antialias", "resize_shorter_side"]
)
def test_resizing(spark, data_dir, name):
    resize = getattr(brute, name)
    expected = [
        (key, *get_size_and_hash(resize(frame)))
        for key, frame in brute.load_frames(data_dir).items()
    ]
    assert_rows_equal(getattr(images, name)(spark, data_dir), expected)


def test_scale_pixels(spark, data_dir):
    expected = [
        (
            key,
            rgb.size,
            rgb.min() / 255,
            rgb.max() / 255,
            rgb.mean() / 255,
            brute.sha256(rgb),
        )
        for key, rgb in brute.load_frames(data_dir).items()
    ]
    assert_rows_equal(images.scale_pixels(spark, data_dir), expected, rel=1e-6)


def test_channel_first_tensors(spark, data_dir):
    expected_chw, expected_normalized = [], []
    for key, frame in brute.load_frames(data_dir).items():
        tensor = frame.transpose(2, 0, 1) / 255
        shape = "x".join(map(str, tensor.shape))
        expected_chw.append((key, shape, tensor.sum(), brute.weighted_sum(tensor)))
        tensor = (tensor - brute.MEAN) / brute.STD
        expected_normalized.append(
            (key, tensor.min(), tensor.max(), brute.weighted_sum(tensor))
        )
    assert_rows_equal(images.to_chw_tensor(spark, data_dir), expected_chw, rel=1e-6)
    assert_rows_equal(
        images.normalize_channels(spark, data_dir),
        expected_normalized,
        rel=1e-5,
        abs_tol=1e-6,
    )


def test_preprocess_presets(spark, data_dir):
    expected = []
    for path, content in brute.pictures(data_dir).items():
        for preset in ("serve_cnn", "serve_resnet", "eval"):
            checksum = brute.sha256(
                brute.resize_for_preset(brute.decode(content), preset)
            )
            tensor = brute.preprocess(brute.decode(content), preset)
            value_range = tensor.min(), tensor.max()
            expected.append(
                (path, preset, checksum, *value_range, brute.weighted_sum(tensor))
            )
    assert_rows_equal(
        images.preprocess_presets(spark, data_dir), expected, rel=1e-5, abs_tol=1e-6
    )


def test_random_hflip(spark, data_dir):
    rows = images.random_hflip(spark, data_dir).collect()
    flipped = {row.frame_id: row.flipped for row in rows}
    expected = [
        (
            key,
            *frame.shape[:2],
            flipped[key],
            brute.sha256(mirrored(frame, flipped[key])),
        )
        for key, frame in brute.load_frames(data_dir).items()
    ]
    assert_rows_equal(rows, expected)
    assert abs(sum(flipped.values()) - len(rows) / 2) <= 2.5 * math.sqrt(len(rows))


def test_random_resized_crop(spark, data_dir):
    frames = brute.load_frames(data_dir)
    rows = images.random_resized_crop(spark, data_dir).collect()
    assert sorted(row.frame_id for row in rows) == sorted(frames)
    assert {row.fallback for row in rows} == {True, False}
    for row in rows:
        frame = frames[row.frame_id]
        assert row.pixel_sha256 == brute.sha256(crop_and_resize(frame, row))
        frame_size, crop_size = frame.shape[:2], (row.crop_height, row.crop_width)
        if row.fallback:
            assert crop_size == tuple(
                min(side, round(min(frame_size) * 4 / 3)) for side in frame_size
            )
            assert [row.crop_top, row.crop_left] == list(
                np.subtract(frame_size, crop_size) // 2
            )
        else:
            assert (crop_size[0] + 0.5) * (crop_size[1] + 0.5) >= 0.8 * frame_size[
                0
            ] * frame_size[1]
            assert (max(crop_size) - 0.5) / (min(crop_size) + 0.5) <= 4 / 3


def test_color_jitter(spark, data_dir):
    frames = brute.load_frames(data_dir)
    rows = images.color_jitter(spark, data_dir).collect()
    assert sorted(row.frame_id for row in rows) == sorted(frames)
    for row in rows:
        expected = brute.jitter(frames[row.frame_id], row).mean(axis=(0, 1))
        assert mean_colour(row) == pytest.approx(expected, abs=0.501)


def test_augment_cnn_epochs(spark, data_dir):
    files = brute.load_flat_training_set(data_dir)
    rows = images.augment_cnn_epochs(spark, data_dir).collect()
    keys = [
        (path, epoch, label)
        for path, (_, label) in files.items()
        for epoch in range(1, 6)
    ]
    assert_rows_equal([row[:3] for row in rows], keys)
    assert len({row.hue for row in rows}) == len(rows)
    for row in rows:
        resized = brute.resize_shorter_side(brute.decode(files[row.path][0]))
        augmented = brute.jitter(
            mirrored(crop_and_resize(resized, row), row.flipped), row
        )
        assert mean_colour(row) == pytest.approx(
            augmented[:, :112].mean(axis=(0, 1)) / 255, abs=0.002
        )


def test_augment_head_epochs(spark, data_dir):
    rows = images.augment_head_epochs(spark, data_dir).collect()
    flipped = {(row.path, row.epoch): row.flipped for row in rows}
    expected = []
    for path, (content, label) in brute.load_nested_training_set(data_dir).items():
        resized = brute.resize_antialias(brute.decode(content))
        for epoch in range(1, 6):
            flip = flipped[path, epoch]
            expected.append(
                (path, epoch, label, flip, brute.sha256(mirrored(resized, flip)))
            )
    assert_rows_equal(rows, expected)


def test_apply_user_transform(spark, data_dir):
    expected = []
    for path, content in brute.pictures(data_dir).items():
        height, width, _ = brute.decode(content).shape
        side = max(height, width)
        padded = np.zeros((side, side, 3), np.uint8)
        centre = padded[(side - height) // 2 :, (side - width) // 2 :]
        centre[:height, :width] = brute.decode(content)
        expected.append((path, *get_size_and_hash(brute.resize_antialias(padded))))
    assert_rows_equal(images.apply_user_transform(spark, data_dir), expected)
