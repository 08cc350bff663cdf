"""Tests for the JVM image decoder on valid and invalid files. All corrupt inputs are synthetic."""

import struct
import zlib

import numpy as np
import pytest
from pyspark.errors import PySparkException

from imageframe.models.networks import distribute_networks
from imageframe.operators.decoding import decode_images, drop_undecodable
from imageframe.operators.scoring import score_files
from tests import brute_force as brute
from tests import plain_codecs
from tests.builders import (
    encode_block_jpeg,
    make_files_df,
    jpeg_segment,
    make_noise_image,
    encode_png,
    png_chunk,
)


def decode_to_arrays(spark, contents):
    rows = decode_images(make_files_df(spark, contents)).collect()
    return {
        row.path: row.image
        and np.frombuffer(row.image.rgb, np.uint8).reshape(*row.image[:2], 3)
        for row in rows
    }


def make_adobe_segment(transform):
    return jpeg_segment(0xEE, b"Adobe" + bytes([0, 100, 0, 0, 0, 0, transform]))


def reencode(spark, content, image_format):
    """Re-encode an image with the JDK, to get files with real detail and chroma subsampling."""
    jvm = spark._jvm
    image_io = jvm.javax.imageio.ImageIO
    image = image_io.read(jvm.java.io.ByteArrayInputStream(content))
    output_stream = jvm.java.io.ByteArrayOutputStream()
    image_io.write(image, image_format, output_stream)
    return bytes(output_stream.toByteArray())


def test_all_png_colour_types_decode_to_raw_samples(spark):
    rgba = make_noise_image(1, channels=4)
    palette = make_noise_image(2, 1, 256)[0]
    rgba16 = rgba.astype(np.uint16) * 256 + 77
    cases = {
        "grey": (encode_png(rgba[..., :1]), rgba[..., [0, 0, 0]]),
        "grey with alpha": (encode_png(rgba[..., :2]), rgba[..., [0, 0, 0]]),
        "rgb": (encode_png(rgba[..., :3]), rgba[..., :3]),
        "rgba": (encode_png(rgba), rgba[..., :3]),
        "16 bits": (encode_png(rgba16), rgba[..., :3]),
        "gamma": (
            encode_png(rgba, extra=png_chunk(b"gAMA", bytes([0, 0, 99, 0]))),
            rgba[..., :3],
        ),
        "colour key": (
            encode_png(rgba[..., :3], extra=png_chunk(b"tRNS", bytes(6))),
            rgba[..., :3],
        ),
        "palette": (encode_png(rgba[..., :1], palette), palette[rgba[..., 0]]),
        "clear palette": (
            encode_png(rgba[..., :1], palette, png_chunk(b"tRNS", bytes(200))),
            palette[rgba[..., 0]],
        ),
        "bytes after the end": (encode_png(rgba) + b"more", rgba[..., :3]),
    }
    images = decode_to_arrays(
        spark, {name: content for name, (content, _) in cases.items()}
    )
    for name, (_, expected) in cases.items():
        np.testing.assert_array_equal(images[name], expected, err_msg=name)


def test_all_jpeg_colour_spaces_decode_to_rgb(spark):
    levels = make_noise_image(3, 4, 5, channels=4)
    samples = levels.repeat(8, axis=0).repeat(8, axis=1).astype(int)
    reference_rgb = plain_codecs.decode(encode_block_jpeg(levels[..., :3]))
    inverted_k = samples[..., 3:]
    profile = jpeg_segment(0xE2, b"ICC_PROFILE\0\1\1" + bytes(200))
    cases = {
        "grey": (encode_block_jpeg(levels[..., :1]), samples[..., [0, 0, 0]]),
        "ycbcr": (encode_block_jpeg(levels[..., :3]), reference_rgb),
        "unusable profile": (
            encode_block_jpeg(levels[..., :3], profile),
            reference_rgb,
        ),
        "bytes after the end": (
            encode_block_jpeg(levels[..., :3]) + b"more",
            reference_rgb,
        ),
        "rgb": (
            encode_block_jpeg(levels[..., :3], make_adobe_segment(0)),
            samples[..., :3],
        ),
        "cmyk": (
            encode_block_jpeg(levels, make_adobe_segment(0)),
            np.rint(samples[..., :3] * inverted_k / 255),
        ),
        "ycck": (
            encode_block_jpeg(levels, make_adobe_segment(2)),
            np.rint((255 - reference_rgb) * inverted_k / 255),
        ),
    }
    images = decode_to_arrays(
        spark, {name: content for name, (content, _) in cases.items()}
    )
    for name, (_, expected) in cases.items():
        np.testing.assert_array_equal(images[name], expected, err_msg=name)


def test_jpeg_round_trip_is_within_tolerance(spark):
    rows, columns = np.mgrid[:50, :70]
    gradient = np.uint8(np.dstack([4 * rows, 3 * columns, 250 - rows - columns]))
    images = decode_to_arrays(
        spark, {"a.jpg": reencode(spark, encode_png(gradient), "jpeg")}
    )
    assert abs(images["a.jpg"].astype(int) - gradient).mean() < 2


def test_truncated_files_decode_to_null(spark):
    small_png = encode_png(make_noise_image(4, 3, 3))
    originals = [
        small_png,
        encode_block_jpeg(make_noise_image(5, 3, 3)),
        reencode(spark, small_png, "jpeg"),
    ]
    truncated = {
        f"{n}/{length}": file[:length]
        for n, file in enumerate(originals)
        for length in range(len(file))
    }
    assert [
        name
        for name, image in decode_to_arrays(spark, truncated).items()
        if image is not None
    ] == []


def test_corrupt_and_unsupported_files_decode_to_null(spark):
    png = encode_png(make_noise_image(7))
    jpeg = encode_block_jpeg(make_noise_image(8, 6, 6))

    def patch_png_size(width, height):
        header = png_chunk(
            b"IHDR", struct.pack(">IIBBBBB", width, height, 8, 2, 0, 0, 0)
        )
        return png[:8] + header + png[33:]

    def patch_jpeg_size(width, height, padding):
        offset = jpeg.index(b"\xff\xc0") + 5
        return (
            jpeg[:offset]
            + struct.pack(">HH", height, width)
            + jpeg[offset + 4 :]
            + bytes(padding)
        )

    cases = {
        "flipped bit": png[:60] + bytes([png[60] ^ 1]) + png[61:],
        "too few rows": patch_png_size(13, 10),
        "bomb": patch_png_size(20_000, 20_000),
        "wide bomb": patch_png_size(2**31 - 1, 1),
        "small jpeg bomb": patch_jpeg_size(5000, 5000, padding=100_000),
        "large jpeg bomb": patch_jpeg_size(65_000, 65_000, padding=0),
        "scan cut but closed": jpeg[:-40] + b"\xff\xd9",
        "other format": reencode(spark, png, "bmp"),
        "missing": None,
    }
    assert [
        name
        for name, image in decode_to_arrays(spark, cases).items()
        if image is not None
    ] == []


def make_white_png(side):
    header = png_chunk(b"IHDR", struct.pack(">IIBBBBB", side, side, 1, 0, 0, 0, 0))
    data = png_chunk(b"IDAT", zlib.compress((b"\0" + b"\xff" * (side // 8)) * side, 1))
    return b"\x89PNG\r\n\x1a\n" + header + data + png_chunk(b"IEND", b"")


@pytest.mark.whole_heap
def test_very_large_images_are_decoded_and_scored(spark, tiny_cnn):
    contents = {
        "a.png": make_white_png(11_600),
        "b.jpg": encode_block_jpeg(np.full((520, 520, 1), 255)),
    }
    rows = score_files(
        make_files_df(spark, contents), distribute_networks(spark, [tiny_cnn])
    ).collect()
    expected_logits = brute.forward(tiny_cnn.tensors, np.ones((3, 12, 12)))
    np.testing.assert_allclose(
        [row.outputs["cnn"] for row in rows], [expected_logits] * 2, atol=1e-5
    )


def test_valid_image_over_cell_size_limit_raises_with_filename(spark):
    with pytest.raises(Exception, match="map.png has 27000 x 27000 pixels"):
        decode_to_arrays(spark, {"map.png": make_white_png(27_000)})


def test_random_corruption_does_not_fail_job(spark):
    rng = np.random.default_rng(0)
    originals = [
        encode_png(make_noise_image(1)),
        encode_block_jpeg(make_noise_image(2, 2, 2)),
    ]
    contents = {}
    for i in range(1000):
        corrupted = bytearray(originals[i % 2])
        corrupted[rng.integers(len(corrupted))] = rng.integers(256)
        contents[str(i)] = bytes(corrupted)
    valid_df, dropped_df = drop_undecodable(make_files_df(spark, contents))
    assert 0 < valid_df.count() == 1000 - dropped_df.count() < 1000


def test_on_error_controls_decode_failure_handling(spark):
    files_df = make_files_df(
        spark, {"good.jpg": encode_png(make_noise_image(9)), "bad.jpg": b"junk"}
    )
    assert decode_images(files_df, "null").count() == 2
    assert [row.path for row in decode_images(files_df, "drop").collect()] == [
        "good.jpg"
    ]
    with pytest.raises(PySparkException, match="bad.jpg: not_image"):
        decode_images(files_df, "fail").collect()
    with pytest.raises(ValueError, match="on_error"):
        decode_images(files_df, "ignore")


def test_decodable_files_pass_through_unchanged(spark):
    files_df = make_files_df(
        spark, {"good.jpg": encode_png(make_noise_image(9)), "bad.jpg": b""}
    )
    valid_df, dropped_df = drop_undecodable(files_df)
    assert valid_df.collect() == files_df.filter("path = 'good.jpg'").collect()
    assert [(row.path, row.reason) for row in dropped_df.collect()] == [
        ("bad.jpg", "empty")
    ]
