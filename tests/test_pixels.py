"""Tests for decoding, downscaling and encoding, using images with known pixel values."""

import struct
import zlib

import numpy as np
import pytest

from pictrawl.functions.pixels import with_image
from tests.brute_force.images import shrunk, signature
from tests.brute_force.tables import detect_image_format
from tests.support.pictures import (
    encode_bmp,
    make_solid_image,
    make_solid_jpeg,
    make_noise_image,
    encode_png,
    build_png_file,
    apply_orientation,
    with_orientation,
)


def describe_images(spark, bodies, **options) -> list:
    files = spark.createDataFrame([(body,) for body in bodies], "body binary")
    return [row.image for row in with_image(files, **options).collect()]


def decode(spark, bodies, max_side=None) -> list[np.ndarray]:
    images = describe_images(spark, bodies, max_side=max_side, encode_as="rgb")
    return [
        np.frombuffer(image.content, np.uint8).reshape(
            image.new_height, image.new_width, 3
        )
        for image in images
    ]


def test_decodes_stored_colours_for_each_pixel_format(spark):
    rgba = make_noise_image(1, 13, 11, 4)
    palette = make_noise_image(2, 256, 1)[0]
    rgb, grey = rgba[:, :, :3], rgba[:, :, :1]
    cases = [
        (encode_png(rgb), rgb),
        (encode_png(rgba), rgb),
        (encode_bmp(rgb), rgb),
        (encode_png(rgb, gAMA=struct.pack(">I", 100_000), tRNS=bytes(6)), rgb),
        (encode_png(grey), grey.repeat(3, axis=2)),
        (encode_png(rgba[:, :, :2]), grey.repeat(3, axis=2)),
        (
            build_png_file(
                [row.tobytes() for row in grey],
                13,
                8,
                3,
                PLTE=palette.tobytes(),
                tRNS=bytes(99),
            ),
            palette[grey],
        ),
        (build_png_file([row.repeat(2).tobytes() for row in rgb], 13, 16, 2), rgb),
        (
            build_png_file([bytes([0b00011011])], 4, 2, 0),
            np.array([0, 85, 170, 255]).repeat(3),
        ),
    ]
    for (_, expected), pixels in zip(cases, decode(spark, [body for body, _ in cases])):
        assert pixels.ravel().tolist() == expected.ravel().tolist()


def test_decodes_progressive_subsampled_cmyk_and_ycck_jpegs(spark):
    cases = [
        (make_solid_jpeg([100, 90, 200]), [201, 62, 33]),
        (make_solid_jpeg([100, 90, 200], progressive=True), [201, 62, 33]),
        (make_solid_jpeg([100, 90, 200], subsampled=True), [201, 62, 33]),
        (make_solid_jpeg([255, 100, 0, 204], adobe_transform=0), [204, 80, 0]),
        (make_solid_jpeg([100, 90, 200, 255], adobe_transform=2), [54, 193, 222]),
    ]
    for (_, colour), pixels in zip(cases, decode(spark, [body for body, _ in cases])):
        assert np.array_equal(pixels, make_solid_image(colour, 32, 16))


def test_decodes_all_rows_of_200_megapixel_image(spark):
    body = build_png_file(
        [bytes(16_320)] * 9180 + [b"\xc8" * 16_320] * 3060, 16_320, 8, 0
    )
    (image,) = describe_images(spark, [body], max_side=1920)
    assert (image.width, image.height, image.new_width, image.new_height) == (
        16_320,
        12_240,
        1920,
        1440,
    )
    assert image.signature.mean_r == 50


def test_exif_orientation_is_applied_only_when_requested(spark):
    untagged = describe_images(
        spark, [encode_png(make_noise_image(1))], encode_as="jpeg"
    )[0].content
    # The last case is deliberately malformed: its EXIF directory offset points past the end of the segment.
    cases = [
        (with_orientation(untagged, orientation, byte_order), orientation)
        for orientation in range(10)
        for byte_order in "<>"
    ]
    cases += [
        (untagged, None),
        (with_orientation(untagged, 6, directory_at=9999), None),
    ]
    bodies = [body for body, _ in cases]
    raw_pixels, *others = decode(spark, bodies)
    assert all(np.array_equal(raw_pixels, other) for other in others)
    for (_, orientation), image in zip(
        cases, describe_images(spark, bodies, encode_as="rgb", upright=True)
    ):
        expected = apply_orientation(raw_pixels, orientation)
        assert (image.orientation, image.new_height, image.content) == (
            orientation,
            len(expected),
            expected.tobytes(),
        )


def test_icc_profile_is_ignored(spark):
    untagged = describe_images(
        spark, [encode_png(make_noise_image(1))], encode_as="jpeg"
    )[0].content
    awt_color = spark._jvm.java.awt.color
    profile = (
        b"ICC_PROFILE\0\1\1"
        + awt_color.ICC_Profile.getInstance(
            awt_color.ColorSpace.CS_LINEAR_RGB
        ).getData()
    )
    tagged = (
        untagged[:20]
        + b"\xff\xe2"
        + struct.pack(">H", len(profile) + 2)
        + profile
        + untagged[20:]
    )
    assert np.array_equal(*decode(spark, [untagged, tagged]))


@pytest.mark.parametrize("file_format", ["png", "bmp", "tiff"])
def test_lossless_formats_round_trip(spark, file_format):
    (encoded,) = describe_images(
        spark, [encode_png(make_noise_image(1))], encode_as=file_format
    )
    assert detect_image_format(encoded.content) == file_format and np.array_equal(
        *decode(spark, [encoded.content]), make_noise_image(1)
    )


def test_signature_is_bit_identical_across_formats(spark):
    png_image, bmp_image = describe_images(
        spark, [encode_png(make_noise_image(1)), encode_bmp(make_noise_image(1))]
    )
    assert (
        list(png_image.signature)
        == list(bmp_image.signature)
        == pytest.approx(signature(make_noise_image(1)))
    )


def test_rejects_truncated_and_corrupt_files(spark):
    # The files are deliberately truncated and corrupted.
    valid = [encode_png(make_noise_image(1)), encode_bmp(make_noise_image(1))]
    valid += [
        describe_images(spark, valid[:1], encode_as=file_format)[0].content
        for file_format in ("jpeg", "tiff")
    ]
    truncated = [body[:length] for body in valid for length in range(len(body))]
    bit_flipped = valid[0][:60] + bytes([valid[0][60] ^ 1]) + valid[0][61:]
    premature_eoi = valid[2][:-100] + b"\xff\xd9"
    header = b"IHDR" + struct.pack(">IIBBBBB", 60_000, 30_000, 8, 2, 0, 0, 0)
    decompression_bomb = (
        valid[0][:12] + header + struct.pack(">I", zlib.crc32(header)) + valid[0][33:]
    )
    assert not any(
        describe_images(
            spark,
            [
                *truncated,
                bit_flipped,
                premature_eoi,
                decompression_bomb,
                b"GIF89a",
                None,
            ],
        )
    )
    assert all(describe_images(spark, [body + b"trailer" for body in valid]))


@pytest.mark.parametrize(
    ("size", "fitted"), [((40, 13), (20, 6)), ((15, 40), (8, 20)), ((99, 1), (20, 1))]
)
def test_downscaling_uses_area_averaging_and_rounds_dimensions_half_to_even(
    spark, size, fitted
):
    (pixels,) = decode(spark, [encode_png(make_noise_image(1, *size))], max_side=20)
    assert pixels.shape[1::-1] == fitted
    assert np.abs(pixels - shrunk(make_noise_image(1, *size), 20)).max() <= 0.5 + 1e-9


def test_jpeg_encoding_preserves_chroma_detail_and_respects_quality(spark):
    stripes = make_solid_image([255, 0, 0], 16, 16)
    stripes[:, ::2] = [0, 0, 255]
    high_quality, low_quality = (
        describe_images(spark, [encode_png(stripes)], encode_as="jpeg", quality=q)[
            0
        ].content
        for q in (95, 5)
    )
    errors = [
        np.abs(pixels - stripes.astype(int)).mean()
        for pixels in decode(spark, [high_quality, low_quality])
    ]
    assert errors[0] < 2 < errors[1]


@pytest.mark.parametrize("options", [{"max_side": 0}, {"quality": 0}, {"quality": 101}])
def test_rejects_invalid_options(spark, options):
    with pytest.raises(ValueError):
        describe_images(spark, [], **options)
