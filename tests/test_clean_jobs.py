"""Tests for the output of the image cleaning jobs."""

import numpy as np
import pytest

from pictrawl.jobs import clean
from pictrawl.sinks.tables import load_table
from tests.brute_force.images import decode_all
from tests.brute_force.tables import detect_image_format
from tests.support.compare import values
from tests.support.pictures import (
    encode_bmp,
    make_solid_image,
    make_solid_jpeg,
    make_noise_image,
    encode_png,
    with_orientation,
)
from tests.support.result_pages import render_result_page
from tests.support.rows import make_capture, download, make_image_file, table

SMALL_PNG = encode_png(make_noise_image(1))


@pytest.fixture
def tree(spark):
    bodies = {
        "a(1)": SMALL_PNG,
        "b.bmp": encode_bmp(make_noise_image(1)),
        "c.bmp": encode_bmp(make_solid_image([9, 99, 199], 40, 30)),
        "d.txt": SMALL_PNG,
    }
    bodies |= {
        "e.png": SMALL_PNG[:-20],
        "f.png": encode_png(make_noise_image(2, 9, 30)),
    }
    files = [make_image_file(name, body) for name, body in bodies.items()] + [
        make_image_file("a.png", SMALL_PNG, "pig")
    ]
    return table(spark, "image_files", files)


def test_clean_tree_writes_valid_images_and_reports_dropped_files(spark, tree, output):
    for _ in ("first run", "rerun"):
        clean.clean_tree(tree, output, max_side=20, per_keyword=True)
    owl_row, (_, name, resized_body), pig_row = values(
        load_table(spark, f"{output}/images"), "keyword", "new_name", "body"
    )
    assert (owl_row, pig_row) == (
        ("owl", "a_1_.png", SMALL_PNG),
        ("pig", "a.png", SMALL_PNG),
    )
    assert (name, detect_image_format(resized_body)) == ("c.bmp", "bmp")
    assert np.array_equal(
        *decode_all([resized_body]), make_solid_image([9, 99, 199], 20, 15)
    )
    assert values(
        load_table(spark, f"{output}/dropped"), "file_path", "verdict", "duplicate_of"
    ) == [
        ("downloads/owl/b.bmp", "duplicate", "downloads/owl/a(1)"),
        ("downloads/owl/d.txt", "bad_suffix", None),
        ("downloads/owl/e.png", "corrupt", None),
        ("downloads/owl/f.png", "too_small", None),
    ]


def test_clean_tree_converts_images_to_jpeg(spark, tree, output):
    clean.clean_tree(tree, output, to_jpeg=True)
    stored_images = values(load_table(spark, f"{output}/images"), "new_name", "body")
    assert [(name, detect_image_format(body)) for name, body in stored_images] == [
        ("a_1_.jpg", "jpeg"),
        ("c.jpg", "jpeg"),
    ]


def test_write_tree_report_applies_duplicate_threshold(spark, tree, output):
    clean.write_tree_report(tree, output, threshold=1e6)
    assert values(
        load_table(spark, f"{output}/verdicts").filter("verdict = 'ok'"), "new_name"
    ) == ["a_1_.png"]


def test_writes_resized_pixels_jpegs_and_renames(spark, tree, output):
    large_image_df = tree.filter("file_path LIKE '%c.bmp'")
    clean.resize(large_image_df, output, max_side=4)
    clean.convert_to_jpeg(large_image_df, output, max_side=4, quality=100)
    clean.plan_renames(tree, output)
    pixels_df = load_table(spark, f"{output}/pixels")
    assert values(pixels_df, "new_width", "new_height", "pixels") == [
        (4, 3, bytes([9, 99, 199]) * 12)
    ]
    ((name, jpeg),) = values(
        load_table(spark, f"{output}/jpegs"), "new_name", "jpeg_bytes"
    )
    assert name == "c.jpg" and np.allclose(
        *decode_all([jpeg]), make_solid_image([9, 99, 199], 4, 3), atol=1
    )
    renames_df = load_table(spark, f"{output}/renames").filter("renamed")
    assert values(renames_df, "file_path", "new_path") == [
        ("downloads/owl/a(1)", "downloads/owl/a_1_.png")
    ]


def test_collect_and_clean_deduplicates_across_runs_and_applies_exif_orientation(
    spark, output
):
    bodies = {
        "a.png": SMALL_PNG,
        "b.jpg": with_orientation(make_solid_jpeg([90]), 6),
        "c.jpg": b"<html>",
    }
    result_page = render_result_page("photoapi", list(bodies))
    captures = [
        make_capture(1, "photoapi", result_page, "a b"),
        make_capture(2, "photoapi", result_page, "owl"),
    ]
    downloads = [
        download(n, url, body, "owl") for n, (url, body) in enumerate(bodies.items())
    ]
    inputs = table(spark, "captures", captures), table(
        spark, "downloads", [*downloads, download(9, "a.png", SMALL_PNG, "a b")]
    )
    clean.collect_and_clean(*inputs, output, ["a b"])
    assert values(
        clean.collect_and_clean(*inputs, output, ["owl"]),
        "file_path",
        "verdict",
        "duplicate_of",
    ) == [
        ("images/a_b/a.png", "ok", None),
        ("images/owl/a.png", "duplicate", "images/a_b/a.png"),
        ("images/owl/b.jpg", "ok", None),
        ("images/owl/c.jpg", "corrupt", None),
    ]
    _, (_, *size, photo) = values(
        load_table(spark, f"{output}/images"), "file_path", "width", "height", "body"
    )
    assert size == [16, 32] and np.allclose(
        *decode_all([photo]), make_solid_image([90] * 3, 16, 32), atol=1
    )
    assert values(load_table(spark, f"{output}/dropped"), "verdict") == [
        "corrupt",
        "duplicate",
    ]
