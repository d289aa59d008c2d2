"""Tests for the stock site collectors: pagination, limits and stored files."""

import json

import pytest

from pictrawl.jobs.collect import COLLECTORS
from pictrawl.sinks.assets import read_assets
from tests.support.compare import values
from tests.support.result_pages import NEXT_BUTTON, render_result_page
from tests.support.rows import make_capture, download, table

HOST = "https://cdn.thumb.example"


@pytest.mark.parametrize(
    ("site", "limits", "folder", "files"),
    [
        (
            "caption",
            {"last_page": 2},
            "red owl",
            {"untitled.jpg": "d", "Cafe.jpg": "c"},
        ),
        (
            "thumb",
            {"last_page": 2},
            "red owl",
            {"b.jpg": "b", "c.jpg": "c", "d.jpg": "d"},
        ),
        ("figure", {"last_page": 1}, "red owl", {"b.jpg": "b"}),
        (
            "gallery",
            {"images": 2},
            "red owl",
            {"b.jpg": "b", "c.jpg": "c", "d.jpg": "d"},
        ),
        ("gallery", {}, "red owl", {f"{name}.jpg": name for name in "bcdef"}),
        (
            "gallery-numbered",
            {"images": 2},
            "red owl/1",
            {"image1.jpg": "b", "image2.jpg": "c"},
        ),
        ("photoapi", {"images": 2}, "red_owl", {"b.jpg": "b", "c.jpg": "c"}),
    ],
)
def test_stores_images_for_requested_keywords_within_limits(
    spark, output, site, limits, folder, files
):
    engine = site.removesuffix("-numbered")
    captures = []
    downloads = []
    for keyword in ("red owl", "unlisted"):
        for page, names in enumerate(["ab", "cd", "ef"], 1):
            urls = [f"{HOST}/thumb/{name}.jpg" for name in names]
            body = render_result_page(engine, urls, extra=NEXT_BUTTON, alts=["Café."])
            captures.append(make_capture(len(captures), engine, body, keyword, page))
            for name, url in zip(names, urls):
                downloads.append(
                    download(
                        len(downloads),
                        url,
                        None if name == "a" else name.encode(),
                        keyword,
                    )
                )
    inputs = table(spark, "captures", captures), table(spark, "downloads", downloads)
    expected = sorted(
        (folder, name, content.encode()) for name, content in files.items()
    )
    for _ in ("first run", "rerun"):
        COLLECTORS[site](*inputs, output, ["red owl"], **limits)
        assert (
            values(
                read_assets(spark, f"{output}/assets"), "folder", "file_name", "body"
            )
            == expected
        )


def test_samples_store_first_photos_in_small_size_named_by_position(spark, output):
    photos = [
        {"id": str(photo_id), "secret": "s", "server": "7", "farm": 1}
        for photo_id in range(4)
    ]
    capture = make_capture(1, "photoapi", json.dumps({"photos": {"photo": photos}}))
    urls = [
        "http://{}/0_s.jpg",
        "https://{}/0_s_b.jpg",
        "https://{}/2_s_b.jpg",
        "http://{}/3_s.jpg",
    ]
    downloads = [
        download(n, url.format("farm1.photoapi.example/7"), bytes([n]))
        for n, url in enumerate(urls)
    ]
    COLLECTORS["photoapi-samples"](
        table(spark, "captures", [capture]),
        table(spark, "downloads", downloads),
        output,
        images=3,
    )
    assets_df = read_assets(spark, f"{output}/assets", "owl/samples")
    assert values(assets_df, "file_name", "body") == [
        ("0.jpg", b"\0"),
        ("2.jpg", b"\2"),
    ]
