"""Extract search results and pagination details from a capture using engine-specific rules."""

import json
import re
from urllib.parse import unquote

from tests.brute_force.tree import Element, parse

_NEXT_CLASS = (
    "PaginationRow-module__button___QQbMu PaginationRow-module__nextButton___gH3HZ"
)
_LINK_CLASSES = {"anchor": "iusc", "redirect": "wXeWr islib nfEiy mM5pbd"}
_LINK_PATTERNS = {
    "anchor": r"mediaurl=(\S+)&exph",
    "redirect": r"imgurl=(\S+)&imgrefurl",
}


def parse_json_list(text: str | None, *path: str) -> list | None:
    try:
        value = json.loads(text)
        for key in path:
            value = value[key]
    except (TypeError, ValueError, KeyError):
        return None
    return value if isinstance(value, list) else None


def find_first_text(capture: dict, tag: str) -> str | None:
    return next(
        (element.text for element in parse(capture["body"] or "").all(tag)), None
    )


def has_end_title(capture: dict) -> bool:
    return "Page Not Found" in (find_first_text(capture, "title") or "")


def has_end_heading(capture: dict) -> bool:
    return "Oops" in (find_first_text(capture, "h1") or "")


def has_next(capture: dict) -> bool:
    return any(
        button["class"] == _NEXT_CLASS
        for button in parse(capture["body"] or "").all("button")
    )


def find_first_image_src(element: Element) -> str | None:
    return next((image["src"] for image in element.all("img")), None)


def find_captioned_images(capture: dict) -> list[Element]:
    return [
        img
        for img in parse(capture["body"]).all("img")
        if img.has_class("MosaicAsset-module__thumb___yvFP5")
    ]


def parse_total_count(capture: dict) -> int:
    is_preview = capture["engine"] == "preview"
    tag, class_name = (
        ("div", "b_aE_c6506")
        if is_preview
        else ("span", "padding-mini horizontal-right")
    )
    texts = [
        text
        for element in parse(capture["body"]).all(tag)
        if element["class"] == class_name
        for text in element.texts
    ]
    text = texts[0] if texts else ""
    digits = (text.replace("of", "").replace(",", "") if is_preview else text).strip()
    return int(digits) if re.fullmatch("[0-9]{1,9}", digits) else 1


def _get_photo_url(photo: dict) -> object:
    if photo.get("url_o") is None and all(
        photo.get(key) is not None for key in ("farm", "server", "id", "secret")
    ):
        return (
            "https://farm{farm}.photoapi.example/{server}/{id}_{secret}_b.jpg".format(
                **photo
            )
        )
    return photo.get("url_o")


def _is_image_result(engine: str, image: Element) -> bool:
    if engine == "scroll":
        return any(item.parent.tag == "ul" for item in image.above("li"))
    if engine == "grid":
        cells = [link.parent for link in image.above("a") if link.parent.tag == "td"]
        return any(
            table["class"] == "GpQGbf"
            for cell in cells
            for table in cell.above("table")
        )
    if engine == "mosaic":
        ancestors = image.ancestors[-4:]
        return [ancestor.tag for ancestor in ancestors] == [
            "div",
            "div",
            "a",
            "div",
        ] and ancestors[0]["id"] == "main_container_mosaic"
    return engine == "thumb" and "cdn.thumb.example" in (image["src"] or "")


def results(capture: dict) -> list:
    """Extract one raw URL value per search result, without validation or normalization."""
    engine, body = capture["engine"], capture["body"]

    def parse_entries(text: str | None, *path: str) -> list[dict]:
        return [
            entry if isinstance(entry, dict) else {}
            for entry in parse_json_list(text, *path) or []
        ]

    if engine == "itemapi":
        return [item.get("picUrl") for item in parse_entries(body, "items")]
    if engine == "listapi":
        if capture["page"] == 0:
            body = next(
                (
                    script.text
                    for script in parse(body).all("script")
                    if script["id"] == "initData"
                ),
                None,
            )
        return [item.get("img") for item in parse_entries(body, "list")]
    if engine == "photoapi":
        return [
            _get_photo_url(photo) for photo in parse_entries(body, "photos", "photo")
        ]
    if engine == "marker":
        snippets = [
            body[max(0, offset - 70) : offset + 6]
            for offset in range(len(body))
            if body.startswith("_b.jpg", offset)
        ]
        return [
            "https://" + snippet.replace("\\", "").rpartition("//")[2]
            for snippet in snippets
        ]
    page = parse(body)
    if engine in _LINK_CLASSES:
        return [
            link["href"]
            for link in page.all("a")
            if link["class"] == _LINK_CLASSES[engine]
        ]
    if engine == "preview":
        tiles = [div for div in page.all("div") if "z_g_63ded" in (div["class"] or "")]
        tiles = [
            tile
            for tile in tiles
            if any(div["id"] == "content" for div in tile.above("div"))
        ]
        return [
            link["href"] for link in page.all("a") if set(tiles) & set(link.ancestors)
        ]
    if engine == "figure":
        return [
            find_first_image_src(figure)
            for figure in page.all("figure")
            if figure["data-cy"] == "resource-thumbnail"
        ]
    if engine == "caption":
        return [image["src"] for image in find_captioned_images(capture)]
    if engine == "gallery":
        current_layout_images = [
            image for image in page.all("img") if image.has_class("gallery-asset-image")
        ]
        legacy_layout_images = [
            img
            for img in page.all("img")
            if any(a.has_class("gallery-mosaic-asset") for a in img.ancestors)
        ]
        return [image["src"] for image in current_layout_images or legacy_layout_images]
    return [
        image["src"] for image in page.all("img") if _is_image_result(engine, image)
    ]


def image_url(engine: str, value: object) -> str | None:
    if not isinstance(value, str) or not value or value.startswith("data:"):
        return None
    if engine in _LINK_PATTERNS:
        match = re.search(_LINK_PATTERNS[engine], value)
        return match and unquote(match[1])
    if engine == "preview":
        size = ["", *value.split("-")][-2]
        return (
            f"https://image.preview.example{value.replace(size, '260nw')}.jpg"
            if size
            else None
        )
    if engine == "scroll" and ".jpg" not in value:
        return None
    if (engine == "caption" and not value.startswith("http")) or (
        engine == "gallery" and value.startswith("//")
    ):
        return "https:" + value
    return value.replace("/w/300", "/w/1200") if engine == "thumb" else value


def image_urls(capture: dict) -> list[str]:
    return [
        url
        for value in results(capture)
        if (url := image_url(capture["engine"], value))
    ]


def get_distinct_urls(captures: list[dict]) -> set[str]:
    return {url for capture in captures for url in image_urls(capture)}
