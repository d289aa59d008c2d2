"""Synthetic search result pages in each engine's markup."""

import json
from html import escape
from urllib.parse import quote

NEXT_BUTTON = '<button class="PaginationRow-module__button___QQbMu PaginationRow-module__nextButton___gH3HZ">'

# Maps each engine to (container template, single-result template).
_PAGE_TEMPLATES = {
    "anchor": (
        "{}",
        '<a class="iusc" href="/view?id={place}&amp;mediaurl={quoted}&amp;exph=1"></a>',
    ),
    "redirect": (
        "{}",
        '<A CLASS="wXeWr islib nfEiy mM5pbd" href="/v?imgurl={quoted}&amp;imgrefurl=1"></A>',
    ),
    "scroll": ("<ul>{}</ul>", '<li><div><img src="{src}"></div>'),
    "grid": (
        '<table class="GpQGbf"><tr>{}</table>',
        '<td><a><b><img src="{src}"/></b></a>',
    ),
    "preview": (
        '<div id="content">{}</div>',
        '<div class="x z_g_63ded"><a href="{src}">view</a></div>',
    ),
    "mosaic": (
        "<div id=main_container_mosaic>{}</div>",
        '<div><a><div><img src="{src}"></div></a></div>',
    ),
    "marker": ("<script>var photos=[{}]</script>", '"{raw}_b.jpg",'),
    "caption": (
        "{}",
        '<img class="wide MosaicAsset-module__thumb___yvFP5" {alt} src="{src}">',
    ),
    "gallery": (
        "{}",
        '<div class="gallery-mosaic-asset"><img class="gallery-asset-image" src="{src}"></div>',
    ),
    "thumb": ("{}", "<img src='{src}'>"),
    "figure": (
        "{}",
        '<figure data-cy="resource-thumbnail"><p><img src="{src}"><img src="/badge.png"></figure>',
    ),
}


def render_result_page(
    engine: str,
    links: list[str],
    title="Pictures",
    heading="Pictures",
    extra="",
    alts=(),
) -> str:
    """Render a result page containing ``links``. ``extra`` is appended to HTML pages only."""
    if engine == "itemapi":
        return json.dumps({"items": [{"picUrl": link} for link in links]})
    if engine == "listapi":
        return json.dumps({"list": [{"img": link} for link in links]})
    if engine == "photoapi":
        return json.dumps({"photos": {"photo": [{"url_o": link} for link in links]}})
    container_template, result_template = _PAGE_TEMPLATES[engine]
    results = "".join(
        result_template.format(
            place=position,
            src=escape(link),
            quoted=quote(link, safe=""),
            raw=link.replace("/", "\\/"),
            alt=f'alt="{escape(alts[position])}"' if position < len(alts) else "",
        )
        for position, link in enumerate(links)
    )
    return f"<html><head><title>{title}</title></head><body><h1>{heading}</h1>{container_template.format(results)}{extra}"
