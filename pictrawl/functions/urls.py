"""Encoding, decoding and rewriting of URLs."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from pictrawl.functions.text import (
    WHITESPACE,
    after_last,
    before_first,
    null_if_empty,
    replace_each,
    strip,
)


def quote(text: Column) -> Column:
    """Percent-encode as UTF-8, leaving only ASCII letters, digits and ``_.-~/`` unescaped."""
    return replace_each(
        F.url_encode(text), {"+": "%20", "*": "%2A", "%2F": "/", "%7E": "~"}
    )


def unquote(text: Column) -> Column:
    """Percent-decode once as UTF-8. ``+`` and malformed escapes are preserved; invalid bytes become U+FFFD."""
    well_formed = F.regexp_replace(text, "%(?![0-9A-Fa-f]{2})", "%25")
    # The JVM decodes an encoded surrogate to a single U+FFFD, whereas the Unicode standard calls for one per byte.
    without_surrogates = F.regexp_replace(well_formed, "(?i)%ED(?=%[AB])", "%FF")
    return F.url_decode(replace_each(without_surrogates, {"+": "%2B"}))


def replace_spaces(text: Column, separator: str) -> Column:
    """Replace each space with ``separator``."""
    return replace_each(text, {" ": separator})


def encode_spaces(text: Column) -> Column:
    """Trim the text and percent-encode only its spaces."""
    return replace_spaces(strip(text), "%20")


def host(url: Column) -> Column:
    """Return the lowercased text between ``://`` and the path, query or fragment; empty if ``://`` is missing."""
    return F.lower(F.regexp_extract(url, "://([^/?#]*)", 1))


def origin(url: Column) -> Column:
    """Return the scheme and host without normalization: everything before the third slash."""
    return F.substring_index(url, "/", 3)


def basename(url: Column) -> Column:
    """Return the text after the last slash, up to any query string."""
    return before_first(after_last(url, "/"), "?")


def is_link(value: Column) -> Column:
    """Check that a value is neither empty nor an inline ``data:`` URI."""
    return (value != "") & ~value.startswith("data:")


def with_scheme(src: Column) -> Column:
    """Prepend ``https:`` to a protocol-relative ``//host/path``."""
    return F.regexp_replace(src, r"\A//", "https://")


def with_scheme_unless_http(src: Column) -> Column:
    """Prepend ``https:`` to any value that does not start with ``http``."""
    return F.regexp_replace(src, r"\A(?!http)", "https:")


def extract_wrapped_url(href: Column, parameter: str, next_parameter: str) -> Column:
    """Extract and decode the URL in a link's query ``parameter``, or return null if there is none.

    The match extends to the last ``&next_parameter``, because the wrapped URL may itself contain that text.
    """
    pattern = f"{re.escape(parameter)}=([^{WHITESPACE}]+)&{re.escape(next_parameter)}"
    return unquote(F.get(F.regexp_extract_all(href, F.lit(pattern), 1), 0))


def preview_url(href: Column, image_host: str, size: str = "260nw") -> Column:
    """Build the preview image URL for a detail link ``...-{size}-{id}``, or return null if the link has no size."""
    old_size = null_if_empty(F.try_element_at(F.split(href, "-"), F.lit(-2)))
    return F.concat(
        F.lit(image_host), F.replace(href, old_size, F.lit(size)), F.lit(".jpg")
    )


def large_thumbnail(src: Column) -> Column:
    """Rewrite a 300-pixel thumbnail URL to its 1200-pixel rendition."""
    return replace_each(src, {"/w/300": "/w/1200"})


def extract_marker_windows(text: Column, marker: str, lookback: int) -> Column:
    """Extract each occurrence of ``marker`` with up to ``lookback`` preceding characters, in text order.

    Windows may overlap. Reversing the text turns them into lookaheads, which can be matched in one linear scan.
    """
    pattern = f"(?s)(?=({re.escape(marker[::-1])}.{{0,{lookback}}}))"
    reversed_windows = F.regexp_extract_all(F.reverse(text), F.lit(pattern), 1)
    return F.reverse(F.transform(reversed_windows, lambda window: F.reverse(window)))


def window_url(window: Column) -> Column:
    """Extract the URL at the end of a window of raw, possibly backslash-escaped page text."""
    return F.concat(
        F.lit("https://"), after_last(replace_each(window, {"\\": ""}), "//")
    )
