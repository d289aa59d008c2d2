"""Build and sanitize file and directory names, including names derived from URLs and captions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pictrawl.functions.text import (
    after_last,
    before_first,
    null_as_false,
    null_if_empty,
    replace_each,
)
from pictrawl.functions.urls import basename

DOWNLOAD_ROOT = "downloads"
MAX_CAPTION_LENGTH = 250

# Suffixes counted as images in directory statistics, and suffixes accepted by the cleaning job.
COUNTED_SUFFIXES = (".jpg", ".jpeg", ".png")
ACCEPTED_SUFFIXES = (".bmp", ".jpg", ".jpeg", ".png", ".tif", ".tiff", ".dng")

# ASCII transliterations for characters that have no Unicode decomposition.
ASCII_TRANSLITERATIONS = {
    "ß": "ss",
    "æ": "ae",
    "Æ": "AE",
    "œ": "oe",
    "Œ": "OE",
    "’": "'",
}


def folder_path(keyword: Column, root: str = DOWNLOAD_ROOT) -> Column:
    """Return the output directory for a keyword's images."""
    return F.concat(F.lit(f"{root}/"), keyword)


def failed_folder_path(keyword: Column, root: str = DOWNLOAD_ROOT) -> Column:
    """Return the directory recorded in the log when every attempt for a keyword crashed."""
    return F.concat(folder_path(keyword, root), F.lit("_failed"))


def file_name(path: Column) -> Column:
    """Return the last component of a path."""
    return after_last(path, "/")


def parent_prefix(path: Column) -> Column:
    """Return the directory part of a path with its trailing slash, or an empty string if there is none."""
    return F.regexp_extract(path, r"(?s)\A(.*/)", 1)


def suffix(name: Column) -> Column:
    """Return the suffix with its dot, preserving case, or null if the last dot is missing, leading or trailing."""
    return null_if_empty(F.regexp_extract(name, r"(?!\A)(\.[^.]++)\z", 1))


def has_suffix(name: Column, suffixes: tuple[str, ...]) -> Column:
    """Check whether the name's lowercased suffix is one of ``suffixes``."""
    return null_as_false(F.lower(suffix(name)).isin(*suffixes))


def has_image_suffix(name: Column) -> Column:
    """Check whether the name ends with a JPEG or PNG suffix (case-insensitive)."""
    return name.rlike(r"(?i)\.(jpe?g|png)\z")


def ensure_image_suffix(name: Column) -> Column:
    """Append ``.jpg`` unless the name already ends with a JPEG or PNG suffix."""
    return F.concat(name, F.when(has_image_suffix(name), "").otherwise(".jpg"))


def name_from_url(url: Column) -> Column:
    """Derive a file name from the URL's basename."""
    return ensure_image_suffix(basename(url))


def name_from_photo_id(url: Column) -> Column:
    """Derive a file name from the id in ``.../thumb/{id}/w/{width}``."""
    return ensure_image_suffix(before_first(after_last(url, "/thumb/"), "/w/"))


def _normalize_nfkd(text: Column) -> Column:
    """Normalize text to Unicode NFKD. Spark has no built-in function for this, so call its bundled ICU library."""
    normalized = F.java_method(
        F.lit("com.ibm.icu.text.Normalizer"), F.lit("decompose"), text, F.lit(True)
    )
    return F.when(text.isNotNull(), normalized)


def to_ascii(text: Column) -> Column:
    """Transliterate Latin letters to unaccented ASCII and drop all other non-ASCII characters."""
    return F.regexp_replace(
        _normalize_nfkd(replace_each(text, ASCII_TRANSLITERATIONS)), r"[^\x00-\x7F]", ""
    )


def name_from_caption(caption: Column) -> Column:
    """Derive a JPEG file name from a caption by sanitizing it and truncating it at the last period."""
    sanitized = F.regexp_replace(to_ascii(caption), "[^A-Za-z0-9_., ]", "_")
    space_separated = F.regexp_replace(replace_each(sanitized, {"_ ": " "}), "_+", " ")
    stem = F.regexp_replace(
        replace_each(space_separated, {"  ": " "}), r"\.[^.]*+\z", ""
    )
    return F.concat(F.substring(stem, 1, MAX_CAPTION_LENGTH), F.lit(".jpg"))


def replace_wildcards(name: Column) -> Column:
    """Replace URL-encoded spaces and shell expansion characters with underscores."""
    return F.regexp_replace(name, "%20|[%*~()]", "_")


def with_format_suffix(name: Column, content_format: Column) -> Column:
    """Append the content format, if known, to a name that has no suffix."""
    return F.concat_ws(".", name, F.when(suffix(name).isNull(), content_format))


def repair_file_name(name: Column, content_format: Column) -> Column:
    """Replace wildcards, strip the query string and add a missing suffix if the content format is known.

    A name that starts with ``?`` keeps its query string, since stripping it would leave an empty name.
    """
    without_query = F.regexp_replace(
        replace_wildcards(name), r"(?s)\A([^?]++)\?.*", "$1"
    )
    return with_format_suffix(without_query, content_format)


def as_jpg_name(name: Column) -> Column:
    """Replace every occurrence of the name's suffix with ``.jpg``."""
    return F.replace(name, suffix(name), F.lit(".jpg"))
