"""Detect the content type of a body from its magic bytes."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Magic numbers of image formats, as regexes over the hex-encoded first 12 bytes.
MAGIC_NUMBERS = {
    "jpeg": "FFD8FF",
    "png": "89504E470D0A1A0A",
    "gif": "47494638",
    "bmp": "424D",
    "tiff": "49492A00|4D4D002A",
    "webp": "52494646.{8}57454250",
}


def byte_count(body: Column) -> Column:
    """Return the body's length in bytes, or null if the body is null."""
    return F.octet_length(body).cast("long")


def image_format(body: Column, formats: Iterable[str] = MAGIC_NUMBERS) -> Column:
    """Return the body's image format, or null if it is not one of ``formats``."""
    header_hex = F.hex(F.substring(body, 1, 12))
    return F.coalesce(
        *(
            F.when(header_hex.rlike(f"^(?:{MAGIC_NUMBERS[name]})"), name)
            for name in formats
        )
    )


def content_kind(body: Column) -> Column:
    """Return the image format, or ``empty``, ``html`` or ``other`` for non-image content."""
    first_byte = F.hex(F.substring(body, 1, 1))
    fallback_kind = (
        F.when(first_byte == "", "empty")
        .when(first_byte == "3C", "html")
        .otherwise("other")
    )
    return F.coalesce(image_format(body), fallback_kind)
