"""Parse captured photo API responses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pictrawl.functions.documents import json_records, string_value
from pictrawl.functions.responses import is_usable_capture

PHOTO_HOST = "photoapi.example"
PHOTO_TYPE = "struct<id: string, secret: string, server: string, farm: string, title: string, url_o: variant>"


def photos(body: Column) -> Column:
    """Parse the photo records from a response body. Return null if it is not a valid listing."""
    return json_records(body, ["photos", "photo"], PHOTO_TYPE)


def has_original(photo: Column) -> Column:
    """Check whether the record has a URL for the original image."""
    return photo["url_o"].isNotNull() & ~F.is_variant_null(photo["url_o"])


def rendition_url(photo: Column, scheme: str, size_suffix: str) -> Column:
    """Build the URL for one of the photo's standard sizes. Return null if a required field is missing."""
    url_parts = [
        f"{scheme}://farm",
        photo["farm"],
        f".{PHOTO_HOST}/",
        photo["server"],
        "/",
        photo["id"],
    ]
    return F.concat(
        *map(F.lit, [*url_parts, "_", photo["secret"], f"{size_suffix}.jpg"])
    )


def best_url(photo: Column) -> Column:
    """Return the original image URL, falling back to the large rendition."""
    original_url = string_value(photo["url_o"])
    return F.when(has_original(photo), original_url).otherwise(
        rendition_url(photo, "https", "_b")
    )


def parse_photo_records(captures: DataFrame) -> DataFrame:
    """Parse usable photo API captures into one typed row per capture and photo."""
    responses = (
        captures.filter((F.col("engine") == "photoapi") & is_usable_capture())
        .select("capture_id", "keyword", "page", photos(F.col("body")).alias("photos"))
        .dropDuplicates(["capture_id"])
    )
    photo = F.col("photo")
    return responses.select(
        "*", F.posexplode("photos").alias("position", "photo")
    ).select(
        "capture_id",
        (F.col("position") + 1).alias("photo_no"),
        "keyword",
        "page",
        photo["id"].alias("photo_id"),
        photo["title"].alias("title"),
        has_original(photo).alias("is_original"),
        best_url(photo).alias("url"),
        rendition_url(photo, "http", "").alias("small_url"),
    )
