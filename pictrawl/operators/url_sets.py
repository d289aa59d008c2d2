"""Count the new image URLs discovered on each page."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pictrawl.engines import Engines
from pictrawl.operators.extraction import distinct_page_urls, read_good_pages
from pictrawl.operators.feeds import earliest_per_key
from pictrawl.schemas import CAPTURE_ORDER
from pictrawl.workspace import materialize


def count_new_urls_per_page(
    captures: DataFrame, engines: Engines, keys: Sequence[str]
) -> DataFrame:
    """Count each usable capture's distinct URLs (``n_urls``) and those new to its ``keys`` group (``n_new``).

    Each URL is attributed to the earliest capture that contains it, so no running set of seen URLs is needed.
    """
    pages = materialize(
        read_good_pages(captures, engines).select(
            *keys, *CAPTURE_ORDER, distinct_page_urls().alias("urls")
        )
    )
    page_urls = pages.select(*keys, *CAPTURE_ORDER, F.explode("urls").alias("url"))
    new_counts = (
        earliest_per_key(page_urls, [*keys, "url"], CAPTURE_ORDER, ["capture_id"])
        .groupBy("capture_id")
        .count()
    )
    url_counts = pages.select(
        *keys,
        *CAPTURE_ORDER,
        F.zeroifnull(F.array_size("urls")).cast("long").alias("n_urls")
    )
    return materialize(
        url_counts.distinct()
        .join(new_counts, "capture_id", "left")
        .withColumn("n_new", F.zeroifnull("count"))
        .drop("count")
    )
