"""Streaming jobs over captured result pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pictrawl.engines import SEARCH_ENGINES, STOCK_ENGINES, Engines
from pictrawl.functions.measures import add_seconds, seconds_between
from pictrawl.functions.responses import is_successful
from pictrawl.operators.extraction import page_urls, read_good_pages
from pictrawl.operators.joins import lookup_join, bloom_prefilter
from pictrawl.operators.ordered import OrderedGroups
from pictrawl.schemas import CAPTURE_ORDER, DOWNLOAD_ORDER, MANIFEST_KEY, URL_KEY
from pictrawl.sinks.manifests import (
    fragments_to_lists,
    manifest_entries,
    manifest_table,
    write_manifests,
)
from pictrawl.sinks.tables import MAX_COMMITS, OutputTable
from pictrawl.streaming.running import (
    StreamHandle,
    compact_and_append,
    start_foreach_batch,
    start,
)
from pictrawl.workspace import materialize

MAX_DELAY_SECONDS = 3600


def new_urls(
    captures: DataFrame,
    output: str,
    engines: Engines | None = None,
    every: str | None = None,
) -> StreamHandle:
    """Append image URLs to ``{output}/urls``, deduplicated per engine and keyword."""
    urls = page_urls(read_good_pages(captures, engines), MANIFEST_KEY)
    distinct_urls = urls.dropDuplicates().withColumnRenamed("url", "image_url")
    path = f"{output}/urls"
    query = start(
        distinct_urls.writeStream.format("parquet").option("path", path), output, every
    )
    return StreamHandle(
        query,
        lambda: captures.sparkSession.read.schema(distinct_urls.schema).parquet(path),
    )


def live_manifests(
    captures: DataFrame,
    output: str,
    engines: Engines = SEARCH_ENGINES,
    every: str | None = None,
) -> StreamHandle:
    """Keep ``{output}/manifests`` up to date, rewriting only the manifests affected by each batch."""
    spark = captures.sparkSession
    manifests = manifest_table(spark, f"{output}/manifests")
    fetches = OutputTable(
        spark,
        f"{output}/fetches",
        "engine string, keyword string, fetched_at timestamp_ntz",
    )

    def update_manifests(batch: DataFrame) -> None:
        batch_urls = materialize(batch)
        affected_keys = compact_and_append(
            fetches,
            batch_urls.groupBy(*MANIFEST_KEY).agg(
                F.max("fetched_at").alias("fetched_at")
            ),
        )
        manifests.fold(MAX_COMMITS)
        shard_rows = manifests.read_shards_of(
            affected_keys.withColumn("shard", manifests.shard_of(F.col("keyword")))
        )
        candidates = bloom_prefilter(
            shard_rows, affected_keys, F.xxhash64(*MANIFEST_KEY)
        )
        existing_entries = manifest_entries(
            candidates.join(affected_keys, list(MANIFEST_KEY), "left_semi")
        )
        entries = (
            existing_entries.select(*MANIFEST_KEY, "url")
            .unionByName(batch_urls.drop("fetched_at"))
            .distinct()
        )
        write_manifests(materialize(entries), manifests.path)

    def read_current() -> DataFrame:
        latest_fetches = (
            fetches.read()
            .groupBy(*MANIFEST_KEY)
            .agg(F.max("fetched_at").alias("last_fetched_at"))
        )
        return fragments_to_lists(manifests.read()).join(
            latest_fetches, list(MANIFEST_KEY)
        )

    urls = page_urls(
        read_good_pages(captures, engines),
        [*MANIFEST_KEY, "fetched_at"],
        keep_empty=True,
    )
    return StreamHandle(
        start_foreach_batch(urls, update_manifests, output, every), read_current
    )


def _match_next_downloads(events: DataFrame, max_delay_seconds: int) -> DataFrame:
    """Match each captured URL to its next download within ``max_delay_seconds`` (a forward as-of join).

    Capture and download events are sorted per URL by descending time, and a running minimum tracks the next
    download. A frequently captured and downloaded URL therefore costs a sort, not a Cartesian product.
    """
    descending_order = [
        F.desc("fetched_at"),
        F.desc_nulls_last("download_id"),
        "capture_id",
    ]
    download = F.when(F.col("download_id").isNotNull(), F.struct(*DOWNLOAD_ORDER))
    timeline = (
        OrderedGroups.of(events, URL_KEY, descending_order)
        .running_min("next", download)
        .rows()
    )
    delay = seconds_between(F.col("fetched_at"), F.col("next.fetched_at"))
    within_max_delay = delay <= max_delay_seconds
    return timeline.filter("capture_id IS NOT NULL").withColumns(
        {
            "download_id": F.when(within_max_delay, F.col("next.download_id")),
            "delay_seconds": F.when(within_max_delay, delay),
        }
    )


def download_delays(
    captures: DataFrame,
    downloads: DataFrame,
    output: str,
    engines: Engines = STOCK_ENGINES,
    max_delay_seconds: int = MAX_DELAY_SECONDS,
    every: str | None = None,
) -> StreamHandle:
    """Maintain ``{output}/delays`` with the delay between each result's capture and its download, if any.

    A late download can change an earlier match, so events are stored in ``{output}/events``. For each URL, a batch
    recomputes only the time range that its events can affect.
    """
    spark = captures.sparkSession
    capture_events = page_urls(
        read_good_pages(captures, engines), ["keyword", *CAPTURE_ORDER]
    )
    download_events = downloads.filter(is_successful()).select(
        *URL_KEY, *DOWNLOAD_ORDER
    )
    event_stream = capture_events.unionByName(download_events, allowMissingColumns=True)
    events = OutputTable(
        spark, f"{output}/events", event_stream.schema.toNullable().toDDL()
    )
    delays_schema = "capture_id bigint, url string, keyword string, download_id bigint, delay_seconds double"
    delays = OutputTable(
        spark, f"{output}/delays", delays_schema, keys=("capture_id", "url")
    )

    def update_delays(batch: DataFrame) -> None:
        new_events = compact_and_append(events, batch)
        bound_exprs = (
            add_seconds(F.min("fetched_at"), -max_delay_seconds).alias("since"),
            add_seconds(F.max("fetched_at"), max_delay_seconds).alias("until"),
        )
        # Use the batch's time bounds as literals so that predicate pushdown can skip files from other days.
        batch_bounds = [
            F.lit(bound).cast("timestamp_ntz")
            for bound in new_events.agg(
                *(e.cast("string") for e in bound_exprs)
            ).first()
        ]
        url_bounds = new_events.groupBy(*URL_KEY).agg(
            *bound_exprs, F.max("fetched_at").alias("newest")
        )
        candidates = lookup_join(
            events.read().filter(F.col("fetched_at").between(*batch_bounds)),
            url_bounds,
            URL_KEY,
        )
        affected_events = materialize(
            candidates.filter("fetched_at BETWEEN since AND until")
            .drop("since", "until")
            .distinct()
        )
        matches = _match_next_downloads(affected_events, max_delay_seconds).filter(
            "fetched_at <= newest"
        )
        compact_and_append(
            delays,
            matches.select(
                "capture_id", "url", "keyword", "download_id", "delay_seconds"
            ),
        )

    return StreamHandle(
        start_foreach_batch(event_stream, update_delays, output, every), delays.read
    )
