"""Registry of named streams that run on a directory of the standard tables."""

from pyspark.sql import SparkSession

from pictrawl.sources.tables import read_table, stream_for_parsing, stream_table
from pictrawl.streaming import downloads, images, pages, workers
from pictrawl.streaming.running import StreamHandle

# Stream name -> (start function, {input table: reader}).
STREAMS = {
    "url_dedup": (pages.new_urls, {"captures": stream_for_parsing}),
    "manifests": (pages.live_manifests, {"captures": stream_for_parsing}),
    "download_delay": (
        pages.download_delays,
        {"captures": stream_for_parsing, "downloads": stream_table},
    ),
    "throughput": (downloads.hourly_throughput, {"downloads": stream_table}),
    "pending_urls": (downloads.retry_queue, {"downloads": stream_table}),
    "log_upsert": (
        workers.live_run_log,
        {"run_log": read_table, "log_updates": stream_table},
    ),
    "cooldowns": (workers.live_cooldowns, {"run_attempts": stream_table}),
    "folder_stats": (images.live_folder_totals, {"image_files": stream_table}),
    "image_cleaning": (images.live_cleaning, {"image_files": stream_for_parsing}),
}


def start_stream(
    spark: SparkSession, name: str, data_dir: str, output: str, every: str | None = None
) -> StreamHandle:
    """Start the stream ``name``, or resume it if ``output`` contains its checkpoint."""
    start_fn, readers = STREAMS[name]
    return start_fn(
        *(reader(spark, data_dir, table) for table, reader in readers.items()),
        output,
        every=every
    )
