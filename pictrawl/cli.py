"""Build image collections from keyword lists. Run a command with --help to see its options."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from inspect import signature

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pictrawl.engines import ENGINES, SEARCH_ENGINES
from pictrawl.functions.pixels import JPEG_QUALITY
from pictrawl.jobs import batch, clean, download, fetch
from pictrawl.jobs.collect import COLLECTORS
from pictrawl.jobs.harvest import HARVESTS
from pictrawl.operators.images import MAX_SIDE
from pictrawl.operators.run_log import MINIMUM_IMAGES
from pictrawl.operators.similarity import DUPLICATE_THRESHOLD
from pictrawl.plans.workers import WORKERS
from pictrawl.queries import QUERIES
from pictrawl.session import build_session
from pictrawl.sinks.assets import read_assets
from pictrawl.sinks.export import export_files, export_manifests, with_distinct_names
from pictrawl.sinks.manifests import fragments_to_files, manifest_table
from pictrawl.sinks.run_logs import RunLog
from pictrawl.sinks.tables import load_table, save_table
from pictrawl.sources.files import read_image_tree, read_manifest_tree
from pictrawl.sources.keywords import as_keyword_list, read_keyword_file
from pictrawl.sources.log_files import parse_log_files, read_log_files, valid_entries
from pictrawl.sources.manifests import get_latest_files
from pictrawl.sources.tables import read_for_parsing, read_table
from pictrawl.streaming.catalog import STREAMS, start_stream


@dataclass(frozen=True)
class Commands:
    """One public method per command. Each returns the rows to show, or a line to print."""

    spark: SparkSession
    options: Namespace

    def query(self) -> DataFrame:
        """Run a job or report on the standard tables with its usual parameters."""
        result = QUERIES[self.options.name](self.spark, self.options.data)
        return save_table(result, f"{self.options.output}/{self.options.name}")

    def fetch_pages(self) -> str:
        """Request the result pages that are still open. Repeat it until nothing new lands."""
        templates = self._table("request_templates")
        limits = self._given("engines", "photos_wanted", "pages_ahead", "crawl")
        return f"{fetch.fetch_pages(self._keywords(), templates, self.options.output, **limits).count()} captures"

    def fetch_images(self) -> str:
        """Request the manifests' URLs that are not stored yet."""
        return f"{fetch.fetch_images(self._manifests(), self.options.output).count()} downloads"

    def harvest(self) -> DataFrame:
        """Turn one engine's result pages into a manifest per keyword."""
        return HARVESTS[self.options.engine](
            self._table("captures"), self.options.output
        ).drop("image_urls")

    def search(self) -> DataFrame:
        """Write and merge several search engines' manifests, and store their images."""
        inputs = self._keywords(), self._table("captures"), self._table("downloads")
        settings = self._given("engines", "workers")
        return download.search_and_store(
            *inputs, self.options.output, only_successes=True, **settings
        )

    def download(self) -> DataFrame:
        """Merge each keyword's manifests and store their images as numbered files."""
        inputs = (
            self._manifests(),
            self._table("downloads"),
            self.options.output,
            self._chosen_keywords(),
        )
        return download.download_manifests(
            *inputs, self.options.workers, only_successes=True
        )

    def collect(self) -> DataFrame:
        """Page through a stock site by its stop rules and store its images."""
        job = COLLECTORS[self.options.site]
        limits = self._given("images", "last_page")
        inputs = (
            self._table("captures"),
            self._table("downloads"),
            self.options.output,
            self._chosen_keywords(),
        )
        try:
            signature(job).bind(*inputs, **limits)
        except TypeError as misfit:
            raise SystemExit(f"collect {self.options.site}: {misfit}") from None
        return job(*inputs, **limits)

    def batch(self) -> DataFrame:
        """Collect a range of the keyword list from one site, and keep the run log."""
        inputs = self._keywords(), self._table("captures"), self._table("downloads")
        settings = self._given("start_row", "end_row", "engine", "minimum", "retry")
        return batch.collect_and_log(
            *inputs, self.options.output, self._log(), every_row=True, **settings
        )

    def clean(self) -> DataFrame:
        """Find corrupt, tiny and near-duplicate images. The tree itself is never changed."""
        tree = self.options.tree
        output = self.options.output
        if self.options.stored:
            files = clean.read_stored_tree(self.spark, output)
        else:
            files = (
                read_image_tree(self.spark, tree)
                if tree
                else self._table("image_files")
            )
        if self.options.remove:
            settings = self._given(
                "max_side", "threshold", "per_keyword", "to_jpeg", "quality", "upright"
            )
            return clean.clean_tree(files, output, **settings)
        if self.options.to_jpeg:
            clean.convert_to_jpeg(
                files, output, **self._given("max_side", "quality", "upright")
            )
        return clean.write_tree_report(
            files, output, **self._given("max_side", "threshold", "per_keyword")
        )

    def merge_logs(self) -> DataFrame:
        """Merge the CSV logs of all machines into one, and show the row ranges that are still to run."""
        files = (
            read_log_files(self.spark, self.options.logs)
            if self.options.logs
            else self._table("log_files")
        )
        return batch.merge_log_files(
            files, self._keywords(), self.options.output
        ).orderBy("engine", "start_row")

    def stream(self) -> DataFrame:
        """Keep a result current while files land in the tables' folders. It resumes where it stopped."""
        name = self.options.name
        output = f"{self.options.output}/stream_{self.options.name}"
        return start_stream(
            self.spark, name, self.options.data, output, self.options.every
        ).finish()

    def export(self) -> str:
        """Write stored images or manifests as real files, a folder per keyword."""
        path = f"{self.options.output}/{self.options.table}"
        columns = ("keyword", "file_name")
        if self.options.table == "manifests":
            return f"{export_manifests(manifest_table(self.spark, path).read(), self.options.folder)} files"
        if self.options.table == "assets":
            rows = read_assets(self.spark, path)
            columns = ("folder", "file_name")
        else:
            cleaned = load_table(self.spark, path).withColumnRenamed(
                "new_name", "file_name"
            )
            rows = with_distinct_names(cleaned, *columns, identity="file_path")
        return f"{export_files(rows, self.options.folder, *columns)} files"

    def _given(self, *names: str) -> dict:
        return {
            name: value
            for name in names
            if (value := getattr(self.options, name)) is not None
        }

    def _table(self, name: str) -> DataFrame:
        """What the fetch commands have landed in the output folder, or else the standard table."""
        landed = fetch.landing_table(self.spark, self.options.output, name)
        if landed.commits():
            return landed.read()
        read = read_for_parsing if name in ("captures", "image_files") else read_table
        return read(self.spark, self.options.data, name)

    def _chosen_keywords(self) -> DataFrame | None:
        if self.options.keywords:
            return read_keyword_file(self.spark, self.options.keywords)
        return (
            as_keyword_list(self.spark, self.options.terms)
            if self.options.terms
            else None
        )

    def _keywords(self) -> DataFrame:
        chosen = self._chosen_keywords()
        return self._table("keywords") if chosen is None else chosen

    def _manifests(self) -> DataFrame:
        if self.options.manifests:
            return get_latest_files(
                read_manifest_tree(self.spark, self.options.manifests)
            )
        harvested = manifest_table(self.spark, f"{self.options.output}/manifests")
        return (
            fragments_to_files(harvested.read())
            if harvested.commits()
            else get_latest_files(self._table("manifest_files"))
        )

    def _log(self) -> RunLog:
        path, imported = self.options.log, None
        if path and not path.endswith(".csv"):
            return RunLog(self.spark, path)
        if path:
            entries = valid_entries(parse_log_files(read_log_files(self.spark, path)))
            imported = entries.withColumn("engine", F.lit(self.options.engine))
        log = RunLog.new(self.spark, self.options.output, imported)
        print(f"To resume later, pass --log {log.path}")
        return log


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="pictrawl", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable, takes_keywords: bool = False, takes_manifests: bool = False
    ) -> Callable:
        own = subparsers.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        own.set_defaults(run=run)
        own.add_argument(
            "--data", default=".", help="the folder of the standard tables"
        )
        own.add_argument(
            "--output",
            required=True,
            help="the folder for results, which later commands build on",
        )
        if takes_keywords:
            choice = own.add_mutually_exclusive_group()
            choice.add_argument(
                "--keywords",
                help="a .csv file with a column 'keyword', or a .txt file of terms",
            )
            choice.add_argument("--terms", nargs="+", help="the keywords themselves")
        if takes_manifests:
            own.add_argument(
                "--manifests", help="a tree of manifest files, a folder per keyword"
            )
        return own.add_argument

    option = command(Commands.query)
    option("name", choices=QUERIES, metavar="name", help=", ".join(QUERIES))

    option = command(Commands.fetch_pages, takes_keywords=True)
    option("--engines", nargs="+", choices=ENGINES)
    option(
        "--photos-wanted",
        type=int,
        help="ask the photo API for no more pages than this needs",
    )
    option(
        "--pages-ahead",
        type=int,
        default=fetch.PAGES_AHEAD,
        help="how far a paged site advances in a pass",
    )
    option(
        "--crawl",
        help="a new name takes up the searches and pages that earlier crawls gave up",
    )

    command(Commands.fetch_images, takes_manifests=True)

    option = command(Commands.harvest)
    option("engine", choices=HARVESTS)

    option = command(Commands.search, takes_keywords=True)
    option("--engines", nargs="+", choices=ENGINES, default=SEARCH_ENGINES)
    option("--workers", type=int, default=WORKERS)

    option = command(Commands.download, takes_keywords=True, takes_manifests=True)
    option("--workers", type=int, default=WORKERS)

    option = command(Commands.collect, takes_keywords=True)
    option("site", choices=COLLECTORS)
    option(
        "--images",
        type=int,
        help="the number of images wanted per crawl (gallery sites and photo API)",
    )
    option("--last-page", type=int)

    option = command(Commands.batch, takes_keywords=True)
    option("engine", choices=MINIMUM_IMAGES)
    option("--start-row", type=int)
    option("--end-row", type=int)
    option(
        "--minimum",
        type=int,
        help="the number of images that a keyword needs to count as done",
    )
    option("--log", help="a saved log to continue, or a single .csv log to start from")
    option(
        "--retry",
        action="store_true",
        help="run the log's failed, empty and short rows instead of the range",
    )

    option = command(Commands.clean)
    option(
        "tree", nargs="?", help="a folder of images; by default the table image_files"
    )
    option(
        "--stored",
        action="store_true",
        help="clean what earlier commands stored in the output folder instead",
    )
    option(
        "--upright",
        action="store_true",
        help="turn photos by their EXIF orientation when saving them",
    )
    option(
        "--remove",
        action="store_true",
        help="store the images that remain, not just the verdicts",
    )
    option(
        "--per-keyword",
        action="store_true",
        help="compare images only within their keyword's folder",
    )
    option("--to-jpeg", action="store_true")
    option("--quality", type=int, default=JPEG_QUALITY)
    option("--max-side", type=int, default=MAX_SIDE)
    option("--threshold", type=float, default=DUPLICATE_THRESHOLD)

    option = command(Commands.merge_logs, takes_keywords=True)
    option(
        "logs",
        nargs="?",
        help="a folder with a subfolder of logs per site; by default the table log_files",
    )

    option = command(Commands.stream)
    option("name", choices=STREAMS)
    option(
        "--every",
        help="such as '5 minutes'; without it, the stream catches up and ends",
    )

    option = command(Commands.export)
    option("table", choices=("assets", "manifests", "images"))
    option("folder")
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command on the active session, or on a new one."""
    options = _build_parser().parse_args(arguments)
    result = options.run(
        Commands(SparkSession.getActiveSession() or build_session(), options)
    )
    if isinstance(result, DataFrame):
        result.show(truncate=60)
    else:
        print(result)
