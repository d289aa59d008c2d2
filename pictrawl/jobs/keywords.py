"""Load keyword lists from files and write a report of rejected files to ``{output}/rejected``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pictrawl.sinks.tables import save_table
from pictrawl.sources.keywords import (
    parse_keyword_csv,
    parse_term_lists,
    find_rejected_files,
)


def _report_rejected(files: DataFrame, suffix: str, output_dir: str) -> None:
    save_table(
        find_rejected_files(files.filter(F.col("file_path").endswith(suffix))),
        f"{output_dir}/rejected",
    )


def load_keyword_csv(files: DataFrame, output_dir: str) -> DataFrame:
    """Parse the CSV files in ``files`` into numbered keywords and report rejected files."""
    _report_rejected(files, ".csv", output_dir)
    return parse_keyword_csv(files)


def load_term_lists(files: DataFrame, output_dir: str) -> DataFrame:
    """Parse the text files in ``files`` into numbered lines and report rejected files."""
    _report_rejected(files, ".txt", output_dir)
    return parse_term_lists(files)
