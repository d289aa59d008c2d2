"""Operators on the keyword list (``row_number``, ``keyword``)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pictrawl.functions.names import failed_folder_path, folder_path
from pictrawl.functions.urls import encode_spaces, replace_spaces, quote
from pictrawl.operators.joins import lookup_join
from pictrawl.operators.ordered import with_row_number
from pictrawl.sources.keywords import Keywords, as_keyword_list


def select_row_range(
    keywords: DataFrame, start_row: int | None = None, end_row: int | None = None
) -> DataFrame:
    """Return the rows with a non-null keyword from ``start_row`` to ``end_row``, inclusive.

    Out-of-range bounds raise ``ValueError``, since they usually mean that the wrong list was given.
    """
    keyword_rows = keywords.filter("keyword IS NOT NULL").select(
        "row_number", "keyword"
    )
    if start_row is None and end_row is None:
        return keyword_rows
    last_row = keywords.agg(F.max("row_number")).first()[0] or 0
    start = 1 if start_row is None else start_row
    end = last_row if end_row is None else end_row
    if not 1 <= start <= end <= last_row:
        raise ValueError(
            f"rows {start} to {end} are not a range within the list's rows 1 to {last_row}"
        )
    return keyword_rows.filter(F.col("row_number").between(start, end))


def terms(keywords: DataFrame) -> DataFrame:
    """Return the distinct non-null keywords."""
    return keywords.filter("keyword IS NOT NULL").select("keyword").distinct()


def filter_by_keywords(df: DataFrame, keywords: Keywords | None) -> DataFrame:
    """Return the rows whose keyword is in ``keywords``, or all rows if ``keywords`` is None."""
    if keywords is None:
        return df
    distinct_keywords = terms(as_keyword_list(df.sparkSession, keywords))
    return lookup_join(df, distinct_keywords, ["keyword"]).select(*df.columns)


def deduplicate_keywords(keywords: DataFrame) -> DataFrame:
    """Return each distinct keyword with its first row, row count and row number in the deduplicated list."""
    distinct_keywords = (
        select_row_range(keywords)
        .groupBy("keyword")
        .agg(F.min("row_number").alias("first_row"), F.count("*").alias("n_rows"))
    )
    return with_row_number(distinct_keywords, [], ["first_row"], "new_row_number")


def with_url_forms(keywords: DataFrame) -> DataFrame:
    """Add the encoded forms of each keyword used in request URLs and storage paths."""
    keyword = F.col("keyword")
    return keywords.withColumns(
        {
            "quoted": quote(keyword),
            "spaced": encode_spaces(keyword),
            "slug": replace_spaces(keyword, "_"),
            "plus": replace_spaces(keyword, "+"),
            "folder_path": folder_path(keyword),
            "failed_path": failed_folder_path(keyword),
        }
    )
