"""Classification of landed responses. Functions without arguments read the standard feed columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pictrawl.functions.text import before_first, null_as_false

RETRY_STATUSES = (429, 500, 502, 503, 504)

# Markers of pages served instead of results: block redirect URLs, an "unusual access" notice,
# and the heading and title shown past the last page.
BLOCK_URL_PATTERN = "bot-wall|sign-in"
BLOCK_NOTICE = "异常访问"
END_HEADING = "Oops"
END_TITLE = "Page Not Found"


def status_class() -> Column:
    """Classify the HTTP status as ``ok``, ``retry``, ``blocked``, ``none`` (no response) or ``error``."""
    status = F.col("status")
    return (
        F.when(status == 200, "ok")
        .when(status.isin(*RETRY_STATUSES), "retry")
        .when(status == 403, "blocked")
        .when(status.isNull(), "none")
        .otherwise("error")
    )


def is_successful() -> Column:
    """Check for status 200 and a non-null body of any length. Never null; supports Parquet predicate pushdown."""
    return F.col("status").eqNullSafe(200) & F.col("body").isNotNull()


def is_blocked() -> Column:
    """Check whether the site blocked the page request. Never null."""
    return null_as_false(
        F.col("final_url").rlike(BLOCK_URL_PATTERN)
        | F.col("body").contains(BLOCK_NOTICE)
    )


def is_usable_capture() -> Column:
    """Check whether the capture succeeded and was not blocked, so its results can be trusted. Never null."""
    return is_successful() & ~is_blocked()


def is_end_heading(heading: Column) -> Column:
    """Check whether the heading marks the end of the results."""
    return null_as_false(heading.contains(END_HEADING))


def is_end_title(title: Column) -> Column:
    """Check whether the title marks the end of the results."""
    return null_as_false(title.contains(END_TITLE))


def shorten_error(message: Column) -> Column:
    """Truncate an error message at its first ideographic full stop."""
    return before_first(message, "。")
