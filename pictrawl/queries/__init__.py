"""Registry of all jobs and reports, each bound to a directory of standard tables and its default parameters.

A query is a function of ``(spark, data_dir)`` that returns a DataFrame. Queries that write output use a new
folder under the session's checkpoint directory; call the job directly to choose the output path. Queries that
can be expressed in plain SQL have a DuckDB equivalent in ``sql/{name}.sql``, and the tests compare the two.
"""

import re
from collections.abc import Callable
from importlib.resources import files
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

from pictrawl.queries import (
    batches,
    downloads,
    images,
    keywords,
    manifests,
    pages,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (keywords, pages, manifests, downloads, batches, images, streams)
    for name, function in getmembers(module, isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def equivalent_sql(name: str) -> str | None:
    """Return the SQL statement equivalent to the query ``name``, or None if it has none.

    Each ``{{part}}`` placeholder is replaced with the common table expressions in ``sql/shared/{part}.sql``.
    """
    sql_dir = files(__name__) / "sql"
    sql_file = sql_dir / f"{name}.sql"
    if not sql_file.is_file():
        return None

    def read_shared_ctes(match: re.Match) -> str:
        return (sql_dir / "shared" / f"{match[1]}.sql").read_text("utf-8").rstrip()

    return re.sub(r"\{\{(\w+)\}\}", read_shared_ctes, sql_file.read_text("utf-8"))
