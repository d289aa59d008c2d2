"""Validate query results for a folder of tables against equivalent SQL, a brute-force reference or expected bounds."""

from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from pictrawl.queries import equivalent_sql
from pictrawl.schemas import TABLES
from tests.brute_force import bounds, collect, images, manifests, pages, text_files
from tests.support.compare import assert_same_rows, collect_records


def _run_sql(statement: str, folder: Path) -> list[dict]:
    with duckdb.connect() as conn:
        for name in TABLES:
            conn.read_parquet(str(folder / f"{name}.parquet")).create_view(name)
        result = conn.sql(statement)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def assert_matches_reference(
    query_name: str, result_df: DataFrame, folder: Path
) -> None:
    # The standard library's CSV reader does not expose raw record text, so the log file tests cover that column.
    rows = collect_records(result_df.drop("record"))
    if hasattr(bounds, query_name):
        getattr(bounds, query_name)(folder, rows)
    elif statement := equivalent_sql(query_name):
        assert_same_rows(rows, _run_sql(statement, folder))
    else:
        (module,) = (
            module
            for module in (collect, images, manifests, pages, text_files)
            if hasattr(module, query_name)
        )
        assert_same_rows(rows, getattr(module, query_name)(folder))
