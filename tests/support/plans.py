"""Helpers for inspecting Spark query plans."""

import io
import re
from contextlib import redirect_stdout

from pyspark.sql import DataFrame


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return the final plan after adaptive query execution (AQE)."""
    df.collect()
    return get_query_plan(df)


def steps(df: DataFrame, operator_name: str) -> list[str]:
    """Return the details of each physical plan operator matching ``operator_name``."""
    return re.findall(rf"(?ms)^\(\d+\) {operator_name}\b(.*?)\n\n", get_query_plan(df))
