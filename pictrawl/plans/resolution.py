"""Match planned requests to captured responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pictrawl.functions.responses import is_blocked, is_usable_capture
from pictrawl.operators.joins import sparse_lookup_join
from pictrawl.schemas import CAPTURE_ORDER
from pictrawl.workspace import materialize


def with_request_state(requests: DataFrame, captures: DataFrame) -> DataFrame:
    """Add each request's ``state``, its ``n_captures`` and the ``capture_id`` that determines that state.

    A request is ``good`` if any capture of its URL is usable. Otherwise it is ``blocked`` or ``failed``
    according to its latest capture, or ``missing`` if it has none.
    """
    best_capture = F.max(F.struct("good", *CAPTURE_ORDER, "blocked"))
    capture_summary = materialize(
        captures.select(
            "url",
            *CAPTURE_ORDER,
            is_usable_capture().alias("good"),
            is_blocked().alias("blocked")
        )
        .distinct()
        .groupBy("url")
        .agg(F.count("*").alias("n_landed"), best_capture.alias("best"))
    )
    state = (
        F.when(F.col("best").isNull(), "missing")
        .when(F.col("best.good"), "good")
        .when(F.col("best.blocked"), "blocked")
        .otherwise("failed")
    )
    return sparse_lookup_join(requests, capture_summary, ["url"]).select(
        *requests.columns,
        state.alias("state"),
        F.zeroifnull("n_landed").alias("n_captures"),
        "best.capture_id"
    )
