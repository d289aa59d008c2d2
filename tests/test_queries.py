"""Tests that every query matches an independent reference on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from pictrawl.operators.ordered import MAX_GROUP_ROWS_SETTING
from pictrawl.queries import QUERIES
from tests.support.expected import assert_matches_reference
from tests.support.odd_tables import make_edge_case_tables, write_tables


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def checks(request, spark, data_root, tmp_path_factory):
    """Yield a future for each selected query's check. Checks run concurrently because small jobs mostly wait."""
    session, data_dir = spark.newSession(), data_root / "sf0.01"
    if request.param != "sample":
        data_dir = write_tables(
            tmp_path_factory.mktemp("tables"),
            make_edge_case_tables() if request.param == "odd" else {},
        )
        session.conf.set(MAX_GROUP_ROWS_SETTING, "5")
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]

    def check_query(name: str) -> None:
        assert_matches_reference(name, QUERIES[name](session, str(data_dir)), data_dir)

    pool = ThreadPoolExecutor(4)
    yield {
        case["name"]: pool.submit(check_query, case["name"])
        for case in selected_cases
        if case["checks"] == request.param
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference(checks, name):
    checks[name].result()
