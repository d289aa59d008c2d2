"""Order-independent comparison of result rows."""

import math
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list:
    """Collect and sort the rows, returning tuples, or scalars if there is only one column."""
    rows = sorted(
        (tuple(row) for row in df.select(*columns or "*").collect()), key=_sort_key
    )
    return [row[0] if len(row) == 1 else row for row in rows]


def assert_same_rows(actual: Iterable[Mapping], expected: Iterable[Mapping]) -> None:
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert actual_row.keys() == expected_row.keys()
            assert all(
                _values_match(actual_row[name], expected_row[name])
                for name in actual_row
            ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected)


def _sort_key(row: Sequence) -> tuple[list, list]:
    """Build a sort key that uses floats only to break ties, since actual and expected may differ by rounding error."""
    exact_key = [
        (value is not None, 0 if isinstance(value, float) else value) for value in row
    ]
    return exact_key, [value for value in row if isinstance(value, float)]


def _sort_rows(rows: Iterable[Mapping]) -> list[Mapping]:
    return sorted(rows, key=lambda row: _sort_key([row[name] for name in sorted(row)]))


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
