"""Assertions shared by the tests."""

import math
from datetime import datetime, timezone

from pyspark.sql import DataFrame


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value.item() if hasattr(value, "item") else value


def to_sorted_tuples(rows):
    """Convert rows to tuples in a deterministic order, with timestamps in UTC."""
    if isinstance(rows, DataFrame):
        rows = zip(*(column.to_pylist() for column in rows.toArrow().columns))
    normalized = [tuple(map(_normalize_value, row)) for row in rows]
    return sorted(
        normalized,
        key=lambda row: repr(([v for v in row if type(v) is not float], row)),
    )


def assert_rows_equal(actual, expected, rel=1e-9, abs_tol=1e-12):
    """Assert that the rows match, ignoring order and comparing floats within the tolerances."""

    def values_match(left, right):
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=rel, abs_tol=abs_tol)
        return left == right

    actual = to_sorted_tuples(actual)
    expected = to_sorted_tuples(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
