"""Test that corpus operators return the same rows when each Python task fails once mid-run."""

import pytest
from pyspark import TaskContext

from imageframe.llm import queries
from tests.checks import assert_rows_equal


@pytest.mark.parametrize("query", [queries.packed_pieces, queries.stored_token_ids])
def test_task_retries_are_idempotent(spark, sample_dir, monkeypatch, tmp_path, query):
    expected = query(spark, sample_dir).collect()
    failure_marker = tmp_path / "failures"
    dataframe_class = type(spark.range(0))
    original_map_in_arrow = dataframe_class.mapInArrow

    def flaky_map_in_arrow(df, func, schema):
        def fail_first_attempt(batches):
            for result in func(batches):
                yield result
                if TaskContext.get().attemptNumber() == 0:
                    failure_marker.touch()
                    raise RuntimeError("lost by the test")

        return original_map_in_arrow(df, fail_first_attempt, schema)

    monkeypatch.setattr(dataframe_class, "mapInArrow", flaky_map_in_arrow)
    assert_rows_equal(query(spark, sample_dir), expected)
    assert failure_marker.exists()
