"""Test that retrying a partially completed task produces the same output as a clean run."""

from pathlib import Path

import pytest
from pyspark import TaskContext

from imageframe.operators import batches
from imageframe.sinks import tar
from imageframe.sources.tables import read_table
from imageframe.training import sums
from tests.checks import to_sorted_tuples


@pytest.fixture
def with_and_without_failures(spark, monkeypatch, tmp_path):
    """Return a helper that runs a job normally, then again with injected task failures.

    In the second run, every batch function fails once after yielding its first result.
    """
    if "," not in spark.sparkContext.master:
        pytest.skip("this session does not retry tasks")
    original_map_batches = batches.map_batches
    failure_marker = tmp_path / "failures"

    def map_batches_failing_once(df, function, schema):
        def fail_first_attempt(inputs):
            for result in function(inputs):
                yield result
                if TaskContext.get().attemptNumber() == 0:
                    failure_marker.touch()
                    raise RuntimeError("lost by the test")

        return original_map_batches(df, fail_first_attempt, schema)

    def run(job):
        baseline = job(f"{tmp_path}/steady")
        for module in (batches, tar, sums):
            monkeypatch.setattr(module, "map_batches", map_batches_failing_once)
        retried = job(f"{tmp_path}/retried")
        assert failure_marker.exists()
        return baseline, retried

    return run


@pytest.mark.parametrize(
    "pack", [tar.pack_image_folders, lambda *args: tar.pack_tar_shards(*args, 3)]
)
def test_packing_is_idempotent_under_task_retries(
    spark, odd_dir, with_and_without_failures, pack
):
    def run_packing(output_dir):
        manifest_df = pack(
            read_table(spark, odd_dir, "image_files"), output_dir
        ).manifest
        written_files = {
            file.name: file.read_bytes() for file in Path(output_dir).glob("0*/*.*")
        }
        return to_sorted_tuples(manifest_df.drop("location")), written_files

    baseline, retried = with_and_without_failures(run_packing)
    assert baseline == retried and len(baseline[0]) == len(baseline[1])
