"""Tests that streaming results are unaffected by micro-batch boundaries or replay after a failure."""

import random
from pathlib import Path

import pytest

from imageframe.queries import streams
from imageframe.queries.archives import describe_members
from imageframe.sinks.members import MemberTable
from imageframe.sinks.outcomes import read_outcomes
from imageframe.sources.tables import stream_table
from imageframe.storage import files
from imageframe.streaming import monitors, pictures
from tests import brute_force as brute
from tests.builders import append_to_table
from tests.checks import assert_rows_equal


@pytest.fixture
def piecewise(spark, odd_dir, tmp_path, monkeypatch):
    """Return a runner that feeds a table to a streaming job in three batches, restarting it for each.

    The second batch fails after the sink commit but before the checkpoint commit, which forces
    the job to replay that micro-batch on restart.
    """
    original_write_bytes = files.write_bytes

    def fail_after_commit(path, content):
        original_write_bytes(path, content)
        if "/_committed/" in path:
            raise InterruptedError("stopped by the test")

    def run_in_batches(table, start_job, *args):
        def process_available():
            stream_df = stream_table(spark, f"{tmp_path}/in", table)
            return start_job(stream_df, f"{tmp_path}/out", *args).result()

        rows = [tuple(row.values()) for row in brute.rows_of(odd_dir, table)]
        random.Random(5).shuffle(rows)
        for batch_idx in range(3):
            append_to_table(Path(tmp_path, "in"), table, rows[batch_idx::3])
            if batch_idx == 1:
                with monkeypatch.context() as patch, pytest.raises(
                    Exception, match="by the test"
                ):
                    patch.setattr(files, "write_bytes", fail_after_commit)
                    process_available()
            else:
                result_df = process_available()
        return result_df

    return run_in_batches


@pytest.mark.parametrize(
    "table, job, all_at_once",
    [
        (
            "model_outputs",
            monitors.hourly_class_counts,
            streams.stream_hourly_class_counts,
        ),
        ("model_outputs", monitors.running_metrics, streams.stream_running_metrics),
        (
            "model_outputs",
            monitors.model_disagreements,
            streams.stream_model_disagreements,
        ),
        ("epoch_history", monitors.best_epochs, streams.stream_best_epoch),
    ],
)
def test_monitors(spark, odd_dir, tmp_path, piecewise, table, job, all_at_once):
    assert_rows_equal(piecewise(table, job), all_at_once(spark, odd_dir))
    assert any(tmp_path.rglob("*.changelog")), "state should be kept in RocksDB"
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_ingestion(spark, odd_dir, tmp_path, piecewise):
    members_df = piecewise("image_archives", pictures.ingest_archives)
    assert_rows_equal(
        describe_members(members_df), streams.stream_ingest_archives(spark, odd_dir)
    )
    unreadable_rows = (
        MemberTable(spark, f"{tmp_path}/out", keep="first").unreadable().collect()
    )
    assert {"in/bad_first.tar.gz", "in/zero.tar", "in/page.tar"} <= {
        row.uri for row in unreadable_rows
    }


def test_classification(spark, odd_dir, piecewise, tiny_cnn, tiny_resnet):
    scored_df = piecewise(
        "image_archives", pictures.classify_archives, tiny_cnn, tiny_resnet
    )
    expected = [
        (delivery["delivery_id"], member_idx)
        for delivery, member_idx, _, content in brute.extract_archive_members(
            brute.load_sorted_deliveries(odd_dir)
        )
        if brute.decode(content) is not None
    ]
    assert_rows_equal(scored_df.select("delivery_id", "member_idx"), expected)


def test_labelling(spark, odd_dir, tmp_path, piecewise, tiny_resnet):
    labelled_df = piecewise("image_files", pictures.label_files, tiny_resnet).select(
        "filename"
    )
    undecodable_df = read_outcomes(spark, f"{tmp_path}/out").undecodable.select("path")
    paths = [row["path"] for row in brute.rows_of(odd_dir, "image_files")]
    assert_rows_equal(
        labelled_df.union(undecodable_df), zip(filter(brute.is_jpeg_named, paths))
    )
    assert_rows_equal(
        labelled_df, zip(filter(brute.is_jpeg_named, brute.pictures(odd_dir)))
    )


def test_job_with_trigger_interval_keeps_running(spark, odd_dir, tmp_path):
    rows = [tuple(row.values()) for row in brute.rows_of(odd_dir, "epoch_history")]
    append_to_table(tmp_path, "epoch_history", rows[:1])
    stream_df = stream_table(spark, str(tmp_path), "epoch_history")
    job = monitors.best_epochs(
        stream_df, f"{tmp_path}/out", interval="100 milliseconds"
    )
    try:
        job.query.processAllAvailable()
        assert job.read().count() == 1
        append_to_table(tmp_path, "epoch_history", rows[1:])
        job.query.processAllAvailable()
        assert job.read().count() == 5
    finally:
        job.query.stop()
