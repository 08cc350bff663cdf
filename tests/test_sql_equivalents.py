"""Test that each query expressible in plain SQL matches its SQL equivalent run in DuckDB."""

from pathlib import Path

import duckdb
import pytest

from imageframe.queries import archives, checkpoints, files, images, reports, streams
from imageframe.sources.tables import SCHEMAS
from tests.checks import assert_rows_equal

SQL_EQUIVALENTS = {
    archives.scan_archives: archives.SCAN_ARCHIVES_SQL,
    archives.ingest_archives: archives.INGEST_ARCHIVES_SQL,
    archives.pack_image_folders: archives.PACK_IMAGE_FOLDERS_SQL,
    files.scan_image_folders: files.SCAN_IMAGE_FOLDERS_SQL,
    files.scan_image_tree: files.SCAN_IMAGE_TREE_SQL,
    files.index_by_path: files.INDEX_BY_PATH_SQL,
    files.label_by_prefix: files.LABEL_BY_PREFIX_SQL,
    files.label_by_name_or_folder: files.LABEL_BY_NAME_OR_FOLDER_SQL,
    files.label_rule_conflicts: files.LABEL_RULE_CONFLICTS_SQL,
    images.to_rgb: images.TO_RGB_SQL,
    checkpoints.validate_checkpoints: checkpoints.VALIDATE_CHECKPOINTS_SQL,
    reports.argmax_class: reports.ARGMAX_CLASS_SQL,
    reports.format_predictions: reports.FORMAT_PREDICTIONS_SQL,
    reports.sample_predictions: reports.SAMPLE_PREDICTIONS_SQL,
    reports.model_agreement: reports.MODEL_AGREEMENT_SQL,
    reports.accuracy_and_precision: reports.ACCURACY_AND_PRECISION_SQL,
    reports.mean_cross_entropy: reports.MEAN_CROSS_ENTROPY_SQL,
    reports.precision_by_threshold: reports.PRECISION_BY_THRESHOLD_SQL,
    reports.most_confident_errors: reports.MOST_CONFIDENT_ERRORS_SQL,
    reports.write_predictions_csv: reports.WRITE_PREDICTIONS_CSV_SQL,
    reports.upsert_latest_predictions: reports.UPSERT_LATEST_PREDICTIONS_SQL,
    reports.best_epoch: reports.BEST_EPOCH_SQL,
    reports.compare_training_settings: reports.COMPARE_TRAINING_SETTINGS_SQL,
    reports.run_throughput: reports.RUN_THROUGHPUT_SQL,
    reports.worker_scaling: reports.WORKER_SCALING_SQL,
    streams.stream_hourly_class_counts: streams.HOURLY_CLASS_COUNTS_SQL,
    streams.stream_running_metrics: streams.RUNNING_METRICS_SQL,
    streams.stream_model_disagreements: streams.MODEL_DISAGREEMENTS_SQL,
    streams.stream_best_epoch: streams.BEST_EPOCH_PER_RUN_SQL,
}


@pytest.fixture(scope="module")
def database(data_dir):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*" if path.is_dir() else path)
            ).create_view(name)
        yield connection


@pytest.mark.parametrize("query", SQL_EQUIVALENTS, ids=lambda query: query.__name__)
def test_query_matches_sql_equivalent(spark, data_dir, database, query):
    expected = database.sql(SQL_EQUIVALENTS[query])
    actual_df = query(spark, data_dir)
    expected_rows = expected.fetchall()
    assert expected_rows
    assert actual_df.columns == expected.columns
    assert_rows_equal(actual_df, expected_rows)
