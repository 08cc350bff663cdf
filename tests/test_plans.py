"""Tests for physical plan properties that determine whether queries scale on a large cluster."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from imageframe.operators import partitioning
from imageframe.queries import files, images, reports, scoring
from imageframe.sources.archives import get_first_deliveries
from imageframe.sources.tables import read_table
from tests.builders import append_to_table, march_timestamp
from tests.checks import assert_rows_equal, get_physical_plan


def names(queries):
    return pytest.mark.parametrize("query", queries, ids=lambda query: query.__name__)


@pytest.fixture(autouse=True)
def nothing_looks_small(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@names(
    [
        images.preprocess_presets,
        images.augment_cnn_epochs,
        images.augment_head_epochs,
        scoring.score_cnn,
        scoring.evaluate_checkpoints,
        scoring.preset_mismatch,
        scoring.class_counts_by_sql,
    ]
)
def test_plan_has_one_decode_and_one_python_eval(spark, odd_dir, query):
    plan = get_physical_plan(query(spark, odd_dir))
    assert (plan.count("decode_image("), plan.count("ArrowEvalPython ")) == (1, 1)


@names(
    [
        files.index_by_path,
        files.epoch_minibatches,
        reports.sample_predictions,
        reports.most_confident_errors,
        reports.precision_by_threshold,
        reports.best_epoch,
        reports.run_throughput,
        reports.worker_scaling,
    ]
)
def test_plan_has_no_single_partition_exchange_or_cross_join(spark, odd_dir, query):
    plan = get_physical_plan(query(spark, odd_dir))
    assert not re.search("SinglePartition|CartesianProduct|NestedLoop", plan)


@names([reports.sample_predictions, reports.most_confident_errors])
def test_top_n_limit_is_applied_before_shuffle(spark, odd_dir, query):
    assert re.search(
        r"WindowGroupLimit.*Partial", get_physical_plan(query(spark, odd_dir))
    )


@names([files.label_by_prefix, files.label_rule_conflicts, files.epoch_minibatches])
def test_path_only_queries_prune_content_column(spark, odd_dir, query):
    assert "content" not in get_physical_plan(query(spark, odd_dir))


@names(
    [
        reports.model_agreement,
        reports.accuracy_and_precision,
        reports.approx_loss_quantiles,
    ]
)
def test_reports_use_one_pruned_scan_and_no_python_udfs(spark, odd_dir, query):
    plan = get_physical_plan(query(spark, odd_dir))
    assert plan.count("FileScan") == 1 and "path#" not in plan and "Python" not in plan


def test_split_and_delivery_deduplication_avoid_shuffle(spark, odd_dir):
    assert "Exchange" not in get_physical_plan(files.train_val_split(spark, odd_dir))
    plan = get_physical_plan(
        get_first_deliveries(read_table(spark, odd_dir, "image_archives"))
    )
    assert re.findall(r"\w*Exchange", plan) == ["BroadcastExchange"]


def test_only_duplicate_candidates_are_shuffled_above_broadcast_limit(spark, odd_dir):
    deliveries_df = read_table(spark, odd_dir, "image_archives")
    deduplicated_df = get_first_deliveries(deliveries_df, max_broadcast_rows=0)
    join_plan, passthrough_plan = re.split(
        r"\n   \+- ", get_physical_plan(deduplicated_df)
    )
    assert_rows_equal(deduplicated_df, get_first_deliveries(deliveries_df))
    assert "SortMergeJoin" in join_plan
    assert set(re.findall(r"\w*Exchange", passthrough_plan)) == {"BroadcastExchange"}
    candidates_df, unmatched_df = partitioning.split_by_bloom_filter(
        spark.range(5000), spark.range(0, 5000, 50)
    )
    assert_rows_equal(candidates_df, spark.range(0, 5000, 50))
    assert unmatched_df.count() == 4900


def test_content_is_not_read_from_files_without_pending_archives(spark, tmp_path):
    append_to_table(
        tmp_path,
        "image_archives",
        [(1, "old", march_timestamp(1), bytes(range(256)) * 99)],
    )
    (old_file,) = tmp_path.glob("*/*.parquet")
    content_chunk = pq.read_metadata(old_file).row_group(0).column(3)
    # Corrupt this file's content column so that any attempt to read it fails.
    with old_file.open("r+b") as file:
        file.seek(content_chunk.dictionary_page_offset)
        file.write(b"\xff" * content_chunk.total_compressed_size)
    append_to_table(
        tmp_path, "image_archives", [(2, "new", march_timestamp(2), b"tar")]
    )
    deliveries_df = partitioning.rebalance_scan(
        read_table(spark, tmp_path, "image_archives")
    )
    for skip_condition, expected in (("true", []), ("uri = 'old'", [(b"tar",)])):
        skip_df = (
            read_table(spark, tmp_path, "image_archives")
            .filter(skip_condition)
            .select("uri")
        )
        assert_rows_equal(
            get_first_deliveries(deliveries_df, skip_df).select("content"), expected
        )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        get_first_deliveries(deliveries_df)


@names(
    [images.preprocess_presets, images.augment_cnn_epochs, images.augment_head_epochs]
)
def test_image_rows_are_exploded_only_after_python_eval(spark, odd_dir, query):
    downstream, _, upstream = get_physical_plan(query(spark, odd_dir)).partition(
        "ArrowEvalPython "
    )
    assert "posexplode" in downstream and upstream.count("Generate ") == upstream.count(
        "explode(array("
    )


def test_scale_pixels_uses_one_python_eval(spark, odd_dir):
    assert (
        get_physical_plan(images.scale_pixels(spark, odd_dir)).count("ArrowEvalPython ")
        == 1
    )


def test_large_join_side_is_not_broadcast(spark):
    right_df = partitioning.broadcast_if_small(spark.range(10), max_rows=9)
    joined_df = spark.range(100).join(right_df, "id")
    assert "Broadcast" not in get_physical_plan(joined_df) and joined_df.count() == 10


def test_scan_is_rebalanced_only_when_underpartitioned(spark):
    parallelism = spark.sparkContext.defaultParallelism
    well_partitioned_df = spark.range(0, 1000, numPartitions=4 * parallelism)
    assert partitioning.rebalance_scan(well_partitioned_df) is well_partitioned_df
    single_partition_df = spark.range(0, 1000, numPartitions=1)
    partition_ids_df = partitioning.rebalance_scan(single_partition_df).select(
        spark_partition_id()
    )
    assert partition_ids_df.distinct().count() == parallelism
