"""Tests for the scoring operator and jobs on real files. Corrupt inputs are synthetic."""

import csv
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import count, count_distinct, length, spark_partition_id

from imageframe import sql
from imageframe.models import networks, onnx_export
from imageframe.models.layouts import ModelSpec
from imageframe.models.networks import Network, export_onnx, distribute_networks
from imageframe.operators.decoding import decode_images
from imageframe.operators.scoring import explode_logits, score_images
from imageframe.plans.label import label_to_csv
from imageframe.sinks.csv import read_csv_per_source
from imageframe.storage.versions import VersionedFolder
from tests import brute_force as brute
from tests import builders
from tests.builders import make_files_df, make_df, make_pet_png, make_tar, write_files
from tests.checks import assert_rows_equal, get_physical_plan, to_sorted_tuples

PET_IMAGES = {f"{n}.jpg": make_pet_png(n, n % 2) for n in (5, 30, 4, 200, 1, 10, 9)}


def predict_logits(spark, network, contents=PET_IMAGES):
    scored_df = score_images(
        decode_images(make_files_df(spark, contents)).coalesce(2), {"m": network}
    )
    outputs = dict(scored_df.select("path", "outputs.m").collect())
    return np.array([outputs[path] for path in contents])


def expected_logits(checkpoint, contents=PET_IMAGES):
    preprocess_args = checkpoint.spec.preset, checkpoint.spec.input_size
    inputs = (
        brute.preprocess(brute.decode(content), *preprocess_args)
        for content in contents.values()
    )
    return np.array([brute.forward(checkpoint.tensors, tensor) for tensor in inputs])


def test_logits_are_identical_across_batch_sizes_and_partitioning(
    spark, tiny_cnn, tiny_resnet
):
    models = distribute_networks(spark, [tiny_cnn, tiny_resnet])
    images_df = decode_images(
        make_files_df(spark, {"junk.jpg": b"junk", **PET_IMAGES, "none.jpg": None})
    )
    results = set()
    for n_partitions, batch_size, n_batches in [
        (1, 1, 7),
        (1, 3, 3),
        (1, 8, 1),
        (2, 32, 2),
    ]:
        scored_df = score_images(images_df.coalesce(n_partitions), models, batch_size)
        assert scored_df.filter("opens_batch").count() == n_batches
        assert scored_df.filter("outputs IS NULL").count() == 2
        results.add(
            repr(
                to_sorted_tuples(
                    explode_logits(scored_df).select("path", "model", "logits")
                )
            )
        )
    assert len(results) == 1


@pytest.mark.parametrize(
    "spec",
    [
        ModelSpec("wide", "resnet50", 40, 64, "eval"),
        ModelSpec("five", "cnn", 15, 3, "eval", 5),
    ],
)
def test_supports_custom_width_input_size_and_class_count(spark, spec):
    checkpoint = builders.checkpoint(spec)
    actual = predict_logits(spark, Network.from_checkpoint(spark, checkpoint))
    np.testing.assert_allclose(
        actual, expected_logits(checkpoint), rtol=1e-4, atol=1e-5
    )


@pytest.mark.parametrize("broadcast_limit", [networks.MAX_BROADCAST_BYTES, 0])
def test_onnx_and_checkpoint_models_score_with_and_without_broadcast(
    spark, tmp_path, tiny_cnn, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(networks, "MAX_BROADCAST_BYTES", broadcast_limit)
    export_onnx(spark, tiny_cnn, f"{tmp_path}/m.onnx")
    onnx_network = Network.from_onnx_file(
        spark, f"{tmp_path}/m.onnx", "serve_cnn", input_size=12
    )
    for network in (onnx_network, Network.from_checkpoint(spark, tiny_cnn)):
        actual = predict_logits(spark, network)
        np.testing.assert_allclose(actual, expected_logits(tiny_cnn), atol=1e-5)
    with pytest.raises(FileNotFoundError):
        Network.from_onnx_file(spark, f"{tmp_path}/none.onnx", "eval")


def test_broadcast_limit_applies_to_cumulative_model_size(
    spark, tiny_cnn, tiny_resnet, monkeypatch
):
    monkeypatch.setattr(
        networks, "MAX_BROADCAST_BYTES", 4 * tiny_resnet.spec.n_values()
    )
    resnet, cnn = distribute_networks(spark, [tiny_resnet, tiny_cnn]).values()
    assert [type(network.stages.value[0].model) for network in (resnet, cnn)] == [
        bytes,
        str,
    ]


def test_supports_onnx_file_with_fixed_batch_size(spark, tmp_path, tiny_resnet):
    model = onnx_export.convolutions(tiny_resnet.spec, tiny_resnet.tensors)
    write_files(tmp_path, {"m.onnx": model.encoded})
    fixed_batch_network = Network.from_onnx_file(
        spark, f"{tmp_path}/m.onnx", "serve_resnet", 32
    )
    backbone = Network.from_checkpoint(spark, tiny_resnet, features_only=True)
    np.testing.assert_array_equal(
        predict_logits(spark, fixed_batch_network), predict_logits(spark, backbone)
    )


def test_scoring_steps_are_callable_from_sql(spark, tiny_cnn):
    sql.register_functions(spark)
    sql.register_network(spark, "score_tiny", Network.from_checkpoint(spark, tiny_cnn))
    rows = spark.sql(
        """
        SELECT path, score_tiny(preprocess_image(decode_image(content), 'serve_cnn', 12)) AS logits
        FROM explode_tar(:archive) ORDER BY member_idx
        """,
        args={"archive": make_tar([*PET_IMAGES.items(), ("junk", b"junk")])},
    ).collect()
    assert rows[-1] == ("junk", None)
    actual = [row.logits for row in rows[:-1]]
    np.testing.assert_allclose(actual, expected_logits(tiny_cnn), atol=1e-5)
    array_exprs = ["array(1F, 3F, 3F)", "array(1F, NULL)", "array()", "NULL"]
    classes_df = spark.sql(
        "SELECT " + ", ".join(f"argmax_class({expr})" for expr in array_exprs)
    )
    assert classes_df.first() == (1, None, None, None)


def test_sql_explode_rebalances_skewed_archive_in_large_input(spark):
    sql.register_functions(spark)
    archives = {f"{n}.tar": make_tar(PET_IMAGES.items()) for n in range(30)} | {
        "huge": make_tar([*PET_IMAGES.items()] * 20)
    }
    df = make_df(
        spark,
        "image_archives",
        [(0, uri, None, data) for uri, data in archives.items()],
    )
    members_df = sql.explode_and_rebalance(
        df.withColumn("n_bytes", length("content")), run_bytes=20_000
    )
    assert "BatchEvalPython" not in get_physical_plan(members_df)
    per_archive = members_df.withColumn("task", spark_partition_id()).groupBy("uri")
    expected = [
        (uri, *((140, True) if uri == "huge" else (7, False))) for uri in archives
    ]
    assert_rows_equal(per_archive.agg(count("*"), count_distinct("task") > 1), expected)


def read_output_records(spark, output_dir):
    records = []
    for part_file in sorted(
        Path(VersionedFolder(spark, output_dir).latest()[5:]).rglob("*.csv")
    ):
        with part_file.open(newline="", encoding="utf-8") as file:
            header, *rows = csv.reader(file)
        assert header == ["filename", "pred"]
        records += [(name, int(pred)) for name, pred in rows]
    return records


def test_labels_are_written_in_order_and_overwrite_previous_output(
    spark, tmp_path, tiny_resnet
):
    contents = {**PET_IMAGES, "junk.jpg": b"junk"}
    write_files(tmp_path, {"pets.tar.gz": make_tar(contents.items(), "gz")})
    write_files(tmp_path / "pets", contents)
    expected_classes = expected_logits(tiny_resnet.with_preset("eval")).argmax(axis=1)
    output_dir = f"{tmp_path}/labels"
    for source, order_fn in (("pets.tar.gz", list), ("pets", sorted)):
        result = label_to_csv(spark, tiny_resnet, f"{tmp_path}/{source}", output_dir)
        assert [row.path.split("/")[-1] for row in result.undecodable.collect()] == [
            "junk.jpg"
        ]
        with pytest.raises(PySparkException, match="junk.jpg"):
            label_to_csv(
                spark, tiny_resnet, f"{tmp_path}/{source}", output_dir, strict=True
            )
        assert read_output_records(spark, output_dir) == order_fn(
            zip(PET_IMAGES, expected_classes)
        )
        assert {
            row.source for row in read_csv_per_source(spark, output_dir).collect()
        } == {source}


def test_unreadable_archive_is_reported_and_skipped_unless_strict(
    spark, tmp_path, tiny_resnet
):
    source = write_files(tmp_path, {"bad.tar": b"junk"}) + "/bad.tar"
    output_dir = f"{tmp_path}/labels"
    assert (
        label_to_csv(spark, tiny_resnet, source, output_dir)
        .unreadable_archives()
        .count()
        == 1
    )
    assert read_csv_per_source(spark, output_dir).isEmpty()
    with pytest.raises(PySparkException, match="bad.tar: unreadable"):
        label_to_csv(spark, tiny_resnet, source, output_dir, strict=True)
