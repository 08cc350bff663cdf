"""Batch inference queries over image files, frames and archives."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_max,
    col,
    create_map,
    explode,
    from_json,
    get,
    lit,
    size,
    transform,
)

from imageframe import sql
from imageframe.functions.logits import argmax_class, dog_margin, predicted_class
from imageframe.functions.paths import has_suffix
from imageframe.models.checkpoints import load_checkpoint, load_valid_checkpoints
from imageframe.models.exported import load_exported_models
from imageframe.models.networks import Network, distribute_networks
from imageframe.operators.scoring import (
    explode_logits,
    score_images,
    score_native_frames,
)
from imageframe.plans import classify, evaluate, finetune, label
from imageframe.queries import inputs
from imageframe.runtime import new_scratch_folder
from imageframe.sinks.csv import read_csv_per_source
from imageframe.sinks.outcomes import read_outcomes
from imageframe.sinks.tar import pack_image_folders
from imageframe.sources.archives import get_first_deliveries
from imageframe.sources.tables import read_table

_PREDICTION_COLUMNS = ["uri", "member_idx", "path", "cnn_pred", "resnet50_pred"]
_BENCHMARK_SETTINGS = [(8, 8), (4, 8), (8, 32)]
_CLASS_COUNTS_SQL = """
    WITH scored AS (
        SELECT uri, score_cnn(preprocess_image(image, 'serve_cnn', {size})) AS logits
        FROM (SELECT uri, decode_image(struct(content, path)) AS image FROM {members})
    ), counts AS (
        SELECT uri, count_if(pred = 0) AS n_cat, count_if(pred = 1) AS n_dog
        FROM (SELECT uri, argmax_class(logits) AS pred FROM scored)
        GROUP BY uri
    )
    SELECT uri, coalesce(n_cat, 0) AS n_cat, coalesce(n_dog, 0) AS n_dog
    FROM {archives} LEFT JOIN counts USING (uri)
"""


def _logit_columns() -> list[Column]:
    """Return the cat logit, dog logit and predicted class as separate columns."""
    return [
        get("logits", 0).cast("double").alias("logit_cat"),
        get("logits", 1).cast("double").alias("logit_dog"),
        predicted_class(dog_margin()).alias("pred"),
    ]


def _score_images(spark: SparkSession, data_dir: str, network: Network) -> DataFrame:
    scored = score_images(
        inputs.read_decoded_images(spark, data_dir), {"model": network}
    )
    return explode_logits(scored).select("path", *_logit_columns())


def score_cnn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the small CNN's logits for every decodable file."""
    (cnn,) = inputs.load_serving_checkpoints(spark, data_dir, "cnn")
    return _score_images(spark, data_dir, Network.from_checkpoint(spark, cnn))


def score_resnet50(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ResNet-50's logits for every decodable file."""
    (resnet50,) = inputs.load_serving_checkpoints(spark, data_dir, "resnet50")
    return _score_images(spark, data_dir, Network.from_checkpoint(spark, resnet50))


def score_exported_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid ONNX model's logits and top class for every decodable file."""
    models = load_exported_models(spark, data_dir)
    networks = {name: model.network for name, model in models.items()}
    scored = explode_logits(
        score_images(inputs.read_decoded_images(spark, data_dir), networks)
    )
    class_names_json = json.dumps(
        {name: model.class_names for name, model in models.items()}
    )
    class_names = from_json(lit(class_names_json), "map<string, array<string>>")[
        col("model")
    ]
    class_name = get(class_names, "pred").alias("class_name")
    classified = scored.withColumn("pred", argmax_class())
    return classified.select("path", "model", "pred", class_name, "logits")


def score_native_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score greyscale, RGB and RGBA frames, adapting the CNN's first layer to each channel count."""
    (cnn,) = inputs.load_serving_checkpoints(spark, data_dir, "cnn")
    model_bytes = 4 * cnn.spec.n_values()
    networks = [
        Network.from_checkpoint(
            spark, cnn.with_channels(n_channels), bytes_beside=i * model_bytes
        )
        for i, n_channels in enumerate((1, 3, 4))
    ]
    frames = inputs.read_valid_frames(spark, data_dir).withColumn(
        "n_channels", col("image.n_channels")
    )
    return score_native_frames(frames, networks).select(
        "frame_id", "n_channels", *_logit_columns()
    )


def score_all_checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all valid frames with every valid checkpoint in a single pass."""
    networks = distribute_networks(spark, load_valid_checkpoints(spark, data_dir))
    scored = score_images(inputs.read_valid_frames(spark, data_dir), networks)
    return explode_logits(scored).select("frame_id", "model", *_logit_columns())


def extract_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save backbone features for each image and its mirrored copy, and return summary statistics."""
    images = (
        inputs.image_files(spark, data_dir)
        .filter(has_suffix())
        .select("path", "content")
    )
    backbone = load_checkpoint(spark, data_dir, "resnet50")
    features = finetune.extract_features(
        images, backbone, new_scratch_folder(spark, "features")
    ).scored

    def array_sum(values: Column) -> Column:
        return aggregate(values, lit(0.0), lambda acc, x: acc + x)

    views = create_map(lit(False), "features", lit(True), "mirrored_features")
    vector = col("vector").cast("array<double>")
    return features.select("path", explode(views).alias("mirrored", "vector")).select(
        "path",
        "mirrored",
        size(vector).alias("n_features"),
        array_sum(vector).alias("feature_sum"),
        array_max(vector).alias("max_feature"),
        array_sum(transform(vector, lambda x, i: (i + 1) * x)).alias("weighted_sum"),
    )


def classify_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job: store the delivered archives and classify their images with both models."""
    cnn, resnet50 = inputs.load_serving_checkpoints(spark, data_dir)
    store = new_scratch_folder(spark, "store")
    output = new_scratch_folder(spark, "predictions")
    deliveries = inputs.deliveries(spark, data_dir)
    report = classify.classify_archives(spark, deliveries, store, output, cnn, resnet50)
    return report.outcomes.scored.select(*_PREDICTION_COLUMNS)


def classify_new_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predictions after three incremental runs: early deliveries, all, and a rerun of all."""
    networks = distribute_networks(
        spark, inputs.load_serving_checkpoints(spark, data_dir)
    )
    deliveries = inputs.deliveries(spark, data_dir)
    output = new_scratch_folder(spark, "predictions")
    initial_load = deliveries.filter(col("delivered_at") < inputs.FIRST_LOAD_END)
    for run_no, source in enumerate([initial_load, deliveries, deliveries], start=1):
        classify.classify_new_archives(spark, source, output, networks, run_no)
    return read_outcomes(spark, output).scored.select(*_PREDICTION_COLUMNS, "run_no")


def benchmark_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark the main job's scoring under three partition and batch settings."""
    cnn, resnet50 = inputs.load_serving_checkpoints(spark, data_dir)
    deliveries = inputs.deliveries(spark, data_dir)
    return classify.benchmark_scoring(
        spark, deliveries, cnn, resnet50, _BENCHMARK_SETTINGS
    )


def pack_and_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack each dataset's image files into a tar archive and classify its members."""
    networks = distribute_networks(
        spark, inputs.load_serving_checkpoints(spark, data_dir)
    )
    image_files = read_table(spark, data_dir, "image_files")
    manifest = pack_image_folders(
        image_files, new_scratch_folder(spark, "packed")
    ).manifest
    archives = manifest.withColumnRenamed("dataset", "uri")
    outcomes = classify.write_archive_scores(
        archives, new_scratch_folder(spark, "scores"), networks
    )
    key_columns = [col("uri").alias("dataset"), col("path").alias("member_name")]
    return outcomes.scored.select(*key_columns, "cnn_pred", "resnet50_pred")


def class_counts_by_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the CNN's cat and dog predictions per stored archive using Spark SQL."""
    (cnn,) = inputs.load_serving_checkpoints(spark, data_dir, "cnn")
    sql.register_functions(spark)
    sql.register_network(spark, "score_cnn", Network.from_checkpoint(spark, cnn))
    archives = get_first_deliveries(inputs.deliveries(spark, data_dir))
    members = sql.explode_and_rebalance(archives)
    return spark.sql(
        _CLASS_COUNTS_SQL, archives=archives, members=members, size=cnn.spec.input_size
    )


def label_archives_to_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write predicted labels to one CSV output per stored archive and read the records back."""
    resnet50 = load_checkpoint(spark, data_dir, "resnet50")
    output = new_scratch_folder(spark, "labels")
    label.label_archives(spark, resnet50, inputs.deliveries(spark, data_dir), output)
    return read_csv_per_source(spark, output)


def label_folders_to_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write predicted labels to one CSV output per folder and read the records back."""
    resnet50 = load_checkpoint(spark, data_dir, "resnet50")
    output = new_scratch_folder(spark, "labels")
    label.label_folders(spark, resnet50, inputs.image_files(spark, data_dir), output)
    return read_csv_per_source(spark, output)


def evaluate_checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, dog precision and loss for each valid checkpoint on all labelled images."""
    checkpoints = load_valid_checkpoints(spark, data_dir)
    report = evaluate.evaluate_checkpoints(
        inputs.read_labelled_tree_files(spark, data_dir), checkpoints
    )
    return report.withColumnRenamed("n_rows", "n_images")


def sampled_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate both serving models' accuracy from a random sample of 1,000 labelled images."""
    checkpoints = [
        load_checkpoint(spark, data_dir, model) for model in inputs.SERVING_PRESETS
    ]
    report = evaluate.estimate_accuracy(
        inputs.read_labelled_tree_files(spark, data_dir), checkpoints
    )
    return report.select("model", col("n_rows").alias("n_sampled"), "accuracy")


def preset_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report predictions that change due to training-serving skew in image preprocessing."""
    checkpoints = inputs.load_serving_checkpoints(spark, data_dir)
    return evaluate.preset_mismatch(inputs.image_files(spark, data_dir), checkpoints)
