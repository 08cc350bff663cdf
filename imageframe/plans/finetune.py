"""Train a new classification head on a frozen ResNet-50 backbone.

The backbone is frozen and the only augmentation is a horizontal flip, so each image has just two
feature vectors. They are computed once, and every epoch trains on that small table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, when

from imageframe.functions.labels import label_by_name_or_folder
from imageframe.functions.paths import JPEG_SUFFIXES
from imageframe.functions.presets import TRAINING_PRESET
from imageframe.models.checkpoints import Checkpoint, InvalidCheckpointError
from imageframe.models.layouts import RESNET_HEAD
from imageframe.models.networks import Network
from imageframe.operators.scoring import score_files
from imageframe.sinks.outcomes import Outcomes, write_outcomes
from imageframe.sources.folders import scan_image_tree
from imageframe.storage.versions import VersionedFolder
from imageframe.training.heads import HEAD_SETTINGS, LinearHead, train_heads
from imageframe.training.parallel import TrainingSettings
from imageframe.training.runs import TrainingRun


def extract_features(
    image_files: DataFrame, backbone: Checkpoint, output: str, *, strict: bool = False
) -> Outcomes:
    """Save each image's backbone embeddings as ``features`` and ``mirrored_features``."""
    spark = image_files.sparkSession
    network = Network.from_checkpoint(spark, backbone, features_only=True)
    network = network.with_preset(TRAINING_PRESET)
    views = {"features": network, "mirrored_features": network.on_mirror_image()}
    scored_df = score_files(image_files, views, strict=strict)
    features_df = scored_df.withColumns({view: col("outputs")[view] for view in views})
    with VersionedFolder(spark, output).replace() as folder:
        return write_outcomes(features_df.drop("outputs", "opens_batch"), folder)


def with_head(backbone: Checkpoint, head: LinearHead) -> Checkpoint:
    """Return the backbone with a new head and the preset that the head was trained with."""
    spec = backbone.spec._replace(preset=TRAINING_PRESET, n_classes=len(head.bias))
    head_tensors = {
        f"{RESNET_HEAD}.weight": head.weight,
        f"{RESNET_HEAD}.bias": head.bias,
    }
    return Checkpoint.from_arrays(spec, {**backbone.tensors, **head_tensors})


def finetune_resnet(
    spark: SparkSession,
    source: str | DataFrame,
    backbone: Checkpoint,
    output: str,
    settings: TrainingSettings = HEAD_SETTINGS,
    *,
    suffixes: str = JPEG_SUFFIXES,
    augment: bool = True,
    strict: bool = False,
) -> TrainingRun:
    """Fine-tune on a directory tree or table of images labelled by file name or folder.

    A full checkpoint is saved after each new best epoch. Unlabelled and undecodable files are
    excluded, or fail the job if ``strict``.
    """
    if backbone.spec.architecture != "resnet50":
        raise InvalidCheckpointError(f"{backbone.spec.model!r} is not a resnet50")
    image_files = scan_image_tree(spark, source, suffixes)
    labelled = image_files.withColumn("label", label_by_name_or_folder(strict=strict))
    # Keep unlabelled files for reporting, but null their content to skip decoding.
    content = when(isnotnull("label"), col("content")).alias("content")
    outcomes = extract_features(
        labelled.select("path", "label", content),
        backbone,
        f"{output}/features",
        strict=strict,
    )

    run = TrainingRun(spark, output)
    exclusion_reason = when(isnull("label"), "unlabelled").otherwise(col("reason"))
    all_files = outcomes.scored.unionByName(outcomes.undecodable)
    split = run.draw_split(all_files, "path", exclusion_reason, settings)

    features_df = (
        outcomes.scored if augment else outcomes.scored.drop("mirrored_features")
    )
    n_features = backbone.tensors[f"{RESNET_HEAD}.weight"].shape[1]
    rates = [settings.learning_rate]
    for ((result, head),) in train_heads(
        features_df, "path", n_features, split, settings, rates
    ):
        if run.is_best(result):
            with_head(backbone, head).save(spark, run.model_folder)
        run.record(result)
    return run
