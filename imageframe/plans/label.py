"""Label images in folders or archives with a single model, writing one CSV output per source.

Images are preprocessed with the training preset. Invalid files are listed alongside the CSV, or
fail the job if ``strict`` is set. A successful job overwrites any previous output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from imageframe.functions import paths
from imageframe.functions.presets import TRAINING_PRESET
from imageframe.models.checkpoints import Checkpoint
from imageframe.models.networks import Network
from imageframe.operators.scoring import score_files, with_predictions
from imageframe.plans.classify import score_archives
from imageframe.sinks.csv import write_csv_per_source
from imageframe.sinks.outcomes import Outcomes, write_outcomes
from imageframe.sources.archives import as_deliveries, get_first_deliveries
from imageframe.sources.folders import scan_image_folder
from imageframe.storage.versions import VersionedFolder


def load_labelling_networks(
    spark: SparkSession, checkpoint: Checkpoint
) -> dict[str, Network]:
    """Load the checkpoint with the training preset, keyed to produce the ``model_pred`` column."""
    return {
        "model": Network.from_checkpoint(spark, checkpoint).with_preset(TRAINING_PRESET)
    }


def _write_labels(
    scored_df: DataFrame, output: str, source: Column, filename: Column, order: str
) -> Outcomes:
    with VersionedFolder(scored_df.sparkSession, output).replace() as folder:
        outcomes = write_outcomes(with_predictions(scored_df, ["model"]), folder)
        columns = {"source": source, "filename": filename, "pred": col("model_pred")}
        write_csv_per_source(outcomes.scored.withColumns(columns), folder, order)
    return outcomes


def label_archives(
    spark: SparkSession,
    checkpoint: Checkpoint,
    source: str | DataFrame,
    output: str,
    *,
    strict: bool = False,
) -> Outcomes:
    """Label images in archives with a tar extension, writing full member names in archive order."""
    deliveries_df = as_deliveries(spark, source).filter(paths.has_archive_name("uri"))
    networks = load_labelling_networks(spark, checkpoint)
    scored_df = score_archives(
        get_first_deliveries(deliveries_df), networks, strict=strict
    )
    return _write_labels(scored_df, output, col("uri"), col("path"), order="member_idx")


def label_folders(
    spark: SparkSession,
    checkpoint: Checkpoint,
    source: str | DataFrame,
    output: str,
    *,
    strict: bool = False,
) -> Outcomes:
    """Label the ``*.jp*g`` files in a folder, or in every folder of a table, sorted by filename."""
    files_df = scan_image_folder(spark, source, required=False)
    scored_df = score_files(
        files_df, load_labelling_networks(spark, checkpoint), strict=strict
    )
    return _write_labels(
        scored_df, output, paths.parent_folder(), paths.base_name(), order="filename"
    )


def label_to_csv(
    spark: SparkSession,
    checkpoint: Checkpoint,
    source: str,
    output: str,
    *,
    strict: bool = False,
) -> Outcomes:
    """Label ``source`` as an archive if it has an archive extension, otherwise as a folder."""
    job = (
        label_archives if str(source).endswith(paths.ARCHIVE_ENDINGS) else label_folders
    )
    return job(spark, checkpoint, source, output, strict=strict)
