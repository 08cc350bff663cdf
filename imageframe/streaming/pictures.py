"""Streaming jobs that unpack, classify and label images.

Each job takes a stream and an output folder. Without a trigger ``interval`` such as ``"1 minute"``,
it processes the available data and stops. Restarting with the same folder resumes the job with
exactly-once semantics. Corrupt archives and files are recorded and never fail the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from imageframe.functions.paths import has_jpeg_name
from imageframe.models.checkpoints import Checkpoint
from imageframe.operators.partitioning import rebalance_scan
from imageframe.operators.scoring import score_files, with_predictions
from imageframe.plans.classify import score_archives, service_networks
from imageframe.plans.label import load_labelling_networks
from imageframe.sinks.csv import read_predictions_csv, write_csv
from imageframe.sinks.members import MemberTable
from imageframe.sinks.outcomes import read_outcomes, write_outcomes
from imageframe.storage.versions import VersionedFolder
from imageframe.streaming.runner import StreamingJob, process_image_stream


def ingest_archives(
    deliveries: DataFrame, output: str, interval: str | None = None
) -> StreamingJob:
    """Maintain a ``MemberTable`` of each URI's earliest delivery, even if it arrives late."""
    table = MemberTable(deliveries.sparkSession, output, keep="first")

    def merge_batch(batch_df: DataFrame, _: int) -> None:
        table.merge(rebalance_scan(batch_df))

    return StreamingJob(
        process_image_stream(deliveries, output, merge_batch, interval), table.read
    )


def classify_archives(
    deliveries: DataFrame,
    output: str,
    cnn: Checkpoint,
    resnet50: Checkpoint,
    interval: str | None = None,
) -> StreamingJob:
    """Classify each delivery's images with both models and append to a predictions table."""
    spark = deliveries.sparkSession
    networks = service_networks(spark, cnn, resnet50)
    table = VersionedFolder(spark, output)

    def classify(archives: DataFrame, partitions: int | None) -> DataFrame:
        return with_predictions(
            score_archives(archives, networks, partitions), networks
        )

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.has_batch(batch_id):
            with table.append(batch_id) as folder:
                write_outcomes(
                    classify(rebalance_scan(batch_df), partitions=None), folder
                )

    schema = classify(deliveries, partitions=0).drop("outcome").schema
    query = process_image_stream(deliveries, output, append_batch, interval)
    return StreamingJob(query, lambda: read_outcomes(spark, output, schema).scored)


def label_files(
    image_files: DataFrame,
    output: str,
    checkpoint: Checkpoint,
    interval: str | None = None,
) -> StreamingJob:
    """Append a CSV record with the full path and predicted class of each ``*.jp*g`` file."""
    spark = image_files.sparkSession
    networks = load_labelling_networks(spark, checkpoint)
    table = VersionedFolder(spark, output)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.has_batch(batch_id):
            predictions = with_predictions(
                score_files(rebalance_scan(batch_df), networks), networks
            )
            with table.append(batch_id) as folder:
                scored = write_outcomes(predictions, folder).scored
                write_csv(
                    scored.select("path", "model_pred").toDF("filename", "pred"), folder
                )

    jpeg_files = image_files.filter(has_jpeg_name()).select("path", "content")
    query = process_image_stream(jpeg_files, output, append_batch, interval)
    return StreamingJob(query, lambda: read_predictions_csv(spark, output))
