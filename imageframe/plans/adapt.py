"""Re-estimate ResNet-50's batch normalization statistics on a target image dataset."""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, sha2

from imageframe.functions.arrays import read_cells
from imageframe.functions.images import prepare_picture
from imageframe.functions.presets import TRAINING_PRESET
from imageframe.models import onnx_export
from imageframe.models.checkpoints import Checkpoint, InvalidCheckpointError
from imageframe.models.layouts import resnet_layers
from imageframe.models.networks import start_session
from imageframe.operators.decoding import decode_images
from imageframe.operators.partitioning import broadcast_if_small, task_count
from imageframe.operators.ranking import add_global_index
from imageframe.runtime import truncate_lineage, new_scratch_folder
from imageframe.sources.folders import scan_image_tree
from imageframe.storage import files
from imageframe.storage.tables import create_local_df
from imageframe.training.sums import sum_over_partitions

_STATISTICS_SCHEMA = (
    "norm string, channel int, n_images bigint, running_mean double, running_var double"
)


def _partition_by_batch(
    image_files: DataFrame, batch_size: int, n_tasks: int
) -> DataFrame:
    """Return ``batch`` and ``image``, with each batch contiguous within a single partition."""
    paths_df = truncate_lineage(decode_images(image_files, "drop").select("path"))
    index_df = add_global_index(paths_df, [sha2("path", 256)], "place")
    joined = image_files.select("path", "content").join(
        broadcast_if_small(index_df), "path"
    )
    batched_df = joined.withColumn("batch", floor(col("place") / batch_size))
    partitioned_df = batched_df.repartitionById(
        n_tasks, (col("batch") % n_tasks).cast("int")
    )
    return decode_images(partitioned_df.sortWithinPartitions("place")).select(
        "batch", "image"
    )


def _run(session, inputs: np.ndarray) -> np.ndarray:
    return session.run(None, {session.get_inputs()[0].name: inputs})[0]


def adapt_norm_statistics(
    spark: SparkSession,
    source: str | DataFrame,
    checkpoint: Checkpoint,
    output: str,
    batch_size: int = 32,
) -> DataFrame:
    """Recompute batch norm statistics in training mode and save the updated ``checkpoint``.

    Decodable images from a directory tree or table are batched in path hash order, so the result
    is independent of storage layout. Batches are processed in parallel, and their means and sample
    variances are averaged, weighted by batch size. Returns ``norm``, ``channel``, ``n_images``,
    ``running_mean`` and ``running_var``. If there are no images, nothing is saved and the result
    is empty.
    """
    spec = checkpoint.spec._replace(preset=TRAINING_PRESET)
    if spec.architecture != "resnet50":
        raise InvalidCheckpointError(f"{spec.model!r} is not a resnet50")
    layers = list(resnet_layers(spec))
    norms = [layer.norm for layer, _ in layers]
    widths = [layer.outputs for layer, _ in layers]
    n_positions = np.repeat([side * side for _, side in layers], widths)
    (stem_layer, side), folder = layers[0], new_scratch_folder(spark, "model")
    stem_path = f"{folder}/stem.onnx"
    stats_path = f"{folder}/statistics.onnx"
    files.write_bytes(stem_path, onnx_export.stem(spec, checkpoint.tensors))
    files.write_bytes(
        stats_path, onnx_export.build_batch_stats_model(spec, checkpoint.tensors, norms)
    )

    def compute_partition_stats(
        record_batches: Iterator[pa.RecordBatch],
    ) -> list[np.ndarray]:
        stem_session, stats_session = (
            start_session(files.read_bytes(path)) for path in (stem_path, stats_path)
        )
        n_images = np.zeros(1, int)
        sums = np.zeros((2, len(n_positions)))
        rows = (
            row
            for records in record_batches
            for row in zip(*map(read_cells, records.columns))
        )
        for _, batch in itertools.groupby(rows, itemgetter(0)):
            inputs = (
                prepare_picture(image, spec.preset, spec.input_size)
                for _, image in batch
            )
            features = np.stack(
                [_run(stem_session, sample["tensor"][None]) for sample in inputs]
            )
            batch_stats = _run(
                stats_session, features.reshape(-1, stem_layer.outputs, side, side)
            )
            means, variances = batch_stats.reshape(2, -1).astype(float)
            n_values = len(features) * n_positions
            sums += len(features) * np.stack(
                [means, variances * n_values / (n_values - 1).clip(1)]
            )
            n_images += len(features)
        return [n_images, *sums]

    image_files = scan_image_tree(spark, source, required=False)
    n_tasks = task_count(spark, image_files.agg(F.sum("size_bytes")).first()[0] or 0)
    batched_df = _partition_by_batch(image_files, batch_size, n_tasks)
    totals = sum_over_partitions(
        batched_df, compute_partition_stats, n_tasks, 2 * n_positions.nbytes
    )
    n_images, rows, tensors = (
        int(totals[0][0]) if totals else 0,
        [],
        dict(checkpoint.tensors),
    )
    if n_images:
        layer_stats = (
            np.split(total / n_images, np.cumsum(widths)) for total in totals[1:]
        )
        for norm, mean, variance in zip(norms, *layer_stats):
            tensors |= {f"{norm}.running_mean": mean, f"{norm}.running_var": variance}
            rows += [
                (norm, i, n_images, *stats)
                for i, stats in enumerate(zip(mean, variance))
            ]
        Checkpoint.from_arrays(spec, tensors).save(spark, output)
    return create_local_df(spark, rows, _STATISTICS_SCHEMA)
