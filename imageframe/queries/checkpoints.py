"""Queries for validating, saving and loading model checkpoints."""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col

from imageframe.models.validation import ERROR_COUNT_COLUMNS, CheckpointTables
from imageframe.operators.batches import map_batches
from imageframe.runtime import new_scratch_folder
from imageframe.storage.tables import to_arrow_table, as_struct_type


def validate_checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each checkpoint's invalid tensors by error type and report whether it is valid."""
    report_df = CheckpointTables.open(spark, data_dir).validate()
    return report_df.select("model", *ERROR_COUNT_COLUMNS, "sound")


VALIDATE_CHECKPOINTS_SQL = """
    WITH cnns AS (
        SELECT model, base_width AS w, input_size // 4 AS side
        FROM model_specs WHERE architecture = 'cnn'),
    resnets AS (SELECT model, base_width AS w FROM model_specs WHERE architecture = 'resnet50'),
    stages AS (SELECT *, unnest([1, 2, 3, 4]) AS stage, w * unnest([1, 2, 4, 8]) AS m FROM resnets),
    blocks AS (
        SELECT *, format('layer{}.{}.', stage, block) AS prefix,
               CASE WHEN block > 0 THEN 4 * m WHEN stage > 1 THEN 2 * m ELSE w END AS inputs
        FROM (SELECT *, unnest(range([3, 4, 6, 3][stage])) AS block FROM stages)),
    normed(model, layer, norm, shape) AS (
        SELECT model, 'conv1', 'bn1', [w, 3, 7, 7] FROM resnets UNION ALL
        SELECT model, prefix || 'conv1', prefix || 'bn1', [m, inputs, 1, 1] FROM blocks UNION ALL
        SELECT model, prefix || 'conv2', prefix || 'bn2', [m, m, 3, 3] FROM blocks UNION ALL
        SELECT model, prefix || 'conv3', prefix || 'bn3', [4 * m, m, 1, 1] FROM blocks UNION ALL
        SELECT model, prefix || 'downsample.0', prefix || 'downsample.1', [4 * m, inputs, 1, 1]
        FROM blocks WHERE block = 0),
    biased(model, layer, shape) AS (
        SELECT model, 'fc', [2, 32 * w] FROM resnets UNION ALL
        SELECT model, 'features.0', [w, 3, 3, 3] FROM cnns UNION ALL
        SELECT model, 'features.3', [2 * w, w, 3, 3] FROM cnns UNION ALL
        SELECT model, 'classifier.1', [128, 2 * w * side * side] FROM cnns UNION ALL
        SELECT model, 'classifier.3', [2, 128] FROM cnns),
    expected(model, tensor, shape) AS (
        SELECT model, layer || '.weight', shape FROM biased UNION ALL
        SELECT model, layer || '.bias', shape[:1] FROM biased UNION ALL
        SELECT model, layer || '.weight', shape FROM normed UNION ALL
        SELECT model, norm || '.num_batches_tracked', [] FROM normed UNION ALL
        SELECT model, norm || unnest(['.weight', '.bias', '.running_mean', '.running_var']),
               shape[:1]
        FROM normed),
    faults AS (
        SELECT model,
               CASE WHEN count(chunk) = 0 THEN 'missing'
                    WHEN e.shape IS NULL THEN 'unexpected'
                    WHEN bool_or(s.shape <> e.shape) THEN 'wrong_shape'
                    WHEN list_sort(list(chunk)) <> range(count(*))
                         OR bool_or(list_count(data) < len(data))
                         OR sum(len(data)) <> list_product([1] || e.shape) THEN 'incomplete'
               END AS fault
        FROM expected e FULL JOIN model_weights s USING (model, tensor)
        GROUP BY model, tensor, e.shape)
    SELECT model,
           (count(*) FILTER (fault = 'missing'))::INT AS n_missing,
           (count(*) FILTER (fault = 'unexpected'))::INT AS n_unexpected,
           (count(*) FILTER (fault = 'wrong_shape'))::INT AS n_wrong_shape,
           (count(*) FILTER (fault = 'incomplete'))::INT AS n_incomplete,
           count(fault) = 0 AND architecture IN ('cnn', 'resnet50') AS sound
    FROM model_specs LEFT JOIN faults USING (model) GROUP BY model, architecture
"""


def _checksum_tensors(weights_df: DataFrame) -> DataFrame:
    """Hash each tensor chunk by chunk to avoid materialising the full tensor in memory."""
    schema = as_struct_type(
        "model string, tensor string, shape string, n_values bigint, sha256 string"
    )

    def checksum_tensors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            (tuple(metadata.values()), data.values.to_numpy())
            for batch in batches
            for metadata, data in zip(
                batch.drop_columns("data").to_pylist(), batch["data"]
            )
        )
        rows = []
        for tensor_key, tensor_chunks in itertools.groupby(chunks, itemgetter(0)):
            digest, n_values = hashlib.sha256(), 0
            for _, values in tensor_chunks:
                digest.update(values.astype("<f4", copy=False))
                n_values += len(values)
            rows.append((*tensor_key, n_values, digest.hexdigest()))
        yield from to_arrow_table(rows, schema).to_batches()

    key_cols = ["model", "tensor"]
    shape = array_join(col("shape").cast("array<string>"), "x").alias("shape")
    sorted_df = weights_df.repartition(*key_cols).sortWithinPartitions(
        *key_cols, "chunk"
    )
    return map_batches(
        sorted_df.select(*key_cols, shape, "data"), checksum_tensors, schema
    )


def save_load_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the valid checkpoints, reload them and return a checksum for each tensor."""
    folder = new_scratch_folder(spark, "checkpoints")
    CheckpointTables.open(spark, data_dir).sound().save(folder)
    return _checksum_tensors(
        CheckpointTables.open(spark, folder).sound(strict=True).weights
    )
