"""Spark SQL functions for unpacking archives and classifying their images.

Call :func:`register_functions` and :func:`register_network`, then run queries such as::

    SELECT a.uri, m.path,
           argmax_class(score_cnn(preprocess_image(decode_image(m.content), 'serve_cnn', 224)))
    FROM archives a, LATERAL explode_tar(a.content) m

All scalar functions propagate nulls, so undecodable members get a null class.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, udtf

from imageframe.functions.arrays import (
    TENSOR_SCHEMA,
    array_udf,
    batch_udf,
    read_cells,
    write_cells,
)
from imageframe.functions.codec import register_decoder
from imageframe.functions.images import prepare_picture
from imageframe.models.networks import Network
from imageframe.operators.partitioning import BYTES_PER_TASK, rebalance
from imageframe.operators.scoring import DEFAULT_BATCH_SIZE, LOGITS
from imageframe.sources.archives import get_rebalance_threshold, unpack_one

_MEMBERS_SQL = "SELECT a.uri, m.path, m.content FROM {archives} a, LATERAL explode_tar(a.content) m"
_ARGMAX_CLASS_SQL = """
    CREATE OR REPLACE TEMPORARY FUNCTION argmax_class(logits ARRAY<FLOAT>) RETURNS INT
    RETURN CASE WHEN size(array_compact(logits)) = size(logits)
                THEN array_position(logits, array_max(logits)) - 1 END
"""


class _ExplodeTar:
    def eval(self, content: bytes | None) -> Iterator[tuple]:
        for _, member_idx, path, member_content in unpack_one(content):
            if member_idx is not None:
                yield member_idx, path, member_content


def _preprocess_image(picture: np.ndarray, preset: str, size: int) -> np.ndarray:
    return prepare_picture(picture, preset, size)["tensor"]


def register_functions(spark: SparkSession) -> None:
    """Register ``explode_tar``, ``decode_image``, ``preprocess_image`` and ``argmax_class``."""
    member_schema = "member_idx int, path string, content binary"
    register_decoder(spark)
    spark.udf.register("preprocess_image", array_udf(_preprocess_image, TENSOR_SCHEMA))
    spark.udtf.register(
        "explode_tar", udtf(_ExplodeTar, returnType=member_schema, useArrow=True)
    )
    spark.sql(_ARGMAX_CLASS_SQL)


def explode_and_rebalance(
    archives: DataFrame, run_bytes: int = BYTES_PER_TASK
) -> DataFrame:
    """Extract members with ``explode_tar`` and rebalance them like ``unpack_and_rebalance``.

    ``archives`` must have ``uri``, ``n_bytes`` and ``content``, and the SQL functions must already
    be registered. Returns ``uri``, ``path`` and ``content``.
    """

    def explode_members(df: DataFrame) -> DataFrame:
        return archives.sparkSession.sql(_MEMBERS_SQL, archives=df)

    threshold = get_rebalance_threshold(archives, run_bytes)
    if threshold is None:
        return rebalance(explode_members(archives))
    is_large = col("n_bytes") > threshold
    return explode_members(archives.filter(~is_large)).union(
        rebalance(explode_members(archives.filter(is_large)))
    )


def register_network(
    spark: SparkSession,
    name: str,
    network: Network,
    batch_size: int = DEFAULT_BATCH_SIZE,
) -> None:
    """Register a UDF ``name(tensor)`` returning the network's logits for a preprocessed image."""

    def score_tensors(arrow_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cells = (
            cell for arrow_batch in arrow_batches for cell in read_cells(arrow_batch)
        )
        while batch := list(itertools.islice(cells, batch_size)):
            tensors = [cell for cell in batch if cell is not None]
            logits = iter(network.run(tensors) if tensors else ())
            yield write_cells(
                [None if cell is None else next(logits) for cell in batch], LOGITS
            )

    spark.udf.register(name, batch_udf(score_tensors, LOGITS))
