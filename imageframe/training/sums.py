"""Sum per-task arrays with a tree aggregation, so no single node receives them all.

Arrays are serialised as rows of binary chunks. At each level of the tree, Spark sums corresponding
chunks from at most 64 tasks. The CNN's 51 MB from each of thousands of tasks is therefore reduced
across the cluster, and only about one copy is collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor

from imageframe.operators.batches import map_batches
from imageframe.storage.tables import to_arrow_table, as_struct_type

PARTIAL_COLUMNS = "part int, dtype string, values binary"

FAN_IN = 64
CHUNK_VALUES = 1 << 17
# Collect partial sums to the driver as soon as their total size is within this limit.
MAX_COLLECT_BYTES = 32 << 20

PartitionAggregator = Callable[[Iterator[pa.RecordBatch]], Sequence[np.ndarray]]


def make_partial_row(values: np.ndarray) -> tuple:
    """Serialise a partial sum as a :data:`PARTIAL_COLUMNS` row. Must be called inside a task."""
    return TaskContext.get().partitionId(), values.dtype.name, values.tobytes()


def _sum_partials(partials: pa.Table) -> np.ndarray:
    """Add partial sums in partition order so that results are bitwise reproducible."""
    dtype = partials["dtype"][0].as_py()
    payloads = partials["values"]
    order = np.argsort(partials["part"].to_numpy(), kind="stable")
    return sum(np.frombuffer(payloads[i].as_buffer(), dtype) for i in order)


def reduce_partials(
    partials_df: DataFrame, key_cols: Sequence[str], n_partitions: int, at_most: int = 1
) -> DataFrame:
    """Tree-reduce partial sums from ``n_partitions`` tasks to ``at_most`` rows or fewer per key."""
    schema = partials_df.select(*key_cols, "part", "dtype", "values").schema

    def sum_bucket(key: tuple[pa.Scalar, ...], bucket: pa.Table) -> pa.Table:
        total = _sum_partials(bucket)
        row = (*(scalar.as_py() for scalar in key), total.dtype.name, total.tobytes())
        return to_arrow_table([row], schema)

    while n_partitions > at_most:
        bucketed_df = partials_df.withColumn("team", floor(col("part") / FAN_IN))
        partials_df = bucketed_df.groupBy(*key_cols, "team").applyInArrow(
            sum_bucket, schema
        )
        n_partitions = math.ceil(n_partitions / FAN_IN)
    return partials_df


def sum_over_partitions(
    df: DataFrame, aggregator: PartitionAggregator, n_tasks: int, n_bytes: int
) -> list[np.ndarray]:
    """Return the element-wise sums of the flat arrays that ``aggregator`` produces per partition.

    ``n_tasks`` is an upper bound on the partition count and ``n_bytes`` is the approximate size of
    one task's arrays. Empty partitions produce no arrays; if all are empty, so is the result.
    """
    schema = as_struct_type(f"array int, chunk int, {PARTIAL_COLUMNS}")

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for array_id, values in enumerate(aggregator(batches)):
            for chunk_id, offset in enumerate(range(0, len(values), CHUNK_VALUES)):
                row = (
                    array_id,
                    chunk_id,
                    *make_partial_row(values[offset : offset + CHUNK_VALUES]),
                )
                yield from to_arrow_table([row], schema).to_batches()

    partials_df = map_batches(df, aggregate_partition, schema)
    max_partials = max(1, MAX_COLLECT_BYTES // n_bytes)
    table = reduce_partials(
        partials_df, ["array", "chunk"], n_tasks, at_most=max_partials
    ).toArrow()

    chunks_by_array: dict[int, dict[int, list[pa.Table]]] = {}
    for i, key in enumerate(table.select(["array", "chunk"]).to_pylist()):
        chunks_by_array.setdefault(key["array"], {}).setdefault(
            key["chunk"], []
        ).append(table.slice(i, 1))
    return [
        np.concatenate(
            [
                _sum_partials(pa.concat_tables(chunks[chunk_id]))
                for chunk_id in sorted(chunks)
            ]
        )
        for _, chunks in sorted(chunks_by_array.items())
    ]
