"""Partitioning, broadcast join and caching utilities."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    lit,
    pmod,
    shiftright,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

from imageframe.runtime import truncate_lineage

DEFAULT_PARTITIONS = 8
BYTES_PER_TASK = 128 << 20
# About 100 MB per executor for rows with a few numeric columns.
MAX_BROADCAST_ROWS = 2_000_000

_MIN_SPLITS_PER_CORE = 4
_MAX_PRUNING_FILES = 100_000


def task_count(spark: SparkSession, n_bytes: int = 0) -> int:
    """Return the task count: at least eight, one per core, and one per 128 MiB of input."""
    cores = spark.sparkContext.defaultParallelism
    return max(DEFAULT_PARTITIONS, cores, math.ceil(n_bytes / BYTES_PER_TASK))


def rebalance(
    rows: DataFrame, n_partitions: int | None = None, n_bytes: int = 0
) -> DataFrame:
    """Repartition rows evenly into ``n_partitions`` partitions to remove input skew.

    Pass 0 to skip repartitioning, or None to use :func:`task_count` for ``n_bytes`` of input.
    """
    if n_partitions is None:
        n_partitions = task_count(rows.sparkSession, n_bytes)
    return rows.repartition(n_partitions) if n_partitions else rows


def rebalance_scan(scan_df: DataFrame) -> DataFrame:
    """Repartition a file scan that has too few splits to keep every core busy.

    Processing images costs far more than shuffling them, so a small input is worth repartitioning.
    A large input already has enough splits and is never shuffled.
    """
    cores = scan_df.sparkSession.sparkContext.defaultParallelism
    n_splits = scan_df.rdd.getNumPartitions()
    if n_splits >= _MIN_SPLITS_PER_CORE * cores:
        return scan_df
    return scan_df.repartition(cores * max(1, n_splits // cores))


def limit_partition_rows(rows: DataFrame, max_rows: int) -> DataFrame:
    """Repartition if any partition exceeds ``max_rows``, ahead of expensive per-row work.

    The new partition count is a multiple of the core count to avoid a straggler in the last wave.
    """
    partition_counts = rows.groupBy(spark_partition_id()).count()
    n_rows, max_count = partition_counts.agg(F.sum("count"), F.max("count")).first()
    if not n_rows or max_count <= max_rows:
        return rows
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rebalance(rows, cores * math.ceil(n_rows / (cores * max_rows)))


def broadcast_if_small(
    rows: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Materialize a narrow join input and add a broadcast hint if it has at most ``max_rows`` rows.

    Broadcasting avoids shuffling the other side, which holds the images. Larger inputs get a
    sort-merge join hint instead.
    """
    rows = truncate_lineage(rows)
    return broadcast(rows) if rows.count() <= max_rows else rows.hint("merge")


def split_by_bloom_filter(
    rows: DataFrame, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches for single-column ``keys_df``.

    ``rows`` is not shuffled. The Bloom filter uses one hash function and is broadcast as at most
    :data:`MAX_BROADCAST_ROWS` 64-bit words, regardless of the number of keys.
    """
    key_hash = xxhash64(*keys_df.columns)
    word_index = pmod(shiftright(key_hash, 6), lit(MAX_BROADCAST_ROWS)).alias("_word")
    mask = call_function(
        "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bloom_df = keys_df.groupBy(word_index).agg(bit_or(mask).alias("_bits"))
    joined = rows.select("*", word_index).join(
        broadcast(truncate_lineage(bloom_df)), "_word", "left"
    )
    is_hit = zeroifnull("_bits").bitwiseAND(mask) != 0
    return joined.filter(is_hit).select(rows.columns), joined.filter(~is_hit).select(
        rows.columns
    )


def prune_files(
    scan_df: DataFrame, filter_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Prune files with no rows passing ``filter_fn``, so the returned scan does not open them.

    The input is returned unchanged if it is not a file scan or has too many matching files to list.
    """
    try:
        file_path = scan_df.metadataColumn("_metadata")["file_path"]
    except AnalysisException:
        return scan_df
    matching_files = (
        filter_fn(scan_df.withColumn("_file", file_path)).select("_file").distinct()
    )
    paths = [path for (path,) in matching_files.limit(_MAX_PRUNING_FILES + 1).collect()]
    return (
        scan_df
        if len(paths) > _MAX_PRUNING_FILES
        else scan_df.filter(file_path.isin(paths))
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the context; lost partitions are recomputed."""
    rows = rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
