"""Row indexing, exact-size random sampling and top-N selection without a single-partition sort."""

from __future__ import annotations

import bisect
import itertools
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
    xxhash64,
)

from imageframe.runtime import truncate_lineage
from imageframe.storage.tables import create_local_df

# The cutoff search narrows the range of random bits 64-fold until at most this many rows remain.
MAX_SORTED_ROWS = 500_000
_SEARCH_BITS = 6
# monotonically_increasing_id stores the row number in this many low bits, below the partition ID.
_ROW_BITS = 33


def _bucket_id(bits_col: str, n_bits: int) -> Column:
    """Return the leading bits, which split the random order into balanced, contiguous buckets."""
    return shiftright(bits_col, 64 - n_bits)


def position_in_partition() -> Column:
    """Return the zero-based index within a partition; deterministic if sorted by a unique key."""
    return monotonically_increasing_id().bitwiseAND((1 << _ROW_BITS) - 1)


def add_global_index(df: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """Add a zero-based global row index in the given sort order.

    Rows are range-partitioned, sorted and materialized to shared storage. Only one count per
    partition is collected to convert partition-local indices to global ones.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    index_cols = {"_partition": spark_partition_id(), name: position_in_partition()}
    indexed_df = truncate_lineage(sorted_df.withColumns(index_cols))
    offsets, offset = [], 0
    for partition, n_rows in sorted(indexed_df.groupBy("_partition").count().collect()):
        offsets.append((partition, offset))
        offset += n_rows
    offsets_df = create_local_df(
        df.sparkSession, offsets, "_partition int, _start bigint"
    )
    joined = indexed_df.join(broadcast(offsets_df), "_partition")
    return joined.select(*df.columns, (col(name) + col("_start")).alias(name))


def add_random_index(
    df: DataFrame, groups: Sequence[str], bits: Column, key: Sequence[str], name: str
) -> DataFrame:
    """Add a zero-based row index within each group, ordered by random ``bits``.

    Groups are indexed per bucket, so even a heavily skewed group is spread across all tasks and
    only its few bucket counts per task are combined. The unique ``key`` breaks ties.
    """
    n_bits = (
        4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ).bit_length()
    bucketed_df = df.withColumn("_bits", bits).withColumn(
        "_slice", _bucket_id("_bits", n_bits)
    )
    bucket_cols = [*groups, "_slice"]
    cumulative_count = F.sum("count").over(
        Window.partitionBy(*groups).orderBy("_slice")
    )
    counts = bucketed_df.groupBy(*bucket_cols).count()
    offsets_df = counts.select(
        *bucket_cols, (cumulative_count - col("count")).alias("_start")
    )
    local_index = (
        row_number().over(Window.partitionBy(*bucket_cols).orderBy("_bits", *key)) - 1
    )
    joined = bucketed_df.join(offsets_df, bucket_cols, "left")
    return joined.select(*df.columns, (col("_start") + local_index).alias(name))


class RandomSubset(NamedTuple):
    """An exact-size random subset, expressed as a predicate for any table with the same key."""

    n_rows: int
    n_chosen: int
    is_chosen: Column


def _count_by_bucket(df: DataFrame, n_bits: int) -> dict[int, int]:
    return dict(sorted(df.groupBy(_bucket_id("bits", n_bits)).count().collect()))


def _find_nth_lowest(df: DataFrame, n: int, counts: dict[int, int], n_bits: int) -> Row:
    """Return the ``n``-th row (one-based) ordered by ``bits`` and ``key``, given bucket counts."""
    offsets = list(itertools.accumulate(counts.values(), initial=0))
    idx = bisect.bisect_left(offsets, n) - 1
    bucket = list(counts)[idx]
    bucket_df = df.filter(_bucket_id("bits", n_bits) == bucket)
    local_rank = n - offsets[idx]
    next_n_bits = n_bits + _SEARCH_BITS
    if counts[bucket] > MAX_SORTED_ROWS and next_n_bits <= 64:
        return _find_nth_lowest(
            bucket_df, local_rank, _count_by_bucket(bucket_df, next_n_bits), next_n_bits
        )
    return (
        bucket_df.orderBy("bits", "key")
        .limit(local_rank)
        .agg(F.max(struct("*")))
        .first()[0]
    )


def select_random_subset(
    df: DataFrame, key: str, bits: Column, size_fn: Callable[[int], int]
) -> RandomSubset:
    """Select the ``size_fn(n)`` rows with the lowest random ``bits`` out of ``n`` total rows.

    Bucket counts narrow down the cutoff, and only the bucket containing it is sorted. The input
    rows are never shuffled. ``key`` must be unique.
    """
    keys_df = df.select(bits.alias("bits"), col(key).alias("key"))
    counts = _count_by_bucket(keys_df, _SEARCH_BITS)
    n_rows = sum(counts.values())
    n_chosen = min(n_rows, size_fn(n_rows))
    if n_chosen == 0:
        return RandomSubset(n_rows, 0, lit(False))
    cutoff = _find_nth_lowest(keys_df, n_chosen, counts, _SEARCH_BITS)
    is_chosen = (bits < cutoff.bits) | (
        (bits == cutoff.bits) & (col(key) <= cutoff.key)
    )
    return RandomSubset(n_rows, n_chosen, is_chosen)


def top_n_per_group(
    df: DataFrame, groups: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with their one-based rank in ``place``.

    No task receives a whole group: Spark limits each input partition to ``limit`` rows per group
    before the shuffle. Above ``windowGroupLimitThreshold``, a salted first pass does this instead.
    """

    def filter_top_n(candidates: DataFrame, *partition_cols: Column | str) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*partition_cols).orderBy(*order))
        return candidates.withColumn("place", rank).filter(col("place") <= limit)

    if limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = filter_top_n(df, *groups, pmod(xxhash64(*df.columns), lit(1024)))
    return filter_top_n(df, *groups)
