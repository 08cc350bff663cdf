"""Dataset ordering, splitting, batching and sampling, all reproducible from a seed."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    ceil,
    col,
    count_if,
    lit,
    pmod,
    spark_partition_id,
    split,
    struct,
    when,
    xxhash64,
)

from imageframe.functions.draws import DEFAULT_SEED, RowRandomizer
from imageframe.operators.augmentation import for_each_epoch
from imageframe.operators.decoding import drop_undecodable
from imageframe.operators.partitioning import DEFAULT_PARTITIONS, rebalance
from imageframe.operators.ranking import (
    select_random_subset,
    add_random_index,
    add_global_index,
)
from imageframe.runtime import truncate_lineage

DEFAULT_VAL_SHARE = 0.1


def index_by_path(image_files: DataFrame) -> DataFrame:
    """Add a zero-based ``file_index``, ordered by path components."""
    return add_global_index(image_files, [split("path", "/")], "file_index")


class Split(NamedTuple):
    """Training and validation set sizes, and the predicate that selects validation rows."""

    n_train: int
    n_val: int
    held_out: Column

    def name(self) -> Column:
        """Return ``val`` for held-out rows and ``train`` otherwise."""
        return when(self.held_out, "val").otherwise("train")


def create_holdout_split(
    df: DataFrame,
    key: str,
    val_share: float = DEFAULT_VAL_SHARE,
    seed: int = DEFAULT_SEED,
) -> Split:
    """Hold out exactly ``floor(n * val_share)`` rows, determined by the seed and unique key."""
    if not 0 <= val_share <= 1:
        raise ValueError(f"val_share must lie between 0 and 1, not {val_share}")
    bits = RowRandomizer(key, seed).bits("split")
    subset = select_random_subset(
        df, key, bits, lambda n_rows: math.floor(n_rows * val_share)
    )
    return Split(subset.n_rows - subset.n_chosen, subset.n_chosen, subset.is_chosen)


def train_val_split(
    df: DataFrame,
    key: str = "path",
    val_share: float = DEFAULT_VAL_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a ``split`` column of ``train`` or ``val``, assigned by :func:`create_holdout_split`."""
    return df.withColumn("split", create_holdout_split(df, key, val_share, seed).name())


def _batch_number(index_col: str, batch_size: int) -> Column:
    return call_function("div", col(index_col), lit(batch_size))


def epoch_minibatches(
    split_df: DataFrame,
    key: str = "path",
    epochs: int = 5,
    batch_size: int = 32,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Repeat each row per ``epoch`` and add its ``seq_no`` and ``batch_no`` within its ``split``.

    Training rows are reshuffled every epoch, while validation rows keep a fixed order.
    """
    shuffle_epoch = when(col("split") == "train", col("epoch")).otherwise(0)
    bits = RowRandomizer(key, seed, shuffle_epoch).bits("order")
    epochs_df = for_each_epoch(split_df, epochs)
    indexed_df = add_random_index(epochs_df, ["epoch", "split"], bits, [key], "seq_no")
    return indexed_df.withColumn("batch_no", _batch_number("seq_no", batch_size))


def shard_id(key: Sequence[str], shards: int = DEFAULT_PARTITIONS) -> Column:
    """Hash a row's unique key uniformly to a shard, or use its partition ID if ``shards`` is 0."""
    shard = pmod(xxhash64(*key), lit(shards)) if shards else spark_partition_id()
    return shard.cast("int")


def shard_and_batch(
    df: DataFrame,
    key: Sequence[str],
    batched: str,
    shards: int = DEFAULT_PARTITIONS,
    batch_size: int = 8,
) -> DataFrame:
    """Add a balanced ``shard`` to all rows, and a per-shard ``batch_no`` where ``batched`` is true.

    Only the last batch of a shard may be partial. Rows are materialized so that the flag is
    evaluated once; drop the file content before calling this.
    """
    sharded_df = truncate_lineage(df.withColumn("shard", shard_id(key, shards)))
    bits = RowRandomizer(struct(*key)).bits("order")
    indexed_df = add_random_index(sharded_df, ["shard", batched], bits, key, "batch_no")
    batch_no = when(col(batched), _batch_number("batch_no", batch_size))
    return indexed_df.withColumn("batch_no", batch_no)


def batch_counts(batched: str, batch_size: int = 8) -> list[Column]:
    """Return aggregates for flagged rows: row count ``n_<batched>``, batch count ``n_batches``."""
    n_rows = count_if(batched)
    return [n_rows.alias(f"n_{batched}"), ceil(n_rows / batch_size).alias("n_batches")]


def sample_decodable(
    image_files: DataFrame, sample_size: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Uniformly sample exactly ``sample_size`` decodable files, or all of them if there are fewer.

    Files are tried in a random order determined by the seed and their paths. Only a leading
    fraction is decoded, and that fraction grows until it contains enough decodable files.
    """
    bits = RowRandomizer("path", seed).bits("sample")
    fraction = 1.25 * sample_size / max(1, image_files.count())
    while True:
        candidates = image_files.filter(bits / 2.0**64 + 0.5 <= fraction)
        decodable_df = truncate_lineage(drop_undecodable(rebalance(candidates))[0])
        subset = select_random_subset(decodable_df, "path", bits, lambda _: sample_size)
        if subset.n_chosen == sample_size or fraction >= 1:
            return decodable_df.filter(subset.is_chosen)
        fraction *= 4
