"""Run streaming queries that store their checkpoints alongside their output tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from imageframe.functions.codec import register_decoder
from imageframe.runtime import prepare_session
from imageframe.storage.keyed import KeyedTable

# Accepting arbitrarily late data means state grows with the input, so store it on disk in RocksDB.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamingJob(NamedTuple):
    """A started streaming query and a function that reads its current output table."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Wait for the query to terminate, then read the output table."""
        self.query.awaitTermination()
        return self.read()


@contextmanager
def _state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs; a query copies them at startup."""
    defaults = dict(_STATE_SETTINGS)
    sc = spark.sparkContext
    if sc.master.startswith("local"):
        # Each partition has its own state store, and streaming never coalesces small partitions.
        defaults["spark.sql.shuffle.partitions"] = str(sc.defaultParallelism)
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def _start_query(
    stream_df: DataFrame,
    output_path: str,
    batch_handler: Callable[[DataFrame, int], None],
    output_mode: str,
    interval: str | None,
) -> StreamingQuery:
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{output_path}/_stream"
    )
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return writer.foreachBatch(batch_handler).trigger(**trigger).start()


def process_image_stream(
    stream_df: DataFrame,
    output_path: str,
    batch_handler: Callable[[DataFrame, int], None],
    interval: str | None,
) -> StreamingQuery:
    """Pass each micro-batch of files or archives to ``batch_handler``, which must be idempotent."""
    prepare_session(stream_df.sparkSession)
    register_decoder(stream_df.sparkSession)
    return _start_query(stream_df, output_path, batch_handler, "append", interval)


def upsert_stream(
    agg_df: DataFrame, output_path: str, key_cols: Sequence[str], interval: str | None
) -> StreamingJob:
    """Upsert the changed rows of a streaming aggregation into a table.

    The row with the highest micro-batch ID is kept for each key, so replays are idempotent.
    """

    def with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
        return df.withColumn("batch_id", lit(batch_id).cast("long"))

    def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
        table.merge(with_batch_id(updates_df, batch_id), one_per_key=True)

    spark = agg_df.sparkSession
    table = KeyedTable(
        spark,
        output_path,
        with_batch_id(agg_df, 0).schema,
        key_cols,
        newest_by=["batch_id"],
    )
    with _state_defaults(spark):
        query = _start_query(agg_df, output_path, upsert_batch, "update", interval)
    return StreamingJob(query, lambda: table.read().drop("batch_id"))
