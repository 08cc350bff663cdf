"""Storage for index shards as rows with one serialised NumPy array per binary column."""

from __future__ import annotations

import io
from collections.abc import Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from imageframe.storage import files
from imageframe.storage.tables import read_parquet

Arrays = TypeVar("Arrays", bound=tuple)


def schema_of(tuple_type: type[Arrays]) -> str:
    """Return the Spark DDL schema for a named tuple of arrays."""
    return ", ".join(f"{name} binary" for name in tuple_type._fields)


def to_row(arrays: Arrays) -> pa.RecordBatch:
    """Serialise a named tuple of arrays to a single-row batch of ``.npy``-encoded columns."""
    columns = {}
    for name, values in arrays._asdict().items():
        buffer = io.BytesIO()
        np.save(buffer, values)
        columns[name] = [buffer.getvalue()]
    return pa.record_batch(columns)


def from_rows(
    tuple_type: type[Arrays], batches: Iterable[pa.RecordBatch]
) -> Iterator[Arrays]:
    """Deserialise rows produced by :func:`to_row`, yielding one named tuple per row."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield tuple_type(
                *(
                    np.load(io.BytesIO(batch[name][i].as_py()))
                    for name in tuple_type._fields
                )
            )


def write_rows(df: DataFrame, path: str) -> None:
    """Write one row per Parquet file, since Spark would otherwise read thousands per batch."""
    df.write.option("maxRecordsPerFile", 1).parquet(path)


def read_rows(spark: SparkSession, tuple_type: type[Arrays], path: str) -> DataFrame:
    """Read the rows written by :func:`write_rows`."""
    return read_parquet(spark, [path], schema_of(tuple_type))


def stream_table(path: str, batch_size: int) -> Iterator[pa.RecordBatch]:
    """Stream batches of an arbitrarily large Parquet table from shared storage within a task."""
    dataset = files.parquet_dataset(path)
    return dataset.to_batches(
        batch_size=batch_size,
        batch_readahead=0,
        fragment_readahead=0,
        use_threads=False,
    )
