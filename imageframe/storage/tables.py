"""Parquet I/O and helpers for small tables built on the driver."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from imageframe.storage import files

# Keep row groups small because a single row can hold about 256 KB of model weights.
_ROWS_PER_GROUP = 32


def as_struct_type(schema: StructType | str) -> StructType:
    """Return ``schema`` as a ``StructType``, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def escape_glob(location: str) -> str:
    """Escape glob characters so Spark treats ``location`` as a literal path."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", location)


def read_parquet(
    spark: SparkSession,
    locations: Iterable[str],
    schema: StructType | str | None = None,
) -> DataFrame:
    """Read Parquet files or folders, skipping schema inference if ``schema`` is provided."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(*map(escape_glob, locations))


def write_parquet(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` to a new Parquet folder and return a DataFrame that reads it back."""
    df.write.parquet(folder)
    return read_parquet(df.sparkSession, [folder], df.schema)


def to_arrow_table(rows: Sequence[Sequence], schema: StructType | str) -> pa.Table:
    """Build an Arrow table from row tuples and a Spark schema."""
    fields = to_arrow_schema(as_struct_type(schema))
    columns = [
        pa.array([row[i] for row in rows], field.type) for i, field in enumerate(fields)
    ]
    return pa.table(columns, schema=fields)


def create_local_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame backed by a local relation, which needs no Python worker."""
    schema = as_struct_type(schema)
    return spark.createDataFrame(to_arrow_table(rows, schema), schema)


def write_small_table(
    folder: str, rows: Sequence[Sequence], schema: StructType | str
) -> None:
    """Write in-memory rows, such as a model or a report, to a Parquet folder."""
    schema = as_struct_type(schema)
    with (
        files.create_file(f"{folder}/part-00000.parquet") as sink,
        pq.ParquetWriter(sink, to_arrow_schema(schema), use_dictionary=False) as writer,
    ):
        for start in range(0, len(rows), _ROWS_PER_GROUP):
            writer.write_table(
                to_arrow_table(rows[start : start + _ROWS_PER_GROUP], schema)
            )


def read_small_table(folder: str) -> list[dict]:
    """Load a small table, such as one written by :func:`write_small_table`, into memory."""
    return files.parquet_dataset(folder).to_table().to_pylist()
