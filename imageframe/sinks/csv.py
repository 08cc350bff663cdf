"""Read and write predictions as ``filename,pred`` CSV (UTF-8, CRLF, minimal quoting).

Spark's CSV writer and reader convert line feeds to and from the record separator, even inside a
filename. To avoid this, records are quoted with string functions and written verbatim by each task.
The reader uses LF as the line separator and strips the remaining CR from the last field.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    btrim,
    col,
    concat,
    concat_ws,
    format_string,
    lit,
    nullif,
    replace,
    when,
)

from imageframe.functions.paths import safe_file_name
from imageframe.operators.batches import map_batches
from imageframe.operators.partitioning import task_count
from imageframe.storage import files
from imageframe.storage.tables import escape_glob, read_parquet, create_local_df
from imageframe.storage.versions import VersionedFolder

CSV_SCHEMA = "filename string, pred int"

_RECORD_BYTES = 100
_SOURCES_SCHEMA = "source_key string, source string"
_HEADER = b"filename,pred\r\n"
_READ_OPTIONS = {"header": True, "lineSep": "\n", "escape": '"', "multiLine": True}


def _format_record() -> Column:
    name = col("filename")
    quoted = concat(lit('"'), replace(name, lit('"'), lit('""')), lit('"'))
    field = when(name.rlike('[,"\r\n]'), quoted).otherwise(name)
    return concat_ws("", field, lit(","), "pred", lit("\r\n")).cast("binary")


def _write_records(predictions: DataFrame, folder: str, subfolder: Column) -> None:
    """Write one part file per task and subfolder; a subfolder's records must be consecutive."""

    def write_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part_name = f"part-{TaskContext.get().partitionId():07d}.csv"
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for prefix, group in itertools.groupby(rows, itemgetter(0)):
            with files.create_file(f"{folder}/csv/{prefix}{part_name}") as sink:
                sink.write(_HEADER)
                sink.writelines(map(itemgetter(1), group))
            yield pa.record_batch({"file": [prefix + part_name]})

    records = predictions.select(
        subfolder.alias("subfolder"), _format_record().alias("record")
    )
    if map_batches(records, write_parts, "file string").count() == 0:
        files.write_bytes(f"{folder}/csv/empty.csv", _HEADER)


def write_csv(predictions: DataFrame, folder: str) -> None:
    """Write ``filename`` and ``pred`` into ``<folder>/csv``, with a header in every file."""
    _write_records(predictions, folder, lit(""))


def _read_csv(spark: SparkSession, folders: Iterable[str], schema: str) -> DataFrame:
    locations = [escape_glob(f"{folder}/csv") for folder in folders]
    if not locations:
        return create_local_df(spark, [], schema)
    reader = spark.read.schema(schema.replace("pred int", "pred string")).options(
        **_READ_OPTIONS
    )
    pred = nullif(btrim("pred", lit("\r")), lit("")).cast("int")
    return reader.csv(locations).withColumn("pred", pred).fillna({"filename": ""})


def write_predictions_csv(predictions: DataFrame, output: str) -> None:
    """Export ``filename`` and ``pred``, replacing any previous export at ``output``."""
    with VersionedFolder(predictions.sparkSession, output).replace() as folder:
        write_csv(predictions, folder)


def read_predictions_csv(spark: SparkSession, output: str) -> DataFrame:
    """Read all records from the current CSV files at ``output``."""
    return _read_csv(spark, VersionedFolder(spark, output).current(), CSV_SCHEMA)


def write_csv_per_source(predictions: DataFrame, folder: str, order: str) -> None:
    """Write records partitioned by ``source`` and sorted by the column named in ``order``.

    Range partitioning splits a large source across files whose names preserve the sort order.
    Sources may be unsafe as folder names, so ``<folder>/sources`` maps partition keys to sources.
    """
    keyed = predictions.withColumn("source_key", safe_file_name("source"))
    keyed.select("source_key", "source").distinct().write.parquet(f"{folder}/sources")
    # File creation overhead is high relative to the small data size, so use all cores.
    n_tasks = task_count(keyed.sparkSession, _RECORD_BYTES * keyed.count())
    partitioned = keyed.repartitionByRange(n_tasks, "source_key", order)
    subfolder = format_string("source_key=%s/", "source_key")
    _write_records(
        partitioned.sortWithinPartitions("source_key", order), folder, subfolder
    )


def read_csv_per_source(spark: SparkSession, output: str) -> DataFrame:
    """Read ``source``, ``filename`` and ``pred`` from a labelling job's output."""
    folder = VersionedFolder(spark, output).latest()
    records = _read_csv(spark, [folder], f"{CSV_SCHEMA}, source_key string")
    sources = read_parquet(spark, [f"{folder}/sources"], _SOURCES_SCHEMA)
    return records.join(sources, "source_key", "left").select(
        "source", "filename", "pred"
    )
