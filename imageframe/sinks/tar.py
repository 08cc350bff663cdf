"""Pack many small files into uncompressed tar archives."""

from __future__ import annotations

import itertools
import math
import uuid
from collections.abc import Callable, Iterator
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    concat_ws,
    floor,
    format_string,
    isnotnull,
    isnull,
    lit,
    sort_array,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from imageframe.functions import paths
from imageframe.operators.batches import flat_map_rows, map_batches
from imageframe.operators.partitioning import rebalance, task_count
from imageframe.operators.ranking import position_in_partition
from imageframe.storage import files, tar
from imageframe.storage.tables import to_arrow_table, as_struct_type, write_parquet
from imageframe.storage.versions import VersionedFolder

MAX_SHARD_MEMBERS = 512

_SHARD_NAME = "shard-%06d-%04d.tar"
_MANIFEST_SCHEMA = (
    "archive string, location string, first_name string, n_members int, n_bytes bigint"
)


class PackResult(NamedTuple):
    """The manifest of written archives and the paths skipped because their content was null."""

    manifest: DataFrame
    missing: DataFrame


def _write_members(
    members: DataFrame, get_location: Callable[[str], str], ending: bytes
) -> DataFrame:
    """Stream each task's consecutive rows per ``archive`` to a file and emit its manifest row."""
    schema = as_struct_type(_MANIFEST_SCHEMA)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for archive, group in itertools.groupby(rows, itemgetter("archive")):
            location = get_location(archive)
            first_name = None
            n_members = 0
            with files.create_file(location) as sink:
                for n_members, row in enumerate(group, start=1):
                    first_name = row["name"] if n_members == 1 else first_name
                    sink.write(tar.encode_member(row["name"], row["content"]))
                sink.write(ending)
                manifest_row = (archive, location, first_name, n_members, sink.tell())
            yield from to_arrow_table([manifest_row], schema).to_batches()

    return map_batches(
        members.select("archive", "name", "content"), write_partition, schema
    )


def _report_missing(image_files: DataFrame, folder: str) -> DataFrame:
    missing = image_files.filter(isnull("content")).select("path")
    return write_parquet(missing, f"{folder}/_missing")


def pack_tar_shards(
    image_files: DataFrame, output: str, max_members: int = MAX_SHARD_MEMBERS
) -> PackResult:
    """Pack files into shards of at most ``max_members``, using full paths as member names.

    Each task sorts and shards its own partition, which avoids a shuffle. The task count is capped
    at the minimum number of shards needed, so shards are at least half full on average. The
    manifest lists ``shard``, ``location``, ``n_members`` and ``n_bytes``.
    """
    spark = image_files.sparkSession
    shard_idx = floor(position_in_partition() / max_members)
    with VersionedFolder(spark, output).replace() as folder:
        missing = _report_missing(image_files, folder)
        n_members = image_files.count() - missing.count()
        members = (
            image_files.filter(isnotnull("content"))
            .select(col("path").alias("name"), "content")
            .coalesce(max(1, math.ceil(n_members / max_members)))
            .sortWithinPartitions("name")
            .withColumn(
                "archive", format_string(_SHARD_NAME, spark_partition_id(), shard_idx)
            )
        )
        shards = _write_members(
            members, lambda name: f"{folder}/{name}", tar.END_OF_ARCHIVE
        )
        shards = shards.withColumnRenamed("archive", "shard").drop("first_name")
        manifest = write_parquet(shards, f"{folder}/_manifest")
        return PackResult(manifest, missing)


def _splice(location: str, segments: list[str]) -> Iterator[tuple]:
    with files.create_file(location) as sink:
        for segment in segments:
            files.copy_into(sink, segment)
        sink.write(tar.END_OF_ARCHIVE)
    yield location, files.stat(location).size


def _plan_archives(segments: DataFrame, folder: str, max_bytes: float) -> DataFrame:
    """Group each dataset's segments (at most one per task) into archives."""
    preceding_window = (
        Window.partitionBy("archive")
        .orderBy("first_name")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    assigned_segments = segments.withColumns(
        {
            "volume": floor(
                zeroifnull(F.sum("n_bytes").over(preceding_window)) / max_bytes
            ),
            "members_before": zeroifnull(F.sum("n_members").over(preceding_window)),
        }
    )
    volumes = assigned_segments.groupBy(col("archive").alias("dataset"), "volume").agg(
        F.min("members_before").alias("members_before"),
        F.sum("n_members").alias("n_members"),
        sort_array(collect_list(struct("first_name", "location"))).location.alias(
            "segments"
        ),
    )
    volume_suffix = when(col("volume") > 0, format_string("%05d", "volume"))
    name = concat_ws(".", paths.safe_file_name("dataset"), volume_suffix, lit("tar"))
    return volumes.withColumn("location", concat(lit(f"{folder}/"), name)).drop(
        "volume"
    )


def pack_image_folders(
    image_files: DataFrame,
    output: str,
    subfolder: str = "images",
    max_archive_bytes: int | None = None,
) -> PackResult:
    """Pack the non-hidden ``.jpg`` files directly in each ``<dataset>/<subfolder>/`` into one tar.

    Files are range-partitioned and sorted, so a large dataset spans many tasks, each of which
    encodes one segment; the segments are then concatenated. If ``max_archive_bytes`` is set, a
    dataset rolls over into numbered archives at approximately that size. The manifest lists
    ``dataset``, ``members_before``, ``n_members``, ``location`` and ``n_bytes``.
    """
    spark = image_files.sparkSession
    base_name = paths.base_name()
    jpg_files = image_files.filter(
        paths.in_dataset_folder(subfolder)
        & base_name.endswith(".jpg")
        & ~base_name.startswith(".")
    )
    members = jpg_files.filter(isnotnull("content")).select(
        col("dataset").alias("archive"),
        concat(lit(f"{subfolder}/"), base_name).alias("name"),
        "content",
    )
    n_tasks = task_count(spark, jpg_files.agg(F.sum("size_bytes")).first()[0] or 0)
    sort_keys = ["archive", "name"]
    members = members.repartitionByRange(n_tasks, *sort_keys).sortWithinPartitions(
        *sort_keys
    )

    with VersionedFolder(spark, output).replace() as folder, files.working_folder(
        folder
    ) as staging:
        segments = _write_members(
            members, lambda _: f"{staging}/{uuid.uuid4().hex}", ending=b""
        )
        volumes = rebalance(
            _plan_archives(segments, folder, max_archive_bytes or math.inf)
        )
        archives = flat_map_rows(
            volumes,
            _splice,
            ["location", "segments"],
            "location string, n_bytes bigint",
        )
        manifest = write_parquet(archives, f"{folder}/_manifest")
        return PackResult(manifest, _report_missing(jpg_files, folder))
