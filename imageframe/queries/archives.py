"""Queries for ingesting, unpacking and packing tar archives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull, sha2

from imageframe.operators.decoding import decode_images
from imageframe.operators.sampling import batch_counts, shard_and_batch, shard_id
from imageframe.queries import inputs
from imageframe.queries.files import NAMED_FILES_CTE
from imageframe.runtime import new_scratch_folder
from imageframe.sinks import tar
from imageframe.sinks.archive_store import store_archives
from imageframe.sinks.members import MemberTable
from imageframe.sources.archives import (
    describe_archives,
    digest_members,
    get_first_deliveries,
    is_member,
    unpack_archives,
    unpack_and_rebalance,
    unreadable_archives,
)
from imageframe.sources.tables import read_table


def describe_members(members_df: DataFrame) -> DataFrame:
    """Replace the ``content`` column of ``MemberTable`` rows with its SHA-256 checksum."""
    return members_df.withColumn("sha256", sha2("content", 256)).drop("content")


def scan_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, checksum and compression format of each delivery."""
    return describe_archives(
        read_table(spark, data_dir, "image_archives").drop("delivered_at")
    )


SCAN_ARCHIVES_SQL = """
    SELECT delivery_id, uri, octet_length(content) AS n_bytes, sha256(content) AS sha256,
           CASE WHEN hex(content) LIKE '1F8B%' THEN 'gzip'
                WHEN hex(content) LIKE '425A68%' THEN 'bzip2'
                WHEN hex(content) LIKE 'FD377A585A00%' THEN 'xz'
                WHEN content IS NOT NULL THEN 'none' END AS compression
    FROM image_archives
"""


def ingest_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the first delivery per URI, then read the files back and return their metadata."""
    stored_df = store_archives(
        inputs.deliveries(spark, data_dir), new_scratch_folder(spark, "store")
    )
    return describe_archives(stored_df).select(
        "uri", "delivery_id", "n_bytes", "sha256", "n_skipped"
    )


INGEST_ARCHIVES_SQL = """
    SELECT uri, delivery_id, octet_length(content) AS n_bytes, sha256(content) AS sha256,
           count(*) OVER (PARTITION BY uri) - 1 AS n_skipped
    FROM image_archives WHERE content IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY uri ORDER BY delivered_at, delivery_id) = 1
"""


def explode_tar_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per regular file in each readable delivery."""
    members_df = digest_members(inputs.deliveries(spark, data_dir).drop("delivered_at"))
    return members_df.select(
        "delivery_id", "member_idx", "uri", "path", "n_bytes", "sha256"
    )


def unreadable_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deliveries that cannot be fully read as tar archives and need to be redelivered."""
    return unreadable_archives(unpack_archives(inputs.deliveries(spark, data_dir)))


def refresh_changed_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge two incremental loads into a table, replacing the members of redelivered archives."""
    deliveries_df = inputs.deliveries(spark, data_dir)
    table = MemberTable(
        spark, new_scratch_folder(spark, "members"), keep="last_readable"
    )
    is_first_load = col("delivered_at") < inputs.FIRST_LOAD_END
    table.merge(deliveries_df.filter(is_first_load))
    table.merge(deliveries_df.filter(~is_first_load))
    return describe_members(table.read())


def _check_archive_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack the first delivery per URI and replace ``content`` with a ``decodable`` flag."""
    first_deliveries_df = get_first_deliveries(inputs.deliveries(spark, data_dir))
    decoded_df = decode_images(
        unpack_and_rebalance(first_deliveries_df.select("uri", "n_bytes", "content"))
    )
    return decoded_df.withColumn("decodable", isnotnull("image")).drop(
        "content", "image"
    )


def count_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count files, decodable images and scoring batches per stored archive."""
    per_archive = _check_archive_members(spark, data_dir).groupBy("uri", "readable")
    return per_archive.agg(
        count("member_idx").alias("n_files"), *batch_counts("decodable")
    )


def count_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count files, decodable images and scoring batches in each of a run's eight shards."""
    members_df = _check_archive_members(spark, data_dir).filter(is_member())
    per_shard = members_df.groupBy(shard_id(["uri", "member_idx"]).alias("shard"))
    return per_shard.agg(count("*").alias("n_files"), *batch_counts("decodable"))


def rebalance_and_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign stored members to eight shards, and decodable members to batches of eight."""
    members_df = (
        _check_archive_members(spark, data_dir).filter(is_member()).drop("readable")
    )
    return shard_and_batch(members_df, ["uri", "member_idx"], batched="decodable")


def pack_image_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack each dataset's ``images`` folder into a tar archive and read back the member list."""
    files_df = read_table(spark, data_dir, "image_files")
    manifest_df = tar.pack_image_folders(
        files_df, new_scratch_folder(spark, "packed")
    ).manifest
    member_name = col("path").alias("member_name")
    return digest_members(manifest_df).select(
        "dataset", "member_idx", member_name, "n_bytes", "sha256"
    )


PACK_IMAGE_FOLDERS_SQL = f"""
    WITH {NAMED_FILES_CTE}
    SELECT dataset,
           (row_number() OVER (PARTITION BY dataset ORDER BY base_name) - 1)::INT AS member_idx,
           'images/' || base_name AS member_name,
           octet_length(content) AS n_bytes, sha256(content) AS sha256
    FROM named
    WHERE folder = dataset || '/images' AND base_name LIKE '%.jpg' AND base_name NOT LIKE '.%'
          AND content IS NOT NULL
"""


def pack_tar_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all files into tar shards of up to 512 files each and read back the member list."""
    files_df = read_table(spark, data_dir, "image_files")
    manifest_df = tar.pack_tar_shards(
        files_df, new_scratch_folder(spark, "shards")
    ).manifest
    return digest_members(manifest_df).select(
        "path", "shard", "member_idx", "n_bytes", "sha256"
    )
