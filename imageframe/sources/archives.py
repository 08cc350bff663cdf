"""List, deduplicate and unpack tar archives.

An archive DataFrame holds either inline bytes in ``content``, or a file's ``location`` and
``n_bytes``. Tasks stream the files, so they may exceed Spark's cell size limit or executor memory.
"""

from __future__ import annotations

import hashlib
import itertools
import re
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    sha2,
    struct,
    xxhash64,
)

from imageframe.functions.codec import compression_format
from imageframe.functions.paths import matches_pattern
from imageframe.operators.batches import flat_map_rows
from imageframe.operators.partitioning import (
    BYTES_PER_TASK,
    MAX_BROADCAST_ROWS,
    prune_files,
    rebalance,
    split_by_bloom_filter,
    task_count,
)
from imageframe.runtime import truncate_lineage
from imageframe.sources.folders import list_files
from imageframe.storage import files, tar
from imageframe.storage.tables import create_local_df

_UNPACKED_SCHEMA = "readable boolean, member_idx int, path string, content binary"
_DIGEST_SCHEMA = (
    "readable boolean, member_idx int, path string, n_bytes bigint, sha256 string"
)
_SPLIT_SCHEMA = (
    "location string, n_bytes bigint, run_offset bigint, run_start int, run_length int"
)
# Members are buffered in memory, up to this total size, until the whole archive is validated.
_HELD_BYTES = 64 << 20
# Temporary files, delivery receipts and metadata folders this library writes next to archives.
_INTERNAL_FILES_PATTERN = (
    r"(\A|/)(\.[0-9a-f]{32}\.draft\z|\.[^/]+\.delivery\z"
    r"|_(committed|manifest|missing|work-[0-9a-f]{32})/)"
)

MemberReader = Callable[..., Iterator[tuple]]


def _list_matches(spark: SparkSession, source: str) -> DataFrame:
    root = re.split(r"[*?\[{]", source)[0].rpartition("/")[0]
    pattern = source[len(root) + 1 :]
    listing = list_files(
        spark, f"{root}/", recursive=matches_pattern(pattern, so_far=True)
    )
    matches = listing.filter(matches_pattern(pattern))
    if matches.isEmpty():
        raise FileNotFoundError(f"No file matches {source}")
    return matches


def list_archives(spark: SparkSession, source: str) -> DataFrame:
    """List the archives at a file path, under a folder or matching a glob pattern.

    Each file becomes a delivery, with its path relative to the source folder as ``uri`` and its
    modification time as ``delivered_at``. Only the library's internal files are excluded.
    """
    source = files.qualify(spark, source)
    file_info = files.stat(source)
    if file_info.is_file:
        row = (file_info.base_name, source, file_info.mtime, file_info.size)
        schema = (
            "path string, location string, modified_at timestamp, size_bytes bigint"
        )
        listing = create_local_df(spark, [row], schema)
    else:
        list_fn = list_files if files.exists(source) else _list_matches
        listing = list_fn(spark, source).filter(
            ~col("path").rlike(_INTERNAL_FILES_PATTERN)
        )
    return listing.select(
        xxhash64("location", "modified_at").alias("delivery_id"),
        col("path").alias("uri"),
        col("modified_at").alias("delivered_at"),
        "location",
        col("size_bytes").alias("n_bytes"),
    )


def as_deliveries(spark: SparkSession, source: str | DataFrame) -> DataFrame:
    """Resolve a file, folder or glob to a deliveries DataFrame; return a DataFrame unchanged."""
    return (
        source
        if isinstance(source, DataFrame)
        else rebalance(list_archives(spark, source))
    )


def payload_column(archives: DataFrame) -> str:
    """Return the payload column name: ``content`` if present, otherwise ``location``."""
    return "content" if "content" in archives.columns else "location"


def _size(archives: DataFrame) -> Column:
    return (
        col("n_bytes")
        if "n_bytes" in archives.columns
        else F.length("content").cast("long")
    )


class _SizedArchives(NamedTuple):
    """Archives or archive splits, with their total and maximum size in bytes."""

    rows: DataFrame
    total: int
    largest: int

    @classmethod
    def of(cls, df: DataFrame) -> _SizedArchives:
        total_bytes, max_bytes = df.agg(F.sum(_size(df)), F.max(_size(df))).first()
        return cls(df, total_bytes or 0, max_bytes or 0)


def _checksum_and_start(location: str) -> Iterator[tuple]:
    with files.open_file(location) as source:
        yield hashlib.file_digest(source, "sha256").hexdigest(), source.read_at(8, 0)


def describe_archives(archives: DataFrame) -> DataFrame:
    """Replace each archive's payload column with ``n_bytes``, ``sha256`` and ``compression``."""
    archives = archives.withColumn("n_bytes", _size(archives))
    if payload_column(archives) == "location":
        output_schema = "sha256 string, content binary"
        archives = flat_map_rows(
            archives, _checksum_and_start, ["location"], output_schema
        )
    else:
        archives = archives.withColumn("sha256", sha2("content", 256))
    return archives.withColumn("compression", compression_format("content")).drop(
        "content"
    )


def delivery_order(*extra_cols: Column) -> Column:
    """Return a struct that sorts a URI's deliveries by timestamp, then by ID."""
    return struct("delivered_at", "delivery_id", *extra_cols)


def get_first_deliveries(
    deliveries: DataFrame,
    skip: DataFrame | None = None,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Return the earliest delivery with a non-null payload for each URI not in ``skip``.

    Adds ``n_bytes`` and ``n_skipped``, the number of later deliveries. Content is read only from
    data files containing a URI outside ``skip``. Deduplication uses a partial aggregate over IDs
    and timestamps, so a URI with millions of deliveries does not cause skew. Up to
    ``max_broadcast_rows`` selected IDs are broadcast; above that, the payload shuffle is mostly
    limited to duplicate URIs.
    """

    def filter_pending(df: DataFrame) -> DataFrame:
        return df if skip is None else df.join(skip, "uri", "left_anti")

    if skip is not None:
        deliveries = prune_files(deliveries, filter_pending)
    size = _size(deliveries).alias("n_bytes")
    has_payload = isnotnull(payload_column(deliveries))
    by_uri = deliveries.filter(has_payload).groupBy("uri")
    earliest = by_uri.agg(
        F.min(delivery_order(size)).alias("first"), (count("*") - 1).alias("n_skipped")
    )
    earliest = truncate_lineage(
        filter_pending(earliest).select(
            "first.delivery_id", "first.n_bytes", "n_skipped"
        )
    )
    if earliest.count() <= max_broadcast_rows:
        return deliveries.drop("n_bytes").join(broadcast(earliest), "delivery_id")

    unique_ids = earliest.filter(col("n_skipped") == 0)
    other_ids = deliveries.select("delivery_id").join(
        unique_ids, "delivery_id", "left_anti"
    )
    candidates, known_unique = split_by_bloom_filter(deliveries, other_ids)
    joined = candidates.drop("n_bytes").join(earliest.hint("merge"), "delivery_id")
    return joined.unionByName(
        known_unique.withColumns({"n_bytes": size, "n_skipped": lit(0)})
    )


def _read_validated_members(
    source: bytes | str, read: MemberReader
) -> Iterable[tuple] | None:
    """Return an archive's members, or None if it is corrupt.

    An archive too large to buffer is read twice: once to validate it and once to stream it.
    """
    buffered, n_bytes = [], 0
    try:
        for member in read(source):
            n_bytes += 512 + len(member[-1])
            if n_bytes <= _HELD_BYTES:
                buffered.append(member)
    except tar.CORRUPT_ARCHIVE_ERRORS:
        return None
    return buffered if n_bytes <= _HELD_BYTES else read(source)


def unpack_one(
    source: bytes | str | None,
    offset: int = 0,
    start: int = 0,
    length: int | None = None,
    read: MemberReader = tar.read_members,
) -> Iterator[tuple]:
    """Yield the :func:`unpack_archives` rows for a single archive or split."""
    if length is not None:
        members = itertools.islice(read(source, offset), length)
    else:
        members = None if source is None else _read_validated_members(source, read)
    if start == 0:
        yield members is not None, None, None, None
    for index, member in enumerate(members or (), start):
        yield True, index, *member


def _digest_split(*piece: object) -> Iterator[tuple]:
    return (
        row for row in unpack_one(*piece, read=tar.digest_members) if row[1] is not None
    )


def _split_large_archives(archives: DataFrame, run_bytes: int) -> _SizedArchives:
    """Expand each large uncompressed archive file into one row per split; keep others whole."""

    def split_archive(location: str, size: int) -> list[tuple]:
        try:
            splits = tar.compute_splits(location, run_bytes) if size > run_bytes else []
        except tar.CORRUPT_ARCHIVE_ERRORS:
            splits = []
        return [
            (location, size // max(1, len(splits)), *split)
            for split in splits or [(0, 0, None)]
        ]

    unsplit = _SizedArchives.of(archives)
    if payload_column(archives) == "content" or unsplit.largest <= run_bytes:
        return unsplit
    splits = flat_map_rows(
        rebalance(archives), split_archive, ["location", "n_bytes"], _SPLIT_SCHEMA
    )
    return _SizedArchives.of(truncate_lineage(splits))


def _unpack(
    splits: DataFrame,
    n_bytes: int = 0,
    unpack_fn: Callable = unpack_one,
    output_schema: str = _UNPACKED_SCHEMA,
) -> DataFrame:
    if payload_column(splits) == "location":
        splits = rebalance(splits, n_bytes=n_bytes)
    split_cols = [
        name
        for name in ("run_offset", "run_start", "run_length")
        if name in splits.columns
    ]
    input_cols = [payload_column(splits), *split_cols]
    return flat_map_rows(splits.drop("n_bytes"), unpack_fn, input_cols, output_schema)


def unpack_archives(archives: DataFrame, run_bytes: int = BYTES_PER_TASK) -> DataFrame:
    """Unpack archives in a single pass into one status row each, plus one row per regular file.

    The status row has a null ``member_idx`` and reports whether the archive is ``readable``. Member
    rows are indexed from 0 and include ``path`` and ``content``. An archive that cannot be fully
    read produces no member rows. Other columns are copied to every row. A member too large for a
    Spark cell fails the job with an error naming it; :func:`digest_members` has no size limit.

    Uncompressed archive files larger than ``run_bytes`` are split and unpacked in parallel.
    """
    if payload_column(archives) == "content":
        return _unpack(archives)
    splits = _split_large_archives(archives, run_bytes)
    return _unpack(splits.rows, splits.total)


def _rebalance_threshold(splits: _SizedArchives, run_bytes: int) -> int | None:
    n_cores = task_count(splits.rows.sparkSession)
    is_small = splits.total <= n_cores * run_bytes
    return None if is_small else max(2 * run_bytes, splits.total // (4 * n_cores))


def get_rebalance_threshold(
    archives: DataFrame, run_bytes: int = BYTES_PER_TASK
) -> int | None:
    """Return the archive size above which :func:`unpack_and_rebalance` repartitions members.

    Returns None if the input is small enough that all members are repartitioned.
    """
    return _rebalance_threshold(_SizedArchives.of(archives), run_bytes)


def unpack_and_rebalance(
    archives: DataFrame, partitions: int | None = None, run_bytes: int = BYTES_PER_TASK
) -> DataFrame:
    """Unpack like :func:`unpack_archives`, rebalancing so large archives do not cause skew.

    If ``partitions`` is set, all members are shuffled into that many partitions before decoding;
    0 disables this shuffle. Otherwise, only a small input is fully repartitioned, across all cores.
    A large input already has enough parallelism, so only archives exceeding a quarter of the
    per-core data size are shuffled.
    """
    if partitions is not None:
        return rebalance(unpack_archives(archives, run_bytes), partitions)
    splits = _split_large_archives(archives, run_bytes)
    threshold = _rebalance_threshold(splits, run_bytes)
    if threshold is None:
        return rebalance(_unpack(splits.rows))
    if splits.largest <= threshold:
        return _unpack(splits.rows, splits.total)
    is_large = coalesce(_size(splits.rows) > threshold, lit(False))
    large = _SizedArchives.of(splits.rows.filter(is_large))
    unpacked_small = _unpack(splits.rows.filter(~is_large), splits.total - large.total)
    return unpacked_small.unionByName(
        rebalance(_unpack(large.rows, large.total), n_bytes=large.total)
    )


def is_member() -> Column:
    """Return a predicate matching the member rows of :func:`unpack_archives`, not status rows."""
    return isnotnull("member_idx")


def explode_tar(archives: DataFrame) -> DataFrame:
    """Return one row per regular file in each readable archive."""
    return unpack_archives(archives).filter(is_member()).drop("readable")


def digest_members(archives: DataFrame) -> DataFrame:
    """Return :func:`explode_tar` rows with ``n_bytes`` and ``sha256`` instead of ``content``."""
    if payload_column(archives) == "content":
        return _unpack(archives, 0, _digest_split, _DIGEST_SCHEMA)
    splits = _split_large_archives(archives, BYTES_PER_TASK)
    return _unpack(splits.rows, splits.total, _digest_split, _DIGEST_SCHEMA)


def unreadable_archives(unpacked: DataFrame) -> DataFrame:
    """Return the archives that :func:`unpack_archives` could not read."""
    return unpacked.filter(~col("readable")).drop(
        "readable", "member_idx", "path", "content"
    )
