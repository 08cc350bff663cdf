"""Tests for unpacking, storing and packing archives. All corrupt archives are synthetic."""

import gzip
import math
import subprocess
import tarfile
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, lit, spark_partition_id

from imageframe.queries import archives, streams
from imageframe.sinks.archive_store import store_archives
from imageframe.sinks.members import MemberTable
from imageframe.sinks.tar import pack_image_folders, pack_tar_shards
from imageframe.sources import archives as source
from imageframe.storage import tar as tar_format
from imageframe.storage.tar import END_OF_ARCHIVE, encode_member
from imageframe.storage.versions import VersionedFolder
from tests import brute_force as brute
from tests.builders import (
    make_files_df,
    make_df,
    march_timestamp,
    make_noise_image,
    make_tar,
    write_files,
)
from tests.checks import assert_rows_equal

MEMBER_NAMES = st.text(
    st.characters(codec="utf-8", exclude_characters="\0/"), min_size=1
)
THREE_FILES = [("a.jpg", b"a" * 700), ("b.jpg", b""), ("é/" + "c" * 150, b"c" * 30)]


def to_local_path(location):
    return Path(location.removeprefix("file:"))


def deliveries(spark, *rows):
    return make_df(spark, "image_archives", rows)


def expected_member_rows(selected_deliveries):
    return [
        (
            delivery["uri"],
            member_idx,
            delivery["delivery_id"],
            name,
            brute.sha256(content),
        )
        for delivery, member_idx, name, content in brute.extract_archive_members(
            selected_deliveries
        )
    ]


def test_explode_tar_members(spark, data_dir):
    expected = [
        (
            row["delivery_id"],
            member_idx,
            row["uri"],
            name,
            len(content),
            brute.sha256(content),
        )
        for row, member_idx, name, content in brute.extract_archive_members(
            brute.load_sorted_deliveries(data_dir)
        )
    ]
    assert_rows_equal(archives.explode_tar_members(spark, data_dir), expected)


def test_unreadable_deliveries(spark, data_dir):
    expected = [
        (row["delivery_id"], row["uri"], row["delivered_at"])
        for row in brute.load_sorted_deliveries(data_dir)
        if brute.members(row["content"]) is None
    ]
    assert_rows_equal(archives.unreadable_deliveries(spark, data_dir), expected)


def test_refresh_changed_archives(spark, data_dir):
    sorted_deliveries = brute.load_sorted_deliveries(data_dir)
    latest_by_uri = {
        row["uri"]: row
        for row in sorted_deliveries
        if brute.members(row["content"]) is not None
    }
    expected = expected_member_rows(latest_by_uri.values())
    assert_rows_equal(archives.refresh_changed_archives(spark, data_dir), expected)


def test_stream_ingest_archives(spark, data_dir):
    expected = expected_member_rows(brute.load_deduplicated_deliveries(data_dir))
    assert_rows_equal(streams.stream_ingest_archives(spark, data_dir), expected)


def test_count_images(spark, data_dir):
    expected = []
    for delivery in brute.load_deduplicated_deliveries(data_dir):
        members = brute.members(delivery["content"])
        n_decodable = sum(
            brute.decode(content) is not None for _, content in members or []
        )
        counts = len(members or []), n_decodable, math.ceil(n_decodable / 8)
        expected.append((delivery["uri"], members is not None, *counts))
    assert_rows_equal(archives.count_images(spark, data_dir), expected)


def test_shards_are_balanced_and_batches_are_full(spark, data_dir):
    rows = archives.rebalance_and_batch(spark, data_dir).collect()
    expected = [
        (delivery["uri"], member_idx, name, brute.decode(content) is not None)
        for delivery, member_idx, name, content in brute.extract_archive_members(
            brute.load_deduplicated_deliveries(data_dir)
        )
    ]
    assert_rows_equal([row[:4] for row in rows], expected)
    assert all(row.decodable == (row.batch_no is not None) for row in rows)

    expected_counts = []
    for shard, n_files in Counter(row.shard for row in rows).items():
        assert shard in range(8) and n_files <= 20 + 1.25 * len(rows) / 8
        batches = sorted(
            row.batch_no for row in rows if row.shard == shard and row.decodable
        )
        assert batches == [position // 8 for position in range(len(batches))]
        expected_counts.append((shard, n_files, len(batches), len(set(batches))))
    assert_rows_equal(archives.count_batches(spark, data_dir), expected_counts)


def test_pack_tar_shards(spark, data_dir):
    rows = archives.pack_tar_shards(spark, data_dir).collect()
    expected = [
        (row["path"], len(row["content"]), brute.sha256(row["content"]))
        for row in brute.rows_of(data_dir, "image_files")
        if row["content"] is not None
    ]
    assert_rows_equal([(row.path, row.n_bytes, row.sha256) for row in rows], expected)
    shards = defaultdict(list)
    for row in sorted(rows):
        shards[row.shard].append(row.member_idx)
    assert len(shards) <= 2 * math.ceil(len(rows) / 512)
    assert all(
        indices == list(range(512))[: len(indices)] for indices in shards.values()
    )


@pytest.mark.parametrize("compression", ["", "gz", "bz2", "xz"])
def test_truncated_archive_yields_no_members(compression):
    archive = make_tar(THREE_FILES, compression)
    assert [row[2:] for row in source.unpack_one(archive)][1:] == THREE_FILES
    min_length = len(archive) if compression else len(archive.rstrip(b"\0")) + 512
    for length in range(min_length):
        assert list(source.unpack_one(archive[:length])) == [(False, None, None, None)]


@given(st.lists(st.tuples(MEMBER_NAMES, st.binary(max_size=1100)), max_size=5))
def test_pack_unpack_round_trip(members):
    archive = b"".join(encode_member(*member) for member in members) + END_OF_ARCHIVE
    assert [row[2:] for row in source.unpack_one(archive)][1:] == members


def test_corrupt_header_or_checksum_makes_archive_unreadable():
    archive = make_tar(THREE_FILES)
    compressed = gzip.compress(archive)
    for content in (archive[:1536] + b"?" + archive[1537:], compressed[:-8] + bytes(8)):
        assert list(source.unpack_one(content)) == [(False, None, None, None)]


@pytest.mark.parametrize(
    "kind", [tarfile.REGTYPE, tarfile.GNUTYPE_LONGNAME, tarfile.XHDTYPE]
)
@pytest.mark.parametrize("size", [-512, 1 << 50, 1 << 80])
def test_invalid_size_field_makes_archive_unreadable(kind, size):
    header = tarfile.TarInfo("forged")
    header.type, header.size = kind, size
    archive = header.tobuf(tarfile.GNU_FORMAT) + make_tar(THREE_FILES)
    for content in (archive, gzip.compress(archive)):
        assert list(source.unpack_one(content)) == [(False, None, None, None)]


def test_oversized_member_can_be_hashed_but_raises_on_unpack(monkeypatch):
    monkeypatch.setattr(tar_format, "CELL_BYTES", 500)
    archive = make_tar(THREE_FILES, "gz")
    digests = [
        (name, len(content), brute.sha256(content)) for name, content in THREE_FILES
    ]
    assert list(tar_format.digest_members(archive)) == digests
    with pytest.raises(tar_format.MemberTooLargeError, match="a.jpg has 700 bytes"):
        list(source.unpack_one(archive))
    assert list(source.unpack_one(archive[:-4])) == [(False, None, None, None)]


def test_reads_huge_header_and_keeps_non_utf8_names_distinct():
    members = [("n" * (17 << 20), b"1"), ("caf\udce9", b"2"), ("caf\udce8", b"3")]
    names = [
        name
        for name, _ in tar_format.read_members(
            make_tar(members, "gz", tarfile.GNU_FORMAT)
        )
    ]
    assert len(names[0]) == 17 << 20 and names[1:] == [r"caf\xe9", r"caf\xe8"]


def test_unpack_is_atomic_when_archive_exceeds_buffer(monkeypatch):
    monkeypatch.setattr(source, "_HELD_BYTES", 100)
    archive = make_tar(THREE_FILES, "gz")
    assert [row[2:] for row in source.unpack_one(archive)][1:] == THREE_FILES
    assert len(list(source.unpack_one(archive[:-4]))) == 1


def test_large_archive_file_is_split_across_tasks(spark, tmp_path):
    members = [
        (f"ü/{n:03}" + "x" * n, make_noise_image(n).tobytes()) for n in range(120)
    ]
    uncompressed = make_tar(members)
    contents = {
        "big.tar": uncompressed,
        "big.tgz": make_tar(members, "gz"),
        "cut.tar": uncompressed[:90_000],
    }
    archives_df = source.list_archives(spark, write_files(tmp_path, contents))
    unpacked_df = source.unpack_archives(archives_df, run_bytes=10_000)
    rows = unpacked_df.selectExpr("*", "spark_partition_id() AS task").collect()
    for uri in ("big.tar", "big.tgz"):
        actual = [
            (row.member_idx, row.path, row.content) for row in rows if row.uri == uri
        ]
        assert_rows_equal(
            actual,
            [(None, None, None), *((n, *member) for n, member in enumerate(members))],
        )
    assert len({row.task for row in rows if row.uri == "big.tar"}) >= 8
    assert [row.uri for row in source.unreadable_archives(unpacked_df).collect()] == [
        "cut.tar"
    ]


@pytest.mark.parametrize("as_files", [False, True])
def test_large_input_shuffles_only_skewed_archives(spark, tmp_path, as_files):
    def make_members(count):
        return [
            (f"{n}.jpg", make_noise_image(n, 20, 20).tobytes()) for n in range(count)
        ]

    contents = {f"{n}.tgz": make_tar(make_members(2), "gz") for n in range(100)}
    contents["huge.tgz"] = make_tar(make_members(100), "gz")
    if as_files:
        archives_df = source.list_archives(spark, write_files(tmp_path, contents))
    else:
        rows = [
            (0, uri, march_timestamp(1), content)
            for uri, content in {**contents, "lost": None}.items()
        ]
        archives_df = deliveries(spark, *rows)
    rebalanced_df = source.unpack_and_rebalance(archives_df, run_bytes=1500).withColumn(
        "task", spark_partition_id()
    )
    counts_df = rebalanced_df.groupBy("uri").agg(
        F.count("member_idx"), count_distinct("task") > 1
    )
    expected = [
        (uri, *((100, True) if "huge" in uri else (2, False))) for uri in contents
    ]
    assert_rows_equal(counts_df, expected + ([] if as_files else [("lost", 0, False)]))


def test_storage_error_is_not_treated_as_corrupt_archive(spark, tmp_path):
    missing_df = spark.createDataFrame(
        [(f"{tmp_path}/gone.tar", 5)], "location string, n_bytes long"
    )
    with pytest.raises(PythonException, match="Could not read"):
        source.unpack_archives(missing_df).collect()


def test_lists_archives_by_file_folder_or_glob(spark, tmp_path):
    names = ["a 1.tar", "_DSC.tar", "b.tgz", "deep/c.tar", "_2025/b.tar", ".hidden"]
    internal_files = [
        f".{'0' * 32}.draft",
        ".b.tgz.delivery",
        f"_work-{'0' * 32}/d.tar",
        "v/_manifest/d.tar",
    ]
    content = make_tar(THREE_FILES, "xz")
    folder = write_files(tmp_path, dict.fromkeys(names + internal_files, content))
    expected = {
        "/b.tgz": ["b.tgz"],
        "": names,
        "/*.tar": names[:2],
        "/de*/c.t?r": names[3:4],
    }
    expected["/{[!a-c]eep,_2*/b.tar}"] = names[3:5]
    for suffix, uris in expected.items():
        archives_df = source.list_archives(spark, folder + suffix)
        assert_rows_equal(
            source.explode_tar(archives_df).groupBy("uri").count(),
            [(uri, 3) for uri in uris],
        )
        metadata_df = source.describe_archives(archives_df).drop(
            "delivery_id", "delivered_at"
        )
        assert_rows_equal(
            metadata_df,
            [(uri, len(content), brute.sha256(content), "xz") for uri in uris],
        )


def test_glob_includes_empty_files_and_raises_on_no_match(spark, tmp_path):
    archives_df = source.list_archives(
        spark, write_files(tmp_path, {"empty.tar": b""}) + "/*.tar"
    )
    assert (
        source.unreadable_archives(source.unpack_archives(archives_df)).first().uri
        == "empty.tar"
    )
    with pytest.raises(FileNotFoundError):
        source.list_archives(spark, f"{tmp_path}/*.tgz")


def test_store_raises_when_executors_cannot_access_source(spark, tmp_path):
    inaccessible_df = source.list_archives(spark, __file__).withColumn(
        "location", lit(f"{tmp_path}/x.tar")
    )
    with pytest.raises(PythonException, match="upload it to shared storage"):
        store_archives(inaccessible_df, str(tmp_path))


def test_store_rerun_writes_only_missing_archives(spark, tmp_path):
    write_files(tmp_path, {"in/theirs.tar": b"theirs"})
    first_delivery = (1, "in/a.tar", march_timestamp(2), b"first")
    assert (
        store_archives(deliveries(spark, first_delivery), str(tmp_path)).first().written
    )
    original_mtime = (tmp_path / "in/a.tar").stat().st_mtime_ns

    new_deliveries = [
        (2, "in/a.tar", march_timestamp(1), b"x"),
        (3, "in/theirs.tar", march_timestamp(3), b"y"),
    ]
    new_deliveries.append((4, "b.tgz", march_timestamp(4), b""))
    rerun_df = store_archives(
        deliveries(spark, first_delivery, *new_deliveries), str(tmp_path)
    )
    expected = [
        ("in/a.tar", 1, 5, False),
        ("in/theirs.tar", None, 6, False),
        ("b.tgz", 4, 0, True),
    ]
    assert_rows_equal(
        rerun_df.select("uri", "delivery_id", "n_bytes", "written"), expected
    )
    assert (tmp_path / "in/a.tar").stat().st_mtime_ns == original_mtime


def test_store_prevents_path_traversal_and_collisions(spark, tmp_path):
    uris = [
        "../a.tar",
        "/a.tar",
        "a.tar",
        "./a.tar",
        "a.tar/b.tar",
        "a",
        "a/b.tar",
        "",
        "é" * 300,
    ]
    rows = [
        (delivery_id, uri, march_timestamp(1), uri.encode())
        for delivery_id, uri in enumerate(uris)
    ]
    for row in store_archives(deliveries(spark, *rows), f"{tmp_path}/store").collect():
        assert to_local_path(row.location).resolve().is_relative_to(tmp_path / "store")
        assert to_local_path(row.location).read_bytes() == row.uri.encode()


def test_member_table_merge_is_idempotent_and_order_independent(spark, tmp_path):
    new_df = deliveries(
        spark,
        (2, "a", march_timestamp(2), make_tar([("new", b"2")])),
        (3, "a", march_timestamp(3), b"junk"),
    )
    old_df = deliveries(
        spark, (1, "a", march_timestamp(1), make_tar([("old", b"1"), ("gone", b"")]))
    )
    table = MemberTable(spark, str(tmp_path), keep="last_readable")
    assert table.read().isEmpty()
    for batch_df in (new_df, old_df, new_df):
        table.merge(batch_df)
    assert len(table.versions.current()) == 2
    table.compact()
    assert_rows_equal(table.read(), [("a", 0, 2, "new", b"2")])
    assert table.versions.read("members").count() == 1
    assert [row.delivery_id for row in table.unreadable().collect()] == [3]


def test_shards_are_bounded_and_readable_by_system_tar(spark, tmp_path):
    contents = {f"d/{n} ü.jpg": bytes([n]) * n for n in range(100)}
    packed = pack_tar_shards(
        make_files_df(spark, {**contents, "d/lost": None}), str(tmp_path), 7
    )
    manifest, members = packed.manifest.collect(), []
    assert len(manifest) <= 2 * math.ceil(100 / 7)
    assert len(list(tmp_path.rglob("*.tar"))) == len(manifest)
    for shard in manifest:
        listing = subprocess.run(
            ["tar", "-tf", to_local_path(shard.location)], capture_output=True
        )
        assert (
            listing.returncode == 0
            and 1 <= listing.stdout.count(b"\n") == shard.n_members <= 7
        )
        members += brute.members(to_local_path(shard.location).read_bytes())
    assert sorted(members) == sorted(contents.items())
    assert_rows_equal(packed.missing, [("d/lost",)])


@pytest.mark.parametrize("max_bytes, several", [(None, False), (60_000, True)])
def test_skewed_dataset_is_packed_in_order(spark, tmp_path, max_bytes, several):
    contents = {f"big/images/{n}.jpg": bytes([n]) for n in range(200)}
    files_df = make_files_df(
        spark, {**contents, "small/images/a.jpg": b"", "none/images/a.jpg": None}
    )
    packed = pack_image_folders(files_df, str(tmp_path), max_archive_bytes=max_bytes)
    volumes = (
        packed.manifest.filter("dataset = 'big'").orderBy("members_before").collect()
    )
    assert (len(volumes) > 1) == several
    members = []
    for volume in volumes:
        assert volume.members_before == len(members)
        members += brute.members(to_local_path(volume.location).read_bytes())
    assert members == sorted(
        (path.removeprefix("big/"), data) for path, data in contents.items()
    )
    assert_rows_equal(packed.missing, [("none/images/a.jpg",)])


def test_repacking_replaces_archives(spark, tmp_path):
    for dataset in ("old", "new"):
        pack_image_folders(
            make_files_df(spark, {f"{dataset}/images/a.jpg": b"a"}), str(tmp_path)
        )
    latest_dir = to_local_path(VersionedFolder(spark, str(tmp_path)).latest())
    assert sorted(entry.name for entry in latest_dir.iterdir()) == [
        "_manifest",
        "_missing",
        "new.tar",
    ]
