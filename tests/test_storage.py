"""Tests for atomic writes, the CSV dialect, and shared folder configuration."""

import csv
import io
import tracemalloc
from pathlib import Path
from types import SimpleNamespace

import pytest

from imageframe import runtime
from imageframe.sinks.csv import (
    CSV_SCHEMA,
    read_predictions_csv,
    write_csv_per_source,
    write_predictions_csv,
)
from imageframe.storage import files
from imageframe.storage.keyed import KeyedTable
from imageframe.storage.tables import create_local_df
from imageframe.storage.versions import VersionedFolder, replace_table
from tests.checks import assert_rows_equal

READINGS_SCHEMA = "key string, time int, value int"


def test_file_writes_are_atomic(tmp_path):
    target = f"{tmp_path}/new/folder/a.tar.gz"
    with pytest.raises(InterruptedError), files.create_file(target) as sink:
        sink.write(b"half")
        assert not files.exists(target)
        raise InterruptedError
    assert files.list_folder(f"{tmp_path}/new/folder") == []
    files.write_bytes(f"file:{target}", b"whole")
    assert Path(target).read_bytes() == b"whole"


def test_only_committed_versions_are_visible(spark, tmp_path):
    table = VersionedFolder(spark, f"{tmp_path}/odd [name] 100%")
    with pytest.raises(FileNotFoundError):
        table.read()
    assert table.read(schema="id long").isEmpty()
    replace_table(spark.range(9), table.root)
    replace_table(spark.range(2), table.root)
    with table.append(batch_id=17) as folder:
        spark.range(2, 3).write.parquet(folder)
    with pytest.raises(InterruptedError), table.replace() as folder:
        spark.range(50).write.parquet(folder)
        raise InterruptedError
    assert_rows_equal(table.read(), [(0,), (1,), (2,)])
    assert table.has_batch(17) and not table.has_batch(7)
    assert len(table.obsolete()) == 2


def test_append_does_not_list_previous_versions(spark, tmp_path, monkeypatch):
    monkeypatch.delattr(files, "list_folder")
    table = VersionedFolder(spark, str(tmp_path))
    for batch_id in range(40):
        assert not table.has_batch(batch_id)
        with table.append(batch_id) as folder:
            pass
        assert table.has_batch(batch_id) and table.latest() == folder
    assert len(table.current()) == 40


def test_flat_folder_listing_uses_constant_memory(tmp_path):
    for i in range(5000):
        (tmp_path / f"{i}.jpg").touch()
    tracemalloc.start()
    n_files = sum(entry.is_file for entry in files.iter_folder(str(tmp_path)))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert n_files == 5000 and peak_bytes < 100_000


@pytest.mark.parametrize("order", [(0, 1, 2, 0), (2, 2, 1, 0)])
def test_merges_are_commutative_idempotent_and_compacted(spark, tmp_path, order):
    batches = [
        [("a", 1, 10), ("a", 3, 30), ("b", None, 0)],
        [("a", 2, 20), ("b", 1, 1)],
        [("c", None, 5)],
    ]
    table = KeyedTable(
        spark,
        str(tmp_path),
        READINGS_SCHEMA,
        ["key"],
        newest_by=["time"],
        max_versions=2,
    )
    for batch_idx in order:
        table.merge(create_local_df(spark, batches[batch_idx], READINGS_SCHEMA))
    assert_rows_equal(table.read(), [("a", 3, 30), ("b", 1, 1), ("c", None, 5)])
    assert len(table.versions.current()) <= 2


def test_failed_merge_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), READINGS_SCHEMA, ["key"], newest_by=["time"]
    )
    table.merge(create_local_df(spark, [("a", 1, 10)], READINGS_SCHEMA))
    failing_df = spark.range(9).selectExpr(
        "'a' AS key", "2 AS time", "int(1 / (id - 8)) AS value"
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.merge(failing_df)
    assert_rows_equal(table.read(), [("a", 1, 10)])


def test_csv_bytes_match_stdlib_writer(spark, tmp_path):
    names = ["plain.jpg", 'a"b,c.jpg', " spaced ", "#hash", "back\\slash", "пёс😀"]
    names += ["filename", "", "a\rb", "a\nb", "a\r\nb", "\n", "tab\t", '"']
    records = [(name, i % 2) for i, name in enumerate(names)]
    write_predictions_csv(
        create_local_df(spark, [("old.jpg", 1)], CSV_SCHEMA), str(tmp_path)
    )
    write_predictions_csv(
        create_local_df(spark, records, CSV_SCHEMA).coalesce(1), str(tmp_path)
    )
    expected = io.StringIO()
    csv.writer(expected).writerows([("filename", "pred"), *records])
    (part,) = Path(VersionedFolder(spark, str(tmp_path)).latest()[5:]).rglob("*.csv")
    assert part.read_bytes() == expected.getvalue().encode()
    assert_rows_equal(read_predictions_csv(spark, str(tmp_path)), records)

    indexed_records = [(*record, "one", i) for i, record in enumerate(records)]
    df = create_local_df(
        spark, indexed_records, f"{CSV_SCHEMA}, source string, number int"
    )
    write_csv_per_source(df, f"{tmp_path}/sourced", order="number")
    parts = [
        part.read_bytes() for part in sorted((tmp_path / "sourced").rglob("*.csv"))
    ]
    header = b"filename,pred\r\n"
    assert all(part.startswith(header) for part in parts)
    assert (
        header + b"".join(part[len(header) :] for part in parts)
        == expected.getvalue().encode()
    )


def test_csv_round_trips_filenames_with_line_breaks(spark, tmp_path):
    records = [("a\nb", 0), ("a\r\nb", 1), ("\n", 0), ("a\r", 1)]
    write_predictions_csv(create_local_df(spark, records, CSV_SCHEMA), str(tmp_path))
    assert_rows_equal(read_predictions_csv(spark, str(tmp_path)), records)


def test_scratch_folders_are_under_configured_shared_folder(spark):
    checkpoint_dir = spark.conf.get(runtime.CHECKPOINT_SETTING, None)
    first, second = (runtime.new_scratch_folder(spark, "test") for _ in range(2))
    assert first != second
    assert checkpoint_dir is None or first.startswith(
        files.qualify(spark, checkpoint_dir)
    )


def test_default_arrow_batch_size_applies_only_when_unset(spark):
    default_session = spark.newSession()
    tuned_session = spark.newSession()
    tuned_session.conf.set(runtime.ARROW_BATCH_SETTING, "5m")
    for session, expected in (
        (default_session, str(runtime.ARROW_BATCH_BYTES)),
        (tuned_session, "5m"),
    ):
        runtime.prepare_session(session)
        assert session.conf.get(runtime.ARROW_BATCH_SETTING) == expected


def test_cluster_requires_configured_shared_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
