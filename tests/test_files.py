"""Tests for folder reads, path-based labelling, and file ordering, splitting and sampling."""

import math
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, desc, sha2

from imageframe.functions import labels
from imageframe.operators import ranking, sampling
from imageframe.operators.partitioning import rebalance
from imageframe.operators.ranking import top_n_per_group, add_global_index
from imageframe.queries import files
from tests import brute_force as brute
from tests.builders import make_files_df, make_pet_png, write_files
from tests.checks import assert_rows_equal, to_sorted_tuples

FILENAMES = [
    "a.jpg",
    "a.jpeg",
    "_DSC1.jpg",
    "._a.jpg",
    "50% [é].jpg",
    "a.jpg.png",
    ".jpg",
    "a.JPG",
]
FILENAMES += ["sub/b.jpg", "_sub/deep/c.Jpeg", "folder.jpg/notes.txt"]


@pytest.fixture
def folder(tmp_path):
    return write_files(
        tmp_path / "pics",
        {"empty.jpg": b"", **{name: name.encode() for name in FILENAMES}},
    )


def expected_listing(names):
    return [
        ("pics/empty.jpg", b""),
        *((f"pics/{name}", name.encode()) for name in names),
    ]


def test_label_by_prefix_and_by_name_or_folder(spark):
    expected = [
        ("train/cat.1.jpg", 0, 0),
        ("train/dog.1.jpg", 1, 1),
        ("train/Cat.1.jpg", 1, 0),
        ("Cats/7.jpg", 1, 0),
        ("dogs-and-cats/dog.1.jpg", 1, 0),
        ("cats/sub/7.jpg", 1, None),
        ("112.jpg", 1, None),
    ]
    files_df = make_files_df(spark, {path: b"" for path, *_ in expected})
    labelled_df = files_df.select(
        "path", labels.label_by_prefix(), labels.label_by_name_or_folder()
    )
    assert_rows_equal(labelled_df, expected)
    with pytest.raises(PySparkException, match="112.jpg|cats/sub/7.jpg"):
        files_df.select(labels.label_by_name_or_folder(strict=True)).collect()


def test_split_and_minibatches(spark, data_dir):
    split_by_path = dict(files.train_val_split(spark, data_dir).collect())
    paths = [row["path"] for row in brute.rows_of(data_dir, "image_files")]
    assert sorted(split_by_path) == sorted(filter(brute.has_jpeg_suffix, paths))
    assert Counter(split_by_path.values())["val"] == math.floor(
        len(split_by_path) * 0.1
    )

    orders = defaultdict(dict)
    for row in files.epoch_minibatches(spark, data_dir).collect():
        assert (row.split, row.batch_no) == (split_by_path[row.path], row.seq_no // 32)
        orders[row.split, row.epoch][row.path] = row.seq_no
    for split, n_distinct_orders in (("train", 5), ("val", 1)):
        epoch_orders = [orders[split, epoch] for epoch in range(1, 6)]
        size = Counter(split_by_path.values())[split]
        assert all(
            sorted(order.values()) == list(range(size)) for order in epoch_orders
        )
        assert (
            len({frozenset(order.items()) for order in epoch_orders})
            == n_distinct_orders
        )


@pytest.mark.parametrize(
    "n_rows, share, n_val",
    [(100, 0.29, 28), (9, 0.1, 0), (0, 0.1, 0), (7, 1.0, 7), (200_000, 0.1, 20_000)],
)
def test_validation_split_has_exact_size(spark, n_rows, share, n_val):
    split_df = sampling.train_val_split(spark.range(n_rows), "id", share)
    assert split_df.filter("split = 'val'").count() == n_val


def test_split_depends_only_on_seed_and_keys(spark, monkeypatch):
    def get_val_rows(df, seed):
        return to_sorted_tuples(
            sampling.train_val_split(df, "id", seed=seed).filter("split = 'val'")
        )

    val_rows = get_val_rows(spark.range(5000), 1)
    monkeypatch.setattr(ranking, "MAX_SORTED_ROWS", 1)
    assert val_rows == get_val_rows(spark.range(5000).repartition(7), 1)
    assert len(set(val_rows) & set(get_val_rows(spark.range(5000), 2))) < 90
    assert 200 < sum(key < 2500 for key, _ in val_rows) < 300


def test_global_index_is_contiguous_across_partitions(spark):
    df = spark.range(400_000).withColumn("filler", sha2(col("id").cast("string"), 256))
    indexed_df = add_global_index(df, [desc("id")], "position")
    assert indexed_df.rdd.getNumPartitions() > 1
    assert indexed_df.filter("position + id = 399999").count() == 400_000


@pytest.mark.parametrize("limit", [3, 1500])
def test_top_n_per_group_with_small_and_large_limits(spark, limit):
    df = spark.range(6000).withColumn("is_hot", col("id") >= 2)
    top_df = top_n_per_group(df, ["is_hot"], ["id"], limit).select("id", "place")
    assert_rows_equal(
        top_df, [(0, 1), (1, 2), *((n + 1, n) for n in range(1, limit + 1))]
    )


def test_zero_shards_preserves_input_partitioning(spark):
    df = spark.range(0, 18, numPartitions=2).withColumn("good", col("id") != 17)
    assert rebalance(df, 0) is df
    assert rebalance(df, 5).rdd.getNumPartitions() == 5
    batched_df = sampling.shard_and_batch(df, ["id"], "good", shards=0, batch_size=8)
    batch_sizes_df = batched_df.groupBy("shard", "batch_no").count()
    assert_rows_equal(batch_sizes_df, [(0, 0, 8), (0, 1, 1), (1, 0, 8), (1, None, 1)])


def test_sample_reaches_requested_size_when_most_files_are_undecodable(spark):
    df = make_files_df(
        spark, {f"{n}.jpg": b"" if n % 10 else make_pet_png(n, 0) for n in range(300)}
    )
    sample = to_sorted_tuples(sampling.sample_decodable(df, 12).select("path"))
    assert len(sample) == 12 and all(path.endswith("0.jpg") for (path,) in sample)
    assert sample == to_sorted_tuples(
        sampling.sample_decodable(df.repartition(3), 12).select("path")
    )
    assert sampling.sample_decodable(df, 50).count() == 30
