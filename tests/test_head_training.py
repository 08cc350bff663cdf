"""Tests for head training on saved features and the distributed sums used by all training."""

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector

from imageframe.plans import head_training
from imageframe.sources.tables import read_table
from imageframe.storage.versions import VersionedFolder
from imageframe.training import newton, sums
from tests import brute_force as brute
from tests.checks import assert_rows_equal


@pytest.fixture
def vectors(spark, odd_dir):
    return read_table(spark, odd_dir, "feature_vectors")


def head_logits(head, row):
    return head.weight @ row["features"] + head.bias


def fit_reference_per_dataset(data_dir):
    rows_by_dataset = defaultdict(list)
    for row in brute.load_valid_vectors(data_dir):
        rows_by_dataset[row["dataset"]].append(row)
    for name, rows in rows_by_dataset.items():
        matrix, labels = brute.build_design_matrix(rows)
        if set(labels) == {0, 1}:
            yield name, len(labels), *brute.fit_l2_logistic(matrix, labels)


@pytest.mark.parametrize(
    "block_rows, broadcast_limit", [(50, 1 << 20), (50, 0), (1, 1 << 20)]
)
def test_multi_block_groups_converge_to_reference_optimum(
    vectors, odd_dir, monkeypatch, block_rows, broadcast_limit
):
    monkeypatch.setattr(newton, "MAX_BROADCAST_BYTES", broadcast_limit)
    labelled_df = head_training.filter_valid_vectors(vectors, 64).dropna(subset="label")
    train_df = labelled_df.withColumnsRenamed({"dataset": "group", "sample_id": "key"})
    fitted = newton.fit_logistic_per_group(train_df, 64, 0.005, block_rows).collect()
    expected = [
        (*summary, *params) for *summary, params in fit_reference_per_dataset(odd_dir)
    ]
    assert_rows_equal(
        [(*row[:3], *row.weights, row.bias) for row in fitted], expected, abs_tol=1e-7
    )


def test_saved_weights_match_mllib(spark, vectors, tmp_path):
    head_training.fit_regularized_heads(vectors, 64, str(tmp_path))
    saved_head = VersionedFolder(spark, str(tmp_path)).read().first()
    labelled_df = head_training.filter_valid_vectors(vectors, 64).dropna(subset="label")
    estimator = LogisticRegression(regParam=0.01, standardization=False, tol=1e-12)
    model = estimator.fit(
        labelled_df.withColumn("features", array_to_vector("features"))
    )
    assert saved_head.weights == pytest.approx(model.coefficients.tolist(), abs=1e-4)


def test_sum_over_partitions_with_multilevel_tree_aggregation(spark, monkeypatch):
    def compute_partial_sums(batches):
        ids = [key for batch in batches for key in batch["id"].to_pylist()]
        return [np.array([len(ids), sum(ids)]), np.arange(140_000, dtype=np.float32)]

    monkeypatch.setattr(sums, "FAN_IN", 3)
    totals, vector = sums.sum_over_partitions(
        spark.range(0, 100, 1, 10), compute_partial_sums, 10, n_bytes=1 << 30
    )
    assert totals.tolist() == [100, 4950]
    np.testing.assert_array_equal(vector, 10 * np.arange(140_000))
