"""Test approximate nearest-neighbour search against brute-force k-NN."""

import math

import numpy as np
import pyarrow as pa
import pytest

from imageframe.llm import queries
from imageframe.llm.neighbours import NeighbourIndex
from imageframe.llm.pruned_graph import (
    GraphSettings,
    build_graph,
    robust_prune,
    search_graph,
)
from tests.builders import FLOATS, LONG
from tests.checks import assert_rows_equal
from tests.llm import corpus


def make_embeddings_table(vectors):
    return pa.table(
        {
            "vec_id": pa.array(vectors.keys(), LONG),
            "embedding": pa.array([*vectors.values()], FLOATS),
        }
    )


def brute_force_knn(vectors, every=100):
    for query_id in (vec_id for vec_id in vectors if vec_id % every == 0):
        query_vector = vectors[query_id]
        candidate_ids = (
            n for n in vectors if n != query_id and len(vectors[n]) == len(query_vector)
        )
        nearest = sorted(
            (math.dist(query_vector, vectors[n]), n) for n in candidate_ids
        )[:10]
        yield from (
            (query_id, rank, n, score) for rank, (score, n) in enumerate(nearest, 1)
        )


def compute_recall(result_df, vectors, every=100):
    rows = result_df.collect()
    assert all(
        row.score
        == pytest.approx(math.dist(vectors[row.query_id], vectors[row.vec_id]), 1e-12)
        for row in rows
    )
    ground_truth = {(row[0], row[2]) for row in brute_force_knn(vectors, every)}
    assert len(rows) == len(ground_truth)
    return len(ground_truth & {(row.query_id, row.vec_id) for row in rows}) / len(
        ground_truth
    )


def test_recall_on_sample_dataset(spark, sample_dir):
    vectors = corpus.read_column_by_id(sample_dir, "embeddings", "embedding")
    assert compute_recall(queries.nearest_vectors(spark, sample_dir), vectors) >= 0.95


def test_recall_across_shards_with_duplicates_and_dense_cluster(spark, tmp_path):
    points = np.random.default_rng(0).normal(size=(3000, 32)).astype(np.float32)
    points[::3] = points[0]
    points[1::3] = points[1] + points[1::3] / 100
    vectors = dict(enumerate(points.tolist()))
    embeddings_df = spark.createDataFrame(make_embeddings_table(vectors))
    index = NeighbourIndex.build(embeddings_df, str(tmp_path), shard_rows=1000)
    assert (
        compute_recall(
            index.search(embeddings_df.filter("vec_id % 25 = 0")), vectors, every=25
        )
        >= 0.95
    )


@pytest.mark.parametrize("n_usable", [0, 1, 4, 40])
def test_handles_invalid_vectors_ties_and_few_candidates(spark, tmp_path, n_usable):
    valid_vectors = {50 * n: [1.0, float(n % 3)] for n in range(n_usable)}
    valid_vectors |= (
        {-100: [2.0**120, 1.0, 1.0], -1: [1.0, 1.0, 1.0]} if valid_vectors else {}
    )
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [None, 1.0],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    table = make_embeddings_table(
        valid_vectors
        | {10_000 + 100 * n: vector for n, vector in enumerate(invalid_vectors)}
    )
    data_dir = corpus.write_tables(
        tmp_path,
        embeddings=corpus.add_dirty_data(table)[: None if valid_vectors else 0],
    )
    assert_rows_equal(
        queries.nearest_vectors(spark, data_dir), brute_force_knn(valid_vectors)
    )


@pytest.mark.parametrize("alpha, kept", [(1.0, [1, 3]), (1.2, [1, 3, 4])])
def test_robust_prune_drops_redundant_edges_and_keeps_long_edges_at_higher_alpha(
    alpha, kept
):
    points = np.array([[0.0], [1], [2], [-3], [10]])
    (edges,) = robust_prune(
        points,
        np.array([0]),
        np.array([[4, 3, 5, 2, 1]]),
        GraphSettings(4, alpha=alpha),
    )
    assert edges[edges < 5].tolist() == kept


def test_all_vectors_are_reachable_in_low_degree_graph():
    points = np.random.default_rng(0).normal(size=(300, 8))
    graph = build_graph(np.arange(300), points, GraphSettings(degree=2, beam=4))
    assert sorted(search_graph(graph, points[:1], k=300, beam=300)[1]) == list(
        range(300)
    )
