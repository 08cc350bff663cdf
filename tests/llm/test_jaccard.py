"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import itertools
import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import Row

from imageframe.llm import jaccard, queries
from tests.checks import assert_rows_equal
from tests.llm import corpus


def brute_force_jaccard_join(texts, n_words, threshold):
    def make_shingles(words):
        starts = range(max(1, len(words) - n_words + 1)) if words else ()
        return {tuple(words[i : i + n_words]) for i in starts}

    shingles = {
        doc_id: make_shingles(corpus.tokenize_lowercase(text))
        for doc_id, text in texts.items()
    }
    neighbours = {doc_id: [] for doc_id in shingles}
    for (left_id, left), (right_id, right) in itertools.permutations(
        shingles.items(), 2
    ):
        if left and Fraction(len(left & right), len(left | right)) >= Fraction(
            str(threshold)
        ):
            neighbours[left_id].append(right_id)
    component_ids = {}
    for root in sorted(shingles):
        stack = [root]
        while stack:
            if (doc_id := stack.pop()) not in component_ids:
                component_ids[doc_id] = root
                stack += neighbours[doc_id]
    return [
        (doc_id, len(shingles[doc_id]), component_ids[doc_id], len(neighbours[doc_id]))
        for doc_id in shingles
    ]


def test_similar_documents_matches_reference_sql(spark, corpus_dir, sql_rows):
    assert_rows_equal(
        queries.similar_documents(spark, corpus_dir),
        sql_rows(queries.SIMILAR_DOCUMENTS_SQL),
    )


@pytest.mark.parametrize(
    "threshold, boundary", [(0.5, 0), (0.5, 4), (0.8, 1000), (1.0, None)]
)
def test_small_dense_sets_match_brute_force_for_any_size_boundary(
    spark, threshold, boundary
):
    rng = random.Random(0)
    texts = {n: " ".join(rng.sample("abcdefghijklmn", 1 + n % 10)) for n in range(120)}
    docs_df = spark.createDataFrame(corpus.make_documents_table(texts))
    assert_rows_equal(
        jaccard.jaccard_join(docs_df, 1, threshold, boundary),
        brute_force_jaccard_join(texts, 1, threshold),
    )


def test_finds_all_pairs_in_large_clusters_chains_and_shared_passages(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard, "_BLOCK_SETS", 16)
    base = corpus.generate_text(0, 150)
    passage = corpus.generate_text(1, 90)
    chain = corpus.generate_text(2, 400).split()
    texts = [corpus.apply_random_edits(base, n, n % 5) for n in range(120)]
    texts += [f"{passage} {corpus.generate_text(n, n % 25)}" for n in range(10, 60)]
    texts += [" ".join(chain[i : i + 100]) for i in range(0, 300, 10)]
    texts = dict(zip(random.Random(0).sample(range(1000), len(texts)), texts))
    result_df = jaccard.jaccard_join(
        spark.createDataFrame(corpus.make_documents_table(texts))
    )
    assert_rows_equal(result_df, brute_force_jaccard_join(texts, 5, 0.8))


def test_templated_documents_cluster_only_if_directly_or_transitively_similar(spark):
    def render_template(template, n_fields, variant):
        boilerplate = [f"{template}{i}" for i in range(20)]
        return " ".join(
            boilerplate + [f"{template}-{variant}-{i}" for i in range(n_fields)]
        )

    template_specs = [("alike", 2), ("apart", 4), ("bridged", 4)]
    texts = [
        render_template(*spec, variant)
        for variant in range(3)
        for spec in template_specs
    ]
    texts = dict(
        enumerate(
            [*texts, render_template("bridged", 0, 0), render_template("alike", 5, 9)]
        )
    )
    result_df = jaccard.jaccard_join(
        spark.createDataFrame(corpus.make_documents_table(texts)), n_words=1
    )
    assert_rows_equal(result_df, brute_force_jaccard_join(texts, 1, 0.8))


def test_near_duplicates_are_only_compared_outside_their_cluster(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "_BLOCK_SETS", 16)
    original_tiles, tile_dfs = jaccard._tiles, []

    def tiles_spy(*args):
        tile_dfs.append(original_tiles(*args))
        return tile_dfs[-1]

    monkeypatch.setattr(jaccard, "_tiles", tiles_spy)
    base = corpus.generate_text(0, 240)
    texts = {
        n: corpus.apply_random_edits(base, n, 2 if n < 320 else 4) for n in range(324)
    }
    result_df = jaccard.jaccard_join(
        spark.createDataFrame(corpus.make_documents_table(texts)), boundary=0
    )
    assert_rows_equal(result_df, brute_force_jaccard_join(texts, 5, 0.8))
    replication_factor = (
        tile_dfs[0].count() / tile_dfs[0].select("doc_id", "leader").distinct().count()
    )
    assert (
        replication_factor < 2
    ), "the group fills twenty blocks, which must not all meet"


@pytest.mark.parametrize(
    "threshold", [Fraction(1, 3), Fraction(3, 5), Fraction(3, 4), Fraction(1)]
)
def test_central_sets_are_pairwise_similar(threshold):
    bitsets = np.arange(1, 1 << 12)
    centre = 0b11111111
    sizes, overlaps = (
        np.bitwise_count(bits).astype(int) for bits in (bitsets, bitsets & centre)
    )
    central_sets = bitsets[
        jaccard.is_central(sizes, overlaps, centre.bit_count(), threshold)
    ]
    intersection_sizes = np.bitwise_count(central_sets[:, None] & central_sets).astype(
        int
    )
    union_sizes = np.bitwise_count(central_sets[:, None] | central_sets).astype(int)
    assert centre in central_sets
    assert (
        intersection_sizes * threshold.denominator >= union_sizes * threshold.numerator
    ).all()


def test_size_boundary_minimizes_total_cost():
    costs = [(40, 50, 60), (5, 1, 9), (10, 8, 5), (90, 500, 20)]
    size_classes = [Row("size", "as_small", "as_large")(*row) for row in costs]
    assert jaccard.choose_size_boundary(size_classes) == 40
    assert jaccard.choose_size_boundary([]) == 0
