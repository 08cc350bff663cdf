"""Test source mixing: per-source targets, block layout and output documents."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, explode, lit, sequence

from imageframe.llm import queries
from imageframe.llm.mixing import MixSettings, mix_sources, apply_mix, permute_index
from tests.checks import assert_rows_equal
from tests.llm import corpus


def compute_redistributed_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)
    }, {}
    while weights:
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(weights.values())
        capped_targets = {
            name: 3.0 * sizes[name]
            for name in weights
            if weights[name] * scale > 3 * sizes[name]
        }
        targets |= capped_targets or {
            name: weight * scale for name, weight in weights.items()
        }
        weights = {
            name: weight for name, weight in weights.items() if name not in targets
        }
    return targets


def test_each_source_meets_its_target_word_count(spark, corpus_dir):
    sources = corpus.read_column_by_id(corpus_dir, "documents", "source")
    source_sizes, sampled_sizes = Counter(), Counter()
    doc_sizes = {
        doc_id: len(corpus.words(text))
        for doc_id, text in corpus.read_texts(corpus_dir).items()
    }
    rows = queries.source_mix(spark, corpus_dir).collect()
    for row in rows:
        assert 0 <= row.taken <= 3 * row.size
        source_sizes[sources[row.doc_id]] += doc_sizes[row.doc_id]
        sampled_sizes[sources[row.doc_id]] += row.taken
    targets = compute_redistributed_targets(source_sizes)
    expected = [
        (n, size, source_sizes[sources[n]], targets[sources[n]])
        for n, size in doc_sizes.items()
    ]
    assert_rows_equal([row[:4] for row in rows], expected)
    assert sampled_sizes == pytest.approx(targets, abs=0.5)


def test_permute_index_is_bijective_and_key_dependent(spark):
    indices_df = spark.range(1, 70).select(
        col("id").alias("n"), explode(sequence(lit(0), col("id") - 1))
    )
    permuted_cols = [
        permute_index(col("col"), col("n"), lit(key)).alias(key) for key in "ab"
    ]
    for n, group in indices_df.select("*", *permuted_cols).toPandas().groupby("n"):
        assert sorted(group.a) == sorted(group.b) == list(range(n))
        assert (
            n < 20
            or max((group.a == group.b).mean(), (group.a == group.col).mean()) < 0.3
        )


def test_blocks_fill_slots_contiguously_and_match_output_documents(spark):
    texts = {n: "\n ".join(f"{n}.{i}" for i in range(n % 40)) for n in range(600)}
    sources = ["big", "big", "big", "small", None, "unwanted"]
    docs_df = spark.createDataFrame(
        corpus.make_documents_table(texts, lambda n: sources[n % 6])
    )
    weights = {"big": 2, "small": 2, None: 1}
    settings = MixSettings(block_words=8, shard_blocks=100)
    mix = mix_sources(docs_df, weights, settings)
    pieces = mix.pieces.orderBy("slot", "offset").collect()
    assert_rows_equal(
        mix_sources(docs_df.repartition(3), weights, settings).pieces, pieces
    )

    slot_sizes = Counter()
    source_by_slot = {}
    epochs = defaultdict(list)
    sampled_positions = defaultdict(list)
    for piece in pieces:
        source = sources[piece.doc_id % 6]
        assert (piece.offset, piece.shard) == (
            slot_sizes[piece.slot],
            piece.slot // 100,
        )
        assert source_by_slot.setdefault(piece.slot, source) == source != "unwanted"
        slot_sizes[piece.slot] += piece.length
        epochs[source].append(piece.epoch)
        sampled_positions[piece.doc_id, piece.epoch] += range(
            piece.start, piece.start + piece.length
        )
    assert list(slot_sizes) == list(range(len(slot_sizes)))
    assert sum(n_words != 8 for n_words in slot_sizes.values()) <= 3 * len(weights)
    assert all(order == sorted(order) for order in epochs.values())
    big_source_counts = [
        sum(source_by_slot[100 * shard + i] == "big" for i in range(100))
        for shard in range(14)
    ]
    assert (
        np.mean(big_source_counts) == pytest.approx(40, abs=2)
        and 2 < np.std(big_source_counts) < 8
    )

    mixed_rows = [
        (row.doc_id, row.text.split(), row.n_chars - len(row.text))
        for row in apply_mix(docs_df, mix).collect()
    ]
    assert_rows_equal(
        mixed_rows,
        [
            (n, [f"{n}.{i}" for i in sorted(set(positions))], 0)
            for (n, _), positions in sampled_positions.items()
        ],
    )
