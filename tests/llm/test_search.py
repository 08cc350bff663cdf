"""Test BM25 search against brute-force scoring of every document."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa

from imageframe.llm import queries
from imageframe.llm.search import SearchIndex, build_shard, merge_shards
from imageframe.llm.wand import QueryBatch, ShardSearcher
from imageframe.llm.words import hash_words
from imageframe.storage.tables import create_local_df
from tests.checks import assert_rows_equal
from tests.llm import corpus

TEXTS = {n: corpus.generate_text(n % 2500, 1 + n % 2500 % 90) for n in range(3000)}


def brute_force_bm25(query_rows, k, k1, b):
    term_freqs = {
        doc_id: Counter(corpus.tokenize_lowercase(text))
        for doc_id, text in TEXTS.items()
    }
    doc_freqs = Counter(word for tf in term_freqs.values() for word in tf)
    avg_doc_length = np.mean([tf.total() for tf in term_freqs.values()])

    def score(query_terms, tf):
        length_norm = k1 * (1 - b + b * tf.total() / avg_doc_length)
        idf = {
            word: math.log(
                1 + (len(TEXTS) - doc_freqs[word] + 0.5) / (doc_freqs[word] + 0.5)
            )
            for word in query_terms & tf.keys()
        }
        return round(
            sum(idf[w] * tf[w] * (k1 + 1) / (tf[w] + length_norm) for w in idf), 6
        )

    for query_id, text in query_rows:
        query_terms = set(corpus.tokenize_lowercase(text))
        top_k = sorted(
            (-score(query_terms, tf), doc_id) for doc_id, tf in term_freqs.items()
        )[:k]
        yield from (
            (query_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(top_k, 1)
            if neg_score
        )


def test_search_results_match_reference_sql(spark, corpus_dir, sql_rows):
    assert_rows_equal(
        queries.best_matches(spark, corpus_dir), sql_rows(queries.BEST_MATCHES_SQL)
    )


def test_sharded_search_matches_brute_force_for_short_long_and_unmatched_queries(
    spark, tmp_path
):
    docs_df = spark.createDataFrame(corpus.make_documents_table(TEXTS))
    SearchIndex.build(
        docs_df.repartition(5 * spark.sparkContext.defaultParallelism), str(tmp_path)
    )
    query_texts = [
        None,
        "",
        "unheard",
        "TO to",
        *(corpus.generate_text(-n, n * n) for n in range(1, 16)),
    ]
    query_rows = list(enumerate(query_texts))
    queries_df = create_local_df(
        spark, [*query_rows, *query_rows, (None, "to")], "query_id long, text string"
    )
    result_df = SearchIndex(spark, str(tmp_path)).search(queries_df, k=3, k1=0.9, b=0.4)
    assert_rows_equal(result_df, brute_force_bm25(query_rows, k=3, k1=0.9, b=0.4))


def test_blocks_without_a_pivot_are_skipped():
    shard = build_shard(corpus.make_documents_table(TEXTS).to_batches()[0])
    terms = np.sort(hash_words(pa.array(["to", "ri", "tokame"])).view(np.int64))
    doc_freqs = shard.list_lengths[np.searchsorted(shard.terms, terms)]
    idf = np.log1p((len(TEXTS) - doc_freqs + 0.5) / (doc_freqs + 0.5))
    batch = QueryBatch(
        np.array([0]), np.array([-1.0]), np.array([-1]), terms, np.zeros(3, int), idf
    )
    pruned, unpruned = (ShardSearcher(shard, 45.0, 1.2, 0.75) for _ in range(2))
    np.testing.assert_array_equal(
        pruned.top_k(batch, 2)[1], unpruned.top_k(batch, len(TEXTS))[1][:2]
    )
    assert pruned.n_blocks_skipped > 2 * pruned.n_blocks_read


def make_shard(texts):
    return build_shard(corpus.make_documents_table(texts).to_batches()[0])


def make_single_query_batch(words, weight=1.0, threshold=(-1.0, -1)):
    terms = hash_words(pa.array(words)).view(np.int64)
    query_fields = (np.array([value]) for value in (0, *threshold))
    return QueryBatch(
        *query_fields, terms, np.zeros(len(words), int), np.full(len(words), weight)
    )


def test_blocks_in_other_languages_are_skipped():
    languages = ["the of and", "der die und", "le la et", "el los y"]
    searcher = ShardSearcher(
        make_shard({n: languages[n % 4] for n in range(1024)}), 3.0, 1.2, 0.75
    )
    assert searcher.top_k(make_single_query_batch(["der", "und"]), 3)[1].tolist() == [
        1,
        5,
        9,
    ]
    assert (searcher.n_blocks_read, searcher.n_blocks_skipped) == (4, 12)


def test_float32_rounding_does_not_drop_documents_tied_at_threshold():
    words = [f"w{n}" for n in range(300)]
    searcher = ShardSearcher(
        make_shard(dict.fromkeys(range(64), " ".join(words))), 77.0, 1.2, 0.75
    )
    for weight in np.linspace(1, 9, 50):
        _, _, (score,) = searcher.top_k(make_single_query_batch(words, weight), 1)
        assert searcher.top_k(make_single_query_batch(words, weight, (score, 2)), 5)[
            1
        ].tolist() == [0, 1]


def test_merged_shards_match_single_shard_built_from_all_documents():
    texts = {n: TEXTS[n] for n in range(599)} | {599: "to " * 300}
    shards = [
        make_shard({n: texts[n] for n in range(start, start + 200)})
        for start in (0, 200, 400)
    ]
    for actual, expected in zip(merge_shards(shards), make_shard(texts), strict=True):
        np.testing.assert_array_equal(actual, expected)
