"""Exact BM25 top-k search over a sharded inverted index.

Shards are built within each input partition, which avoids shuffling text or collecting a term's
full posting list in one place. All shards are scored with corpus-wide document frequencies and
mean document length, so merging their top-k lists is exact.

Shards are searched in waves that grow fourfold, and each wave starts from the score thresholds of
the earlier ones. This lets it skip more blocks and return only a small multiple of k rows per
query, regardless of its shard count.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    lit,
    log1p,
    pmod,
    struct,
    xxhash64,
)

from imageframe.llm import cells
from imageframe.llm.frames import (
    deduplicate_by_key,
    materialize,
    select_texts,
    text_or_empty,
)
from imageframe.llm.ragged import Ragged, lengths_to_offsets, concat_ranges
from imageframe.llm.wand import QueryBatch, Shard, ShardSearcher
from imageframe.llm.words import (
    hash_words,
    build_postings,
    ensure_min_partitions,
    rebatch_by_size,
    split_words,
)
from imageframe.operators.ranking import top_n_per_group
from imageframe.runtime import prepare_session, new_scratch_folder
from imageframe.storage.tables import read_parquet, create_local_df
from imageframe.storage.versions import VersionedFolder

_TERM_STATS_SCHEMA = "term long, n_docs long, n_words long"
_RESULT_SCHEMA = "query_id long, doc_id long, score double"
_QUERIES_PER_BATCH = 256
_WAVE_GROWTH = 4
# Every shard reads all queries and looks up their terms, so larger shards trade memory for speed.
_BATCHES_PER_SHARD = 3


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, Ragged]:
    """Return the sorted hashes of the lowercased words, and each text as indices into them."""
    vocabulary, words = split_words(texts, lower=True)
    terms, term_indices = np.unique(
        hash_words(vocabulary).view(np.int64), return_inverse=True
    )
    return terms, words.with_values(term_indices[words.values])


def build_shard(batch: pa.RecordBatch) -> Shard:
    """Build an inverted index shard from a batch with ``doc_id`` and ``text`` columns."""
    terms, texts = _extract_terms(batch["text"])
    posting_lists, frequencies = build_postings(texts, len(terms))
    postings = posting_lists.values.astype(np.min_scalar_type(len(texts)))
    frequencies = frequencies.astype(np.min_scalar_type(frequencies.max(initial=0)))
    doc_ids = batch["doc_id"].to_numpy()
    return Shard(
        doc_ids, texts.lengths, terms, posting_lists.lengths, postings, frequencies
    )


def merge_shards(shards: Sequence[Shard]) -> Shard:
    """Merge ``shards`` into a single shard that indexes all their documents."""
    combined = Shard(*map(np.concatenate, zip(*shards, strict=True)))
    offsets = lengths_to_offsets([len(shard.doc_ids) for shard in shards])[:-1]
    offsets = offsets.astype(np.min_scalar_type(len(combined.doc_ids)))
    postings = combined.postings + np.repeat(
        offsets, [len(shard.postings) for shard in shards]
    )
    order = np.argsort(combined.terms, kind="stable")
    terms, starts = np.unique(combined.terms[order], return_index=True)
    lengths = combined.list_lengths[order]
    posting_indices = concat_ranges(
        lengths_to_offsets(combined.list_lengths)[order], lengths
    )
    return combined._replace(
        terms=terms,
        list_lengths=np.add.reduceat(lengths, starts).astype(np.int32),
        postings=postings[posting_indices],
        frequencies=combined.frequencies[posting_indices],
    )


def _build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shards = (
        shard
        for shard in map(build_shard, rebatch_by_size(batches))
        if len(shard.terms)
    )
    while group := list(islice(shards, _BATCHES_PER_SHARD)):
        yield cells.to_row(merge_shards(group))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for shard in cells.from_rows(Shard, batches):
        n_words = (
            Ragged.of_lengths(shard.frequencies, shard.list_lengths)
            .reduce()
            .astype(np.int64)
        )
        n_docs = shard.list_lengths.astype(np.int64)
        yield pa.record_batch(
            {"term": shard.terms, "n_docs": n_docs, "n_words": n_words}
        )


def _tokenize_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches):
        terms, texts = _extract_terms(batch["text"])
        posting_lists = build_postings(texts, len(terms)).lists
        query_ids = batch["query_id"].take(posting_lists.values)
        yield pa.record_batch(
            {"query_id": query_ids, "term": terms[posting_lists.owners()]}
        )


def _batch_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _QUERIES_PER_BATCH):
            chunk = batch.slice(start, _QUERIES_PER_BATCH)
            terms = Ragged.from_lists(chunk["term"])
            weights = Ragged.from_lists(chunk["weight"])
            query_indices = terms.owners().astype(np.min_scalar_type(len(chunk) - 1))
            per_term = terms.values, query_indices, weights.values
            per_query = (
                chunk[name].to_numpy() for name in ("query_id", "score", "doc_id")
            )
            yield cells.to_row(QueryBatch(*per_query, *per_term))


class SearchIndex:
    """Inverted index stored at ``root``. Terms are hashes of ASCII-lowercased words."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        prepare_session(spark)
        self.spark = spark
        self.folder = VersionedFolder(spark, root).latest()

    @classmethod
    def build(cls, docs: DataFrame, root: str) -> SearchIndex:
        """Build an index of ``doc_id`` and ``text`` at ``root``, replacing any existing index.

        Null or blank text counts as a document but matches nothing. Null and duplicate ids follow
        the package's input handling rules.
        """
        spark = docs.sparkSession
        prepare_session(spark)
        texts = select_texts(docs)
        with VersionedFolder(spark, root).replace() as folder:
            new_shards = ensure_min_partitions(texts).mapInArrow(
                _build_shards, cells.schema_of(Shard)
            )
            cells.write_rows(new_shards, f"{folder}/shards")
            shards = cells.read_rows(spark, Shard, f"{folder}/shards")
            shard_stats = shards.mapInArrow(_count_terms, _TERM_STATS_SCHEMA)
            totals = (F.sum(name).alias(name) for name in ("n_docs", "n_words"))
            shard_stats.groupBy("term").agg(*totals).write.parquet(f"{folder}/terms")
            n_docs = lit(texts.count()).cast("long").alias("n_docs")
            terms = read_parquet(spark, [f"{folder}/terms"], _TERM_STATS_SCHEMA)
            terms.agg(n_docs, F.sum("n_words").alias("n_words")).write.parquet(
                f"{folder}/totals"
            )
        return cls(spark, root)

    def _weighted(self, queries: DataFrame, n_docs: int) -> DataFrame:
        """Return each query's indexed terms with their inverse document frequency weights."""
        deduped = deduplicate_by_key(
            queries.select(col("query_id").cast("long"), text_or_empty()), "query_id"
        )
        terms = deduped.mapInArrow(_tokenize_queries, "query_id long, term long")
        matched = terms.join(
            read_parquet(self.spark, [f"{self.folder}/terms"], _TERM_STATS_SCHEMA),
            "term",
        )
        idf = log1p((n_docs - col("n_docs") + 0.5) / (col("n_docs") + 0.5))
        weighted_term = struct("term", idf.alias("weight"))
        query_terms = matched.groupBy("query_id").agg(
            collect_list(weighted_term).alias("entries")
        )
        return query_terms.select("query_id", "entries.term", "entries.weight")

    def _waves(self) -> Iterator[DataFrame]:
        """Yield growing, hash-assigned groups of shards, starting at about one shard per core."""
        shards = cells.read_rows(self.spark, Shard, f"{self.folder}/shards")
        n_shards = shards.count()
        bucket = pmod(xxhash64("_metadata.file_name"), lit(n_shards))
        start = 0
        end = self.spark.sparkContext.defaultParallelism
        while start < n_shards:
            yield shards.filter((bucket >= start) & (bucket < end))
            start, end = end, _WAVE_GROWTH * end

    def _search_wave(
        self,
        shards: DataFrame,
        queries: DataFrame,
        k: int,
        create_searcher: Callable[[Shard], ShardSearcher],
    ) -> DataFrame:
        query_dir = new_scratch_folder(self.spark, "queries")
        cells.write_rows(
            queries.mapInArrow(_batch_queries, cells.schema_of(QueryBatch)), query_dir
        )

        def search_shard(shard: Shard) -> Iterator[pa.RecordBatch]:
            searcher = create_searcher(shard)
            for batch in cells.from_rows(QueryBatch, cells.stream_table(query_dir, 1)):
                columns = searcher.top_k(batch, k)
                yield pa.record_batch(
                    list(columns), names=["query_id", "doc_id", "score"]
                )

        def search_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard in cells.from_rows(Shard, batches):
                yield from search_shard(shard)

        return shards.mapInArrow(search_shards, _RESULT_SCHEMA)

    def search(
        self, queries: DataFrame, k: int = 10, k1: float = 1.2, b: float = 0.75
    ) -> DataFrame:
        """Return ``query_id``, ``rank``, ``doc_id`` and ``score`` for each query's top ``k`` hits.

        ``queries`` has ``query_id`` and ``text`` columns and can be any size, since each shard
        streams it from shared storage. Repeated query terms count once. Scores are rounded to six
        decimals, with ties broken by ascending ``doc_id``. Only documents that share a term with
        the query are returned, so null, blank or out-of-vocabulary queries produce no rows.
        """
        n_docs, n_words = read_parquet(self.spark, [f"{self.folder}/totals"]).first()
        weighted = materialize(self._weighted(queries, n_docs), "weighted-queries")
        top_k = create_local_df(self.spark, [], f"{_RESULT_SCHEMA}, place int")
        for shards in self._waves():
            with_thresholds = weighted.join(
                top_k.filter(col("place") == k), "query_id", "left"
            ).fillna(-1)
            create_searcher = partial(
                ShardSearcher, mean_length=n_words / n_docs, k1=k1, b=b
            )
            hits = self._search_wave(shards, with_thresholds, k, create_searcher).union(
                top_k.drop("place")
            )
            ranked = top_n_per_group(hits, ["query_id"], [desc("score"), "doc_id"], k)
            top_k = materialize(ranked, "best-matches")
        return top_k.select("query_id", col("place").alias("rank"), "doc_id", "score")
