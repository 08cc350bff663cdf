"""Predefined queries over the ``documents``, ``labels``, ``embeddings`` and ``pages`` tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat_ws,
    count_if,
    crc32,
    sha2,
    sort_array,
    struct,
    when,
)

from imageframe.llm.frames import select_texts
from imageframe.llm.jaccard import jaccard_join
from imageframe.llm.language_model import tokenize_corpus, train_language_model
from imageframe.llm.mixing import mix_sources
from imageframe.llm.neighbours import NeighbourIndex
from imageframe.llm.packing import pack_sequences, explode_pieces
from imageframe.llm.search import SearchIndex
from imageframe.llm.secret_scan import find_secrets
from imageframe.llm.subwords import SubwordTokenizer
from imageframe.llm.token_store import TokenStore
from imageframe.llm.toxicity import ToxicityModel
from imageframe.llm.unigrams import unigram_scores
from imageframe.llm.url_filter import Rule, filter_urls
from imageframe.runtime import new_scratch_folder
from imageframe.storage.tables import read_parquet

# Assigned cyclically to the sources, sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)
URL_RULES = (
    Rule("allow", "com"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)

# The default tokenizer's end-of-text token id, which ordinary text never produces.
_END_OF_TEXT_ID = 49407


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table stored at ``<data_dir>/<name>.parquet``."""
    return read_parquet(spark, [f"{data_dir}/{name}.parquet"])


def _assign_fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and near-duplicate count (word 3-gram Jaccard >= 0.9)."""
    return jaccard_join(
        read_corpus_table(spark, data_dir, "documents"), n_words=3, threshold=0.9
    )


_WORDS_SQL = r"""
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
"""

SIMILAR_DOCUMENTS_SQL = f"""
WITH RECURSIVE texts AS ({_WORDS_SQL}),
placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place
    FROM texts),
shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER w, lead(word, 2) OVER w) AS shingle
    FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place = 0 OR place + 2 < n_words),
sets AS (
    SELECT doc_id, count(shingle) AS size
    FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
entries AS (SELECT * FROM shingles JOIN sets USING (doc_id)),
links AS (
    SELECT a.doc_id, b.doc_id AS partner
    FROM entries a JOIN entries b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sets
    UNION
    SELECT r.doc_id, l.partner FROM reached r JOIN links l ON l.doc_id = r.other)
SELECT doc_id, size AS n_shingles,
       (SELECT min(other) FROM reached r WHERE r.doc_id = s.doc_id) AS component_id,
       (SELECT count(*) FROM links l WHERE l.doc_id = s.doc_id) AS n_links
FROM sets s
"""


def best_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 BM25 matches, using the full text of every 50th document as a query."""
    docs = read_corpus_table(spark, data_dir, "documents")
    queries = docs.filter(col("doc_id") % 50 == 0).select(
        col("doc_id").alias("query_id"), "text"
    )
    return SearchIndex.build(docs, new_scratch_folder(spark, "search-index")).search(
        queries
    )


BEST_MATCHES_SQL = f"""
WITH texts AS ({_WORDS_SQL}),
corpus AS (SELECT count(*) AS n_docs, avg(len(words)) AS mean_length FROM texts),
postings AS (
    SELECT doc_id, size, word, count(*) AS tf
    FROM (SELECT doc_id, len(words) AS size, unnest(words) AS word FROM texts) GROUP BY ALL),
terms AS (SELECT word, count(*) AS df FROM postings GROUP BY word),
scores AS (
    SELECT q.doc_id AS query_id, d.doc_id,
           round(sum(ln(1 + (n_docs - df + 0.5) / (df + 0.5))
                     * d.tf * 2.2 / (d.tf + 1.2 * (0.25 + 0.75 * d.size / mean_length))),
                 6) AS score
    FROM postings q JOIN postings d USING (word) JOIN terms USING (word), corpus
    WHERE q.doc_id % 50 = 0 GROUP BY ALL)
SELECT query_id,
       CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, doc_id) AS INT) AS rank,
       doc_id, score
FROM scores QUALIFY rank <= 10
"""


def secrets_per_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end`` spans, with counts by kind and verdict.

    ``spans`` lists every secret, and ``base_sha256`` is a digest of the high-confidence
    (``certain``) spans. Those cover the full match, so an assignment includes the variable name.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    start = when(col("certain"), col("match_start")).otherwise(col("start"))
    span = struct(
        start, "priority", concat_ws(":", "kind", start, "end").alias("label")
    )

    def format_spans(condition: Column) -> Column:
        return array_join(sort_array(collect_list(when(condition, span)))["label"], ",")

    def count_by_value(column: str, *values: str) -> list[Column]:
        return [count_if(col(column) == value).alias(f"n_{value}") for value in values]

    rows = find_secrets(docs).unionByName(
        docs.select("doc_id").dropna(), allowMissingColumns=True
    )
    return rows.groupBy("doc_id").agg(
        *count_by_value("kind", "assign", "access", "hex"),
        sha2(format_spans(col("certain")), 256).alias("base_sha256"),
        format_spans(col("kind").isNotNull()).alias("spans"),
        *count_by_value("verdict", "live", "example"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under two models trained on 6/7 of the corpus."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _assign_fold(7) == 2
    tokenizer = SubwordTokenizer(spark, end_id=_END_OF_TEXT_ID)
    corpus = tokenize_corpus(docs, ~held_out, tokenizer)
    scores = train_language_model(corpus, tokenizer.n_ids).score(corpus)
    joined_scores = unigram_scores(docs, ~held_out).join(scores, "doc_id")
    return joined_scores.select(
        "doc_id", held_out.alias("held_out"), *joined_scores.columns[1:]
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 nearest neighbours of every 100th vector, excluding self-matches."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    index = NeighbourIndex.build(
        embeddings, new_scratch_folder(spark, "neighbour-index")
    )
    return index.search(embeddings.filter(col("vec_id") % 100 == 0))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out the labels of one of five folds."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _assign_fold(5) == 0
    model = ToxicityModel.fit(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document for a corpus-sized mix, including repeats."""
    mix = mix_sources(read_corpus_table(spark, data_dir, "documents"), SOURCE_WEIGHTS)
    sampled_counts = mix.pieces.groupBy("doc_id").agg(F.sum("length").alias("taken"))
    return mix.documents.join(sampled_counts, "doc_id", "left").fillna({"taken": 0})


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each piece's position and checksum."""
    docs = select_texts(read_corpus_table(spark, data_dir, "documents"))
    pieces = explode_pieces(pack_sequences(docs, SubwordTokenizer(spark)))
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a new token store and read back each document's offset, length and checksum."""
    docs = read_corpus_table(spark, data_dir, "documents")
    store = TokenStore.write(
        docs, new_scratch_folder(spark, "token-store"), SubwordTokenizer(spark)
    )
    return store.documents().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow or block verdict and the rule or reputation that determined it."""
    return filter_urls(read_corpus_table(spark, data_dir, "pages"), URL_RULES)
