"""Five-stage pipeline from raw documents to packed training sequences.

Each stage consumes the output of the previous one, and all but the last preserve the input schema.
Null text is treated as empty, rows with a null ``doc_id`` are dropped, and rows are deduplicated by
``doc_id`` until the mixing stage intentionally upsamples them. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from imageframe.llm.frames import deduplicate_by_key, materialize
from imageframe.llm.jaccard import jaccard_join
from imageframe.llm.mixing import mix_sources, apply_mix
from imageframe.llm.packing import pack_sequences, explode_pieces
from imageframe.llm.queries import SOURCE_WEIGHTS, read_corpus_table
from imageframe.llm.secret_scan import find_secrets, redact
from imageframe.llm.subwords import SubwordTokenizer
from imageframe.llm.toxicity import ToxicityModel
from imageframe.operators.partitioning import broadcast_if_small


def _exclude_docs(docs: DataFrame, rejected_docs: DataFrame) -> DataFrame:
    rejected_ids = broadcast_if_small(
        rejected_docs.select(col("doc_id").alias("rejected_id"))
    )
    return docs.join(
        rejected_ids, docs["doc_id"] == rejected_ids["rejected_id"], "left_anti"
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a classifier on the ``labels`` table and drop the documents it predicts are toxic."""
    docs = deduplicate_by_key(docs)
    model = ToxicityModel.fit(docs, read_corpus_table(spark, sf_dir, "labels"))
    return _exclude_docs(docs, model.score(docs).filter(col("predicted") == 1))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ``doc_id`` in each connected component of near-duplicates.

    Documents are linked at a Jaccard similarity threshold of 0.8 over five-word shingles.
    """
    docs = deduplicate_by_key(docs)
    return _exclude_docs(
        docs, jaccard_join(docs).filter(col("doc_id") != col("component_id"))
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact detected secrets without dropping the documents that contain them."""
    docs = deduplicate_by_key(docs)
    return redact(docs, find_secrets(docs))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of the total word count."""
    docs = deduplicate_by_key(docs)
    return apply_mix(docs, mix_sources(docs, SOURCE_WEIGHTS))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ``ids`` of each document chunk and its position in a training sequence."""
    return explode_pieces(pack_sequences(docs, SubwordTokenizer(spark)))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("mixing", mix_to_weights),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing intermediate results as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *upstream_stages, (_, last_stage) = STAGES
    for name, stage in upstream_stages:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return last_stage(spark, docs, sf_dir)
