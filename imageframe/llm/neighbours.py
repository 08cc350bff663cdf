"""Approximate nearest neighbours by Euclidean distance, using one proximity graph per shard.

Vectors are hash-partitioned into shards by id, so duplicates and dense clusters are distributed
evenly. Every query runs against every shard, and Spark merges the per-shard results.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, forall, lit, pmod, size, xxhash64

from imageframe.llm import cells
from imageframe.llm.frames import deduplicate_by_key
from imageframe.llm.pruned_graph import (
    SEARCHES_PER_BATCH,
    Graph,
    GraphSettings,
    build_graph,
    search_graph,
)
from imageframe.operators.ranking import top_n_per_group
from imageframe.runtime import prepare_session, new_scratch_folder
from imageframe.storage.versions import VersionedFolder

SHARD_ROWS = 4096


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    def is_finite(value: Column) -> Column:
        return value.isNotNull() & (F.abs(value) < math.inf)

    df = embeddings.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    is_valid = forall("embedding", is_finite) & exists(
        "embedding", lambda value: value != 0
    )
    return deduplicate_by_key(df, "vec_id").filter(is_valid)


def _to_embedding_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return pc.list_flatten(rows["embedding"]).to_numpy().reshape(len(rows), -1)


class NeighbourIndex:
    """A sharded graph index stored at ``root``, over tables of ``vec_id`` and ``embedding``.

    Vectors that are null, empty or zero, or contain null or non-finite components, are ignored, and
    a query is compared only with vectors of the same dimension. Invalid or duplicate ids follow the
    package's input rules.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        prepare_session(spark)
        self.spark = spark
        self.folder = VersionedFolder(spark, root).latest()

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        root: str,
        settings: GraphSettings | None = None,
        shard_rows: int = SHARD_ROWS,
    ) -> NeighbourIndex:
        """Build an index of all valid vectors at ``root``, replacing any existing index."""
        spark = embeddings.sparkSession
        prepare_session(spark)
        settings = settings or GraphSettings()
        n_shards = max(1, math.ceil(embeddings.count() / shard_rows))

        def build_shard(rows: pa.Table) -> pa.Table:
            graph = build_graph(
                rows["vec_id"].to_numpy(), _to_embedding_matrix(rows), settings
            )
            return pa.table(cells.to_row(graph))

        keys = {
            "shard": pmod(xxhash64("vec_id"), lit(n_shards)),
            "size": size("embedding"),
        }
        # Shards are small but compute-heavy, so Spark must not coalesce these partitions.
        sharded = (
            _filter_valid_embeddings(embeddings)
            .withColumns(keys)
            .repartition(4 * n_shards, *keys)
        )
        with VersionedFolder(spark, root).replace() as folder:
            graphs = sharded.groupBy(*keys).applyInArrow(
                build_shard, cells.schema_of(Graph)
            )
            cells.write_rows(graphs, folder)
        return cls(spark, root)

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        beam_width: int = 96,
        exclude_self: bool = True,
    ) -> DataFrame:
        """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` hits.

        ``score`` is the exact distance in double precision, and ties go to the smaller ``vec_id``.
        A larger ``beam_width`` improves recall. ``queries`` may be of any size, since every shard
        streams them from shared storage.
        """
        queries_path = new_scratch_folder(self.spark, "queries")
        _filter_valid_embeddings(queries).hint("rebalance").write.parquet(queries_path)

        def search_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for graph in cells.from_rows(Graph, batches):
                for batch in cells.stream_table(queries_path, SEARCHES_PER_BATCH):
                    dims = pc.list_value_length(batch["embedding"])
                    same_dim = batch.filter(pc.equal(dims, graph.vectors.shape[1]))
                    if len(same_dim):
                        rows, ids, scores = search_graph(
                            graph, _to_embedding_matrix(same_dim), k + 1, beam_width
                        )
                        query_ids = same_dim["vec_id"].take(rows)
                        yield pa.record_batch(
                            {"query_id": query_ids, "vec_id": ids, "score": scores}
                        )

        graphs = cells.read_rows(self.spark, Graph, self.folder)
        candidates = graphs.mapInArrow(
            search_shards, "query_id long, vec_id long, score double"
        )
        if exclude_self:
            candidates = candidates.filter(col("query_id") != col("vec_id"))
        nearest = top_n_per_group(candidates, ["query_id"], ["score", "vec_id"], k)
        return nearest.select("query_id", col("place").alias("rank"), "vec_id", "score")
