"""Stores a corpus's token ids in :mod:`.wavelet` files, which can be queried without decoding."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from imageframe.llm.frames import materialize, select_texts, with_prefix_sum
from imageframe.llm.subwords import SubwordTokenizer
from imageframe.llm.wavelet import WaveletFile, encode_wavelet_file
from imageframe.llm.words import BATCH_BYTES, rebatch_by_size
from imageframe.operators.partitioning import rebalance
from imageframe.runtime import prepare_session
from imageframe.storage import files
from imageframe.storage.tables import read_parquet
from imageframe.storage.versions import VersionedFolder

_MANIFEST_SCHEMA = "file string, first_doc_id long, n_tokens long, n_bytes long"


class TokenStore:
    """A sharded stream of token ids stored at ``root``, in ascending ``doc_id`` order.

    ``manifest`` lists each shard's ``file``, ``first_doc_id``, ``n_tokens``, ``n_bytes`` and
    ``start``. Starts and positions are zero-based offsets into the whole stream.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        prepare_session(spark)
        self.folder = VersionedFolder(spark, root).latest()
        self.manifest = read_parquet(
            spark, [f"{self.folder}/manifest"], f"{_MANIFEST_SCHEMA}, start long"
        )

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        root: str,
        tokenizer: SubwordTokenizer,
        shard_text_bytes: int = BATCH_BYTES,
    ) -> TokenStore:
        """Tokenize ``docs`` and write a store at ``root``, replacing any existing one.

        Shards are named by their ``doc_id`` range and written atomically, so task retries are
        idempotent. A null or empty text encodes to just the end id, and empty input produces a
        store with no shards. Document ids follow the package's rules for invalid input.
        """
        spark = docs.sparkSession
        sorted_df = (
            select_texts(docs)
            .repartitionByRange("doc_id")
            .sortWithinPartitions("doc_id")
        )
        with VersionedFolder(spark, root).replace() as folder:

            def write_shards(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                for batch in rebatch_by_size(batches, max_bytes=shard_text_bytes):
                    doc_ids = batch["doc_id"].to_numpy()
                    tokens = tokenizer.encode(batch["text"])
                    content = encode_wavelet_file(doc_ids, tokens)
                    name = f"shards/docs_{doc_ids[0]:012d}_{doc_ids[-1]:012d}.wavelet"
                    files.write_bytes(f"{folder}/{name}", content)
                    sizes = {
                        "n_tokens": [len(tokens.values)],
                        "n_bytes": [len(content)],
                    }
                    yield pa.record_batch(
                        {"file": [name], "first_doc_id": doc_ids[:1], **sizes}
                    )

            shards = materialize(
                sorted_df.mapInArrow(write_shards, _MANIFEST_SCHEMA), "token-shards"
            )
            manifest = with_prefix_sum(
                shards, col("n_tokens"), ["first_doc_id"], "start"
            )
            manifest.write.parquet(f"{folder}/manifest")
        return cls(spark, root)

    def _ask(
        self,
        shards: DataFrame,
        query_fn: Callable[[WaveletFile, int], dict],
        schema: str,
    ) -> DataFrame:
        """Apply ``query_fn`` to each shard's file and start offset, and combine the results."""
        folder = self.folder

        def query_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for shard in batch.to_pylist():
                    with files.open_file(f"{folder}/{shard['file']}") as source:
                        yield pa.record_batch(
                            query_fn(WaveletFile(source), shard["start"])
                        )

        n_bytes = shards.agg(F.sum("n_bytes")).first()[0] or 0
        rebalanced_df = rebalance(shards.select("file", "start"), n_bytes=n_bytes)
        return rebalanced_df.mapInArrow(query_shards, schema)

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``start``, ``n_tokens`` and binary ``ids`` for every document."""

        def decode_shard(file: WaveletFile, start: int) -> dict:
            tokens = file.decode()
            spans = {"start": start + tokens.offsets[:-1], "n_tokens": tokens.lengths}
            return {"doc_id": file.doc_ids, **spans, "ids": tokens.to_binary()}

        schema = "doc_id long, start long, n_tokens long, ids binary"
        return self._ask(self.manifest, decode_shard, schema)

    def between(self, first: int, end: int) -> DataFrame:
        """Return ``position`` and ``token`` in ``[first, end)``, reading only shards in range."""

        def read_range(file: WaveletFile, start: int) -> dict:
            positions = np.arange(max(first, start), min(end, start + file.n_tokens))
            return {"position": positions, "token": file.access(positions - start)}

        overlaps = (col("start") < end) & (col("start") + col("n_tokens") > first)
        return self._ask(
            self.manifest.filter(overlaps), read_range, "position long, token long"
        )

    def counts(self, tokens: Sequence[int]) -> DataFrame:
        """Return ``n_occurrences`` for each given ``token``, or no rows if the store is empty."""
        token_ids = np.unique(np.array(tokens, np.int64))

        def count_tokens(file: WaveletFile, _: int) -> dict:
            return {
                "token": token_ids,
                "n": np.array([file.count(token) for token in token_ids], np.int64),
            }

        shard_counts = self._ask(self.manifest, count_tokens, "token long, n long")
        return shard_counts.groupBy("token").agg(F.sum("n").alias("n_occurrences"))

    def occurrences(self, token: int) -> DataFrame:
        """Return ``position``, ``doc_id`` and in-document ``offset`` wherever ``token`` occurs."""

        def find_token(file: WaveletFile, start: int) -> dict:
            positions = file.select(token, np.arange(file.count(token)))
            doc_indices = np.searchsorted(file.doc_offsets, positions, side="right") - 1
            offsets = positions - file.doc_offsets[doc_indices]
            return {
                "position": start + positions,
                "doc_id": file.doc_ids[doc_indices],
                "offset": offsets,
            }

        return self._ask(
            self.manifest, find_token, "position long, doc_id long, offset long"
        )
