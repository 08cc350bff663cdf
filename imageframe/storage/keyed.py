"""A persistent table with one row per key, updated by upserts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct
from pyspark.sql.types import StructType

from imageframe.storage.tables import as_struct_type
from imageframe.storage.versions import VersionedFolder


class KeyedTable:
    """A merge-on-read table of the latest row per key, ordered by ``newest_by`` (nulls lowest).

    Merges are idempotent and order-independent, so loads can be retried or reordered. Each merge
    writes only its own rows, and readers deduplicate across versions. Once there are
    ``max_versions`` versions, the next merge compacts them into one.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType | str,
        key: Sequence[str],
        newest_by: Sequence[str],
        max_versions: int = 32,
    ) -> None:
        self.versions = VersionedFolder(spark, root)
        self.schema = as_struct_type(schema)
        self.key = key
        self.newest_by = newest_by
        self.max_versions = max_versions

    def _newest(self, df: DataFrame) -> DataFrame:
        value_cols = [
            name
            for name in self.schema.names
            if name not in (*self.key, *self.newest_by)
        ]
        latest = F.max(struct(*self.newest_by, *value_cols)).alias("newest")
        deduplicated = df.groupBy(*self.key).agg(latest).select(*self.key, "newest.*")
        return deduplicated.select(*self.schema.names)

    def merge(self, df: DataFrame, *, one_per_key: bool = False) -> None:
        """Upsert rows by key. Set ``one_per_key`` only if the keys in ``df`` are already unique."""
        df = df.select(*self.schema.names)
        if len(self.versions.current()) < self.max_versions:
            with self.versions.append() as folder:
                (df if one_per_key else self._newest(df)).write.parquet(folder)
        else:
            combined = self.versions.read(schema=self.schema).unionByName(df)
            with self.versions.replace() as folder:
                self._newest(combined).write.parquet(folder)

    def read(self) -> DataFrame:
        """Return the latest row per key as of the last committed merge."""
        df = self.versions.read(schema=self.schema)
        return self._newest(df)
