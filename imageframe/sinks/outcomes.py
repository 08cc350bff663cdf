"""Read and write scoring outcomes: scored rows, undecodable files and archive status."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull
from pyspark.sql.types import StructType

from imageframe.storage import files
from imageframe.storage.tables import read_parquet, write_small_table
from imageframe.storage.versions import VersionedFolder


class Outcomes(NamedTuple):
    """The output of ``score_files``, split into three tables by ``outcome``."""

    scored: DataFrame
    undecodable: DataFrame
    archive: DataFrame

    def unreadable_archives(self) -> DataFrame:
        """Return the archives that produced no members because they could not be read."""
        return self.archive.filter(isnotnull("reason"))


_PARTITION_PATHS = [f"outcomes/outcome={name}" for name in Outcomes._fields]


def write_outcomes(df: DataFrame, folder: str) -> Outcomes:
    """Write all three tables into a version folder in one pass to avoid recomputing scores."""
    df.write.partitionBy("outcome").parquet(f"{folder}/outcomes")
    schema = df.drop("outcome").schema
    paths = [f"{folder}/{partition}" for partition in _PARTITION_PATHS]
    for path in paths:
        if not files.exists(path):
            write_small_table(path, [], schema)
    return Outcomes._make(
        read_parquet(df.sparkSession, [path], schema) for path in paths
    )


def read_outcomes(
    spark: SparkSession, output: str, schema: StructType | None = None
) -> Outcomes:
    """Read a scoring job's current output, which need not exist yet if ``schema`` is given."""
    versions = VersionedFolder(spark, output)
    return Outcomes._make(
        versions.read(partition, schema) for partition in _PARTITION_PATHS
    )
