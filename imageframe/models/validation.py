"""Validate and copy checkpoints as DataFrames, without loading the models."""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    equal_null,
    exists,
    greatest,
    isnull,
    lit,
    size,
    when,
)

from imageframe.models.checkpoints import InvalidCheckpointError, resolve_tables_folder
from imageframe.models.layouts import ARCHITECTURES, ModelSpec
from imageframe.operators.batches import flat_map_rows
from imageframe.operators.partitioning import rebalance
from imageframe.sources.tables import read_table
from imageframe.storage.versions import VersionedFolder

log = logging.getLogger(__name__)

ERROR_TYPES = ("missing", "unexpected", "wrong_shape", "incomplete")
ERROR_COUNT_COLUMNS = [f"n_{error_type}" for error_type in ERROR_TYPES]


def _expected_tensors(*fields: object) -> list[tuple]:
    spec = ModelSpec(*fields)
    return [(spec.model, name, shape) for name, shape in spec.tensor_shapes().items()]


def _summarize_stored_tensors(weights_df: DataFrame) -> DataFrame:
    """Return one row per stored tensor, reducing values to counts before the only shuffle."""
    # array_contains supports codegen and returns false only if the array has no nulls.
    contains_nan = array_contains("data", lit(math.nan).cast("float"))
    chunks_df = weights_df.select(
        "model",
        "tensor",
        "shape",
        "chunk",
        size("data").alias("n_values"),
        (coalesce(contains_nan, lit(True)) & exists("data", isnull)).alias(
            "holds_null"
        ),
    )
    n_chunks = count("*")
    has_valid_range = (F.min("chunk") == 0) & (F.max("chunk") == n_chunks - 1)
    return (
        chunks_df.repartition("model", "tensor")
        .distinct()
        .groupBy("model", "tensor")
        .agg(
            when(F.min("shape") == F.max("shape"), F.min("shape")).alias("shape"),
            F.sum("n_values").alias("n_values"),
            (has_valid_range & (count_distinct("chunk") == n_chunks)).alias("numbered"),
            bool_or("holds_null").alias("holds_null"),
        )
    )


@dataclass(frozen=True)
class CheckpointTables:
    """The spec and weight tables for the checkpoints in a folder."""

    specs: DataFrame
    weights: DataFrame

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> CheckpointTables:
        """Read the latest version saved in ``folder``, falling back to its unversioned tables."""
        tables_folder = resolve_tables_folder(spark, folder)
        specs_df = read_table(spark, tables_folder, "model_specs").fillna(
            ModelSpec._field_defaults
        )
        return cls(specs_df, read_table(spark, tables_folder, "model_weights"))

    def tensor_faults(self) -> DataFrame:
        """Return one row per expected or stored tensor; ``fault`` is its error type or null."""
        specs_df = self.specs.select(*ModelSpec._fields)
        schema = "model string, tensor string, expected_shape array<bigint>"
        expected_df = flat_map_rows(
            specs_df, _expected_tensors, ModelSpec._fields, schema
        )
        expected_count = aggregate(
            "expected_shape", lit(1.0), lambda acc, dim: acc * dim
        )
        is_complete = (
            col("numbered") & ~col("holds_null") & (col("n_values") == expected_count)
        )
        error_type = (
            when(isnull("numbered"), "missing")
            .when(isnull("expected_shape"), "unexpected")
            .when(~equal_null("shape", "expected_shape"), "wrong_shape")
            .when(~is_complete, "incomplete")
        )
        joined_df = expected_df.join(
            _summarize_stored_tensors(self.weights), ["model", "tensor"], "full"
        )
        return joined_df.select("model", "tensor", error_type.alias("fault"))

    def validate(self) -> DataFrame:
        """Return each spec with its tensor count per error type and a ``sound`` validity flag."""
        counts = (
            count_if(col("fault") == error_type).cast("int")
            for error_type in ERROR_TYPES
        )
        error_counts_df = (
            self.tensor_faults()
            .groupBy("model")
            .agg(*counts)
            .toDF("model", *ERROR_COUNT_COLUMNS)
        )
        report_df = self.specs.join(error_counts_df, "model", "left").fillna(
            0, ERROR_COUNT_COLUMNS
        )
        is_supported = col("architecture").isin(*ARCHITECTURES)
        return report_df.withColumn(
            "sound", is_supported & (greatest(*ERROR_COUNT_COLUMNS) == 0)
        )

    def sound(self, *, strict: bool = False) -> CheckpointTables:
        """Return only valid checkpoints. Log invalid ones, or raise an error if ``strict``."""
        invalid_rows = (
            self.validate()
            .filter(~col("sound"))
            .select("model", *ERROR_COUNT_COLUMNS)
            .collect()
        )
        if invalid_rows and strict:
            raise InvalidCheckpointError(f"Unsound checkpoints: {invalid_rows}")
        for row in invalid_rows:
            log.warning("Skipping the unsound checkpoint %s", row)
        is_valid = ~col("model").isin([row.model for row in invalid_rows])
        valid_specs_df = self.specs.filter(is_valid)
        return CheckpointTables(
            valid_specs_df, self.weights.join(valid_specs_df, "model", "left_semi")
        )

    def save(self, folder: str) -> None:
        """Replace the checkpoints in ``folder`` with a bit-exact copy written by the executors."""
        with VersionedFolder(self.specs.sparkSession, folder).replace() as version_path:
            self.specs.write.parquet(f"{version_path}/model_specs.parquet")
            rebalance(self.weights).write.parquet(
                f"{version_path}/model_weights.parquet"
            )
