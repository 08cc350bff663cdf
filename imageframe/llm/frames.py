"""DataFrame helpers shared by the corpus operators. None of them runs Python on executors."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    length,
    lit,
    max_by,
    spark_partition_id,
    struct,
    to_json,
    translate,
)

from imageframe.runtime import truncate_lineage, new_scratch_folder
from imageframe.storage.tables import write_parquet

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def deduplicate_by_key(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Drop null keys and deduplicate by ``key``, keeping the row whose JSON encoding sorts last.

    If there are no duplicates, only the key column is shuffled.
    """
    df = df.filter(col(key).isNotNull())
    n_rows, n_keys = df.agg(count(key), count_distinct(key)).first()
    if n_rows == n_keys:
        return df
    packed = df.select(key, struct("*").alias("row"))
    return (
        packed.groupBy(key)
        .agg(max_by("row", to_json("row")).alias("row"))
        .select("row.*")
    )


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def select_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id``, ``text`` (empty if null) and ``extra_cols``, one row per non-null id."""
    return deduplicate_by_key(
        docs.select(col("doc_id").cast("long"), text_or_empty(), *extra_cols)
    )


def pack_docs(docs: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id`` and nest each row in a ``doc`` struct to avoid name collisions."""
    return deduplicate_by_key(docs).select("doc_id", struct("*").alias("doc"))


def unpack_with_text(df: DataFrame, text: Column) -> DataFrame:
    """Flatten the ``doc`` struct, updating ``text`` and ``n_chars`` unless the new text is null."""
    updates = {"text": col("new_text"), "n_chars": length("new_text")}

    def resolve_field(name: str) -> Column:
        original = col("doc")[name]
        return (
            coalesce(updates[name], original) if name in updates else original
        ).alias(name)

    field_names = df.schema["doc"].dataType.names
    return df.select("doc", text.alias("new_text")).select(
        *map(resolve_field, field_names)
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to Parquet in shared scratch storage and read it back to avoid recomputation."""
    return write_parquet(df, new_scratch_folder(df.sparkSession, purpose))


def with_prefix_sum(
    df: DataFrame,
    value: Column,
    order_by: Sequence[Column | str],
    output_col: str,
    groups: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_col``, the exclusive prefix sum of ``value`` within each group.

    Rows are range-partitioned and summed in parallel, so skewed groups are safe: only one subtotal
    per partition of a group is shuffled to a single task. The ``groups`` columns must be non-null,
    and ``order_by`` must be unique within a group.
    """
    partitioned = df.repartitionByRange(*groups, *order_by)
    partitioned = truncate_lineage(
        partitioned.withColumns({"_range": spark_partition_id(), "_amount": value})
    )
    range_keys = [*groups, "_range"]

    def sum_preceding(keys: Sequence[str], ordering: Sequence[Column | str]) -> Column:
        window = Window.partitionBy(*keys).orderBy(*ordering)
        preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
        return coalesce(F.sum("_amount").over(preceding_rows), lit(0))

    subtotals = partitioned.groupBy(*range_keys).agg(F.sum("_amount").alias("_amount"))
    offsets = subtotals.select(
        *range_keys, sum_preceding(groups, ["_range"]).alias("_base")
    )
    prefix_sum = col("_base") + sum_preceding(range_keys, order_by)
    return partitioned.join(offsets, range_keys).select(
        *df.columns, prefix_sum.alias(output_col)
    )
