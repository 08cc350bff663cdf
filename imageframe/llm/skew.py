"""Salted many-to-one joins for skewed keys.

Adaptive query execution (AQE) does not split a skewed join if one side comes directly from an
aggregate, so the rows are salted instead. The aggregate records each key's salts in a bitmask, and
its row is replicated only for those salts. Rare keys therefore add no cost, and no sampling or
broadcast is needed. Both sides of the join become plain shuffles, which AQE can split further.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    explode,
    getbit,
    lit,
    pmod,
    sequence,
    xxhash64,
)

SALT = "_salt"
SALT_MASK = "_salt_mask"

# One salt for each bit of a long.
_N_SALTS = 64


def add_salt(df: DataFrame, spread_by: str) -> DataFrame:
    """Add a ``SALT`` column by hashing ``spread_by``, which should vary within each join key."""
    return df.withColumn(SALT, pmod(xxhash64(spread_by), lit(_N_SALTS)).cast("int"))


def salt_mask() -> Column:
    """Return the ``SALT_MASK`` aggregate, a bitmask of the salts present in a group."""
    salt_bit = call_function("shiftleft", lit(1).cast("long"), col(SALT))
    return bit_or(salt_bit).alias(SALT_MASK)


def join_salted(
    salted_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``salted_df`` to ``lookup_df``, which has one row per key and a ``SALT_MASK`` column."""
    exploded_df = lookup_df.withColumn(
        SALT, explode(sequence(lit(0), lit(_N_SALTS - 1)))
    )
    salted_lookup_df = exploded_df.filter(getbit(SALT_MASK, SALT) == 1).drop(SALT_MASK)
    return salted_df.join(salted_lookup_df, [*keys, SALT], how).drop(SALT)


def with_group_totals(
    df: DataFrame, keys: Sequence[str], *aggregates: Column, spread_by: str
) -> DataFrame:
    """Add each group's named aggregates to its rows. Rows with a null key are dropped."""
    df = add_salt(df, spread_by)
    return join_salted(df, df.groupBy(*keys).agg(*aggregates, salt_mask()), keys)


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], *, spread_by: str
) -> DataFrame:
    """Left join ``df`` to ``lookup_df``, which must have at most one row per key, using salting."""
    df = add_salt(df, spread_by)
    masks_df = df.groupBy(*keys).agg(salt_mask())
    return join_salted(df, lookup_df.join(masks_df, list(keys)), keys, "left")
