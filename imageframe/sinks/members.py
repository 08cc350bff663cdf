"""A persistent table of archive members that deduplicates repeated deliveries."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from imageframe.operators.partitioning import broadcast_if_small
from imageframe.sources.archives import (
    delivery_order,
    is_member,
    payload_column,
    unpack_archives,
)
from imageframe.storage.tables import write_parquet
from imageframe.storage.versions import VersionedFolder

_DELIVERY_ID_COLUMNS = ["delivery_id", "uri", "delivered_at"]
_DELIVERIES_SCHEMA = (
    "delivery_id bigint, uri string, delivered_at timestamp, readable boolean"
)
_MEMBERS_SCHEMA = (
    "uri string, member_idx int, delivery_id bigint, path string, content binary"
)


class MemberTable:
    """A table that exposes the members of exactly one delivery per URI.

    ``keep="first"`` selects the earliest delivery with a non-null payload, readable or not;
    ``keep="last_readable"`` selects the latest readable one. In both modes, merges are idempotent
    and order-independent.

    A merge appends the new members together with a small delivery log, which readers use to select
    each URI's active delivery. An archive is therefore replaced atomically, at a cost proportional
    to the new data rather than the table size.
    """

    def __init__(
        self, spark: SparkSession, root: str, keep: Literal["first", "last_readable"]
    ) -> None:
        if keep not in ("first", "last_readable"):
            raise ValueError(f"keep must be 'first' or 'last_readable', not {keep!r}")
        self.versions = VersionedFolder(spark, root)
        self.keep = keep

    def deliveries(self) -> DataFrame:
        """Return all processed deliveries with their ``readable`` flag."""
        return self.versions.read("deliveries", _DELIVERIES_SCHEMA)

    def unreadable(self) -> DataFrame:
        """Return the deliveries that could not be read."""
        return self.deliveries().filter(~col("readable")).drop("readable")

    def _chosen_ids(self, deliveries: DataFrame) -> DataFrame:
        if self.keep == "first":
            agg_expr = F.min(delivery_order())
        else:
            deliveries = deliveries.filter("readable")
            agg_expr = F.max(delivery_order())
        return (
            deliveries.groupBy("uri")
            .agg(agg_expr.alias("chosen"))
            .select("chosen.delivery_id")
        )

    def merge(self, deliveries: DataFrame) -> None:
        """Unpack and append deliveries that can change the table; a no-op if there are none."""
        existing = self.deliveries().select(*_DELIVERY_ID_COLUMNS)
        if self.keep == "first":
            incoming = deliveries.filter(isnotnull(payload_column(deliveries)))
            candidate_ids = self._chosen_ids(
                incoming.select(*_DELIVERY_ID_COLUMNS).unionByName(existing)
            )
        else:
            candidate_ids = deliveries.select("delivery_id")
        new_ids = broadcast_if_small(
            candidate_ids.join(existing, "delivery_id", "left_anti")
        )
        if new_ids.isEmpty():
            return
        unpacked = unpack_archives(deliveries.join(new_ids, "delivery_id", "left_semi"))
        with self.versions.append() as folder:
            stored = write_parquet(unpacked, f"{folder}/members")
            delivery_log = stored.filter(~is_member()).select(
                *_DELIVERY_ID_COLUMNS, "readable"
            )
            delivery_log.write.parquet(f"{folder}/deliveries")

    def read(self) -> DataFrame:
        """Read current members: ``uri``, ``member_idx``, ``delivery_id``, ``path``, ``content``."""
        members = self.versions.read("members", _MEMBERS_SCHEMA).filter(is_member())
        active_ids = broadcast_if_small(self._chosen_ids(self.deliveries()))
        return members.join(active_ids, "delivery_id", "left_semi").select(
            *members.columns
        )

    def compact(self) -> None:
        """Rewrite the table as one version, dropping the members of superseded deliveries."""
        with self.versions.replace() as folder:
            self.read().write.parquet(f"{folder}/members")
            self.deliveries().write.parquet(f"{folder}/deliveries")
