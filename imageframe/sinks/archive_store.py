"""Copy delivered archives into cluster storage, writing each target path only once."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, lit, rlike, when

from imageframe.functions.paths import safe_file_name
from imageframe.operators.batches import flat_map_rows
from imageframe.runtime import truncate_lineage
from imageframe.sources.archives import get_first_deliveries, payload_column
from imageframe.storage import files

# File names must contain a dot and folder names must not, so a file never collides with a folder.
_SAFE_URI_PATTERN = (
    r"\A([A-Za-z0-9][\w-]{0,99}/){0,8}[A-Za-z0-9][\w-]{0,99}\.[\w.-]{1,99}\z"
)


def stored_path(uri: Column | str = "uri") -> Column:
    """Return a URI's path relative to the store root, using the URI itself if it is safe.

    URIs are untrusted input, so any that risk path traversal or a collision with another target,
    such as ``../x`` or ``a//b.tar``, get a sanitised name in a separate folder.
    """
    fallback_path = concat(lit("~other/"), safe_file_name(uri))
    return when(rlike(uri, lit(_SAFE_URI_PATTERN)), concat(uri)).otherwise(
        fallback_path
    )


def _store(target: str, delivery_id: int, source: bytes | str) -> Iterator[tuple]:
    folder, _, name = target.rpartition("/")
    sidecar_path = f"{folder}/.{name}.delivery"
    is_new = not files.exists(target)
    if is_new:
        if isinstance(source, str) and not files.exists(source):
            raise FileNotFoundError(
                f"Executors cannot see {source}; upload it to shared storage"
            )
        # Write the sidecar file first so every archive we store has a recorded delivery ID.
        files.write_bytes(sidecar_path, str(delivery_id).encode())
        with files.create_file(target) as sink:
            if isinstance(source, str):
                files.copy_into(sink, source)
            else:
                sink.write(source)
    else:
        delivery_id = (
            int(files.read_bytes(sidecar_path)) if files.exists(sidecar_path) else None
        )
    yield delivery_id, target, files.stat(target).size, is_new


def store_archives(deliveries: DataFrame, store_root: str) -> DataFrame:
    """Copy each URI's first delivery byte for byte, skipping URIs already in the store.

    Executors write in parallel and each write is atomic, so rerunning an interrupted job adds only
    the missing files. Returns one row per URI: ``n_skipped``, the stored ``delivery_id`` (null for
    externally created files), ``location``, ``n_bytes`` and whether it was ``written`` by this run.
    """
    store_root = files.qualify(deliveries.sparkSession, store_root)
    input_columns = ["target", "delivery_id", payload_column(deliveries)]
    archives = (
        get_first_deliveries(deliveries)
        .withColumn("target", concat(lit(f"{store_root}/"), stored_path()))
        .select("uri", "n_skipped", *input_columns)
    )
    output_schema = (
        "delivery_id bigint, location string, n_bytes bigint, written boolean"
    )
    return truncate_lineage(
        flat_map_rows(archives, _store, input_columns, output_schema)
    )
