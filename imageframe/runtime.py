"""Spark session setup: shared storage and distribution of this package to executors."""

from __future__ import annotations

import io
import tempfile
import threading
import uuid
import weakref
import zipfile
from collections.abc import Iterator, Mapping
from importlib import resources
from importlib.resources.abc import Traversable

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from imageframe.storage import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# Small batches let the JVM decode the next images while Python processes the previous batch.
ARROW_BATCH_BYTES = 2 << 20

_shipped_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()
_shipping_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if folder is None:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = "file:" + tempfile.mkdtemp(prefix="imageframe-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return files.qualify(spark, folder)


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def truncate_lineage(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder so the result survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def publish_zip(spark: SparkSession, name: str, entries: Mapping[str, bytes]) -> str:
    """Write a zip file of code to the shared folder and return its location."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as zip_file:
        for entry, content in entries.items():
            zip_file.writestr(entry, content)
    location = f"{new_scratch_folder(spark, 'code')}/{name}"
    files.write_bytes(location, buffer.getvalue())
    # Spark's loaders escape file URIs inconsistently, but all of them accept a plain path.
    return location.removeprefix("file:")


def _python_sources(folder: Traversable, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _python_sources(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()


def prepare_session(spark: SparkSession) -> None:
    """Make this package importable on executors and set the Arrow batch size if it is unset."""
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)
    context = spark.sparkContext
    with _shipping_lock:
        if context not in _shipped_contexts:
            sources = dict(_python_sources(resources.files(__package__), __package__))
            context.addPyFile(
                publish_zip(spark, f"imageframe-{uuid.uuid4().hex}.zip", sources)
            )
            _shipped_contexts.add(context)
