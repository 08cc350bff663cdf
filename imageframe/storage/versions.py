"""Versioned outputs with atomic commits on any file system."""

from __future__ import annotations

import bisect
import itertools
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from imageframe.storage import files
from imageframe.storage.tables import read_parquet, create_local_df, write_parquet

_COMMIT_MARKER_FOLDER = "_committed"


class VersionedFolder:
    """A single-writer folder that supports atomic append and replace.

    Each write goes to a new numbered subfolder, which becomes visible once its commit marker is
    written. Readers see the latest replace and all later appends, so an interrupted write leaves
    existing data intact. Nothing is ever deleted; :meth:`obsolete` lists removable versions.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = files.qualify(spark, root)

    def _marker(self, version: int) -> str:
        return f"{self.root}/{_COMMIT_MARKER_FOLDER}/{version:08d}"

    def _n_versions(self) -> int:
        """Count committed versions using binary search instead of a folder listing.

        This relies on commit markers being numbered consecutively from 1.
        """

        def is_missing(version: int) -> bool:
            return not files.exists(self._marker(version))

        upper_bound = next(
            filter(is_missing, (2**power for power in itertools.count()))
        )
        return bisect.bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing
        )

    def _newest_first(self) -> Iterator[str]:
        for version in range(self._n_versions(), 0, -1):
            name = files.read_bytes(self._marker(version)).decode()
            yield f"{self.root}/{name}"
            if "-replace-" in name:
                return

    def current(self) -> list[str]:
        """Return the version folders in the current snapshot, oldest first."""
        return list(self._newest_first())[::-1]

    def latest(self) -> str:
        """Return the folder of the last committed version."""
        folder = next(self._newest_first(), None)
        if folder is None:
            raise FileNotFoundError(f"No finished output in {self.root}")
        return folder

    def obsolete(self) -> list[str]:
        """List superseded and uncommitted version folders, safe to delete while no job runs."""
        names = (entry.base_name for entry in files.list_folder(self.root))
        versions = {f"{self.root}/{name}" for name in names if name[:8].isdigit()}
        return sorted(versions.difference(self.current()))

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the last commit appended this micro-batch.

        Earlier commits need no check because a stream only replays its most recent batch.
        """
        return next(self._newest_first(), "").endswith(f"-batch-{batch_id}")

    def replace(self) -> AbstractContextManager[str]:
        """Yield a new version folder that replaces all existing data on success."""
        return self._write("replace", "")

    def append(self, batch_id: int | None = None) -> AbstractContextManager[str]:
        """Yield a new version folder that is appended to the existing data on success."""
        return self._write("append", "" if batch_id is None else f"-batch-{batch_id}")

    @contextmanager
    def _write(self, mode: str, suffix: str) -> Iterator[str]:
        version = self._n_versions() + 1
        name = f"{version:08d}-{mode}-{uuid.uuid4().hex[:8]}{suffix}"
        yield f"{self.root}/{name}"
        files.write_bytes(self._marker(version), name.encode())

    def read(
        self, subfolder: str = "", schema: StructType | str | None = None
    ) -> DataFrame:
        """Read the Parquet data in ``subfolder`` across all current versions.

        Returns an empty DataFrame if nothing has been committed and ``schema`` is provided.
        """
        versions = self.current()
        if not versions and schema is not None:
            return create_local_df(self.spark, [], schema)
        folders = [f"{version}/{subfolder}" for version in versions or [self.latest()]]
        return read_parquet(self.spark, folders, schema)


def replace_table(df: DataFrame, root: str) -> DataFrame:
    """Atomically overwrite the table at ``root`` and return a DataFrame that reads it back."""
    with VersionedFolder(df.sparkSession, root).replace() as folder:
        return write_parquet(df, folder)
