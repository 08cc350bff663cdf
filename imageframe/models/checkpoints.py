"""In-memory checkpoints and their storage in the ``model_specs`` and ``model_weights`` tables.

Every worker needs the full model, so the driver reads and broadcasts it. The model size is fixed
by its spec, is independent of the image data, and is checked before any weights are retained.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from imageframe.functions.presets import get_preset
from imageframe.models.layouts import ARCHITECTURES, ModelSpec
from imageframe.sources.tables import SCHEMAS
from imageframe.storage import files
from imageframe.storage.tables import read_small_table, write_small_table
from imageframe.storage.versions import VersionedFolder

log = logging.getLogger(__name__)

CHUNK_VALUES = 65_536
# Size limit of a single ONNX model. A full-width ResNet-50 uses about 5% of it.
MAX_CHECKPOINT_BYTES = 2000 << 20


class InvalidCheckpointError(ValueError):
    """A checkpoint is missing, or its tensors do not match its architecture."""


@dataclass(frozen=True, eq=False)
class Checkpoint:
    """An in-memory network, validated on construction so jobs do not need to revalidate it."""

    spec: ModelSpec
    tensors: Mapping[str, np.ndarray]

    def __post_init__(self) -> None:
        if self.spec.architecture not in ARCHITECTURES:
            raise _invalid_checkpoint_error(
                self.spec, f"the unknown architecture {self.spec.architecture!r}"
            )
        actual_shapes = {name: values.shape for name, values in self.tensors.items()}
        mismatched = sorted(
            {
                name
                for name, _ in actual_shapes.items() ^ self.spec.tensor_shapes().items()
            }
        )
        if mismatched:
            reason = f"{len(mismatched)} missing, unexpected or misshapen tensors, such as {mismatched[0]!r}"
            raise _invalid_checkpoint_error(self.spec, reason)
        get_preset(self.spec.preset)

    @classmethod
    def from_arrays(cls, spec: ModelSpec, arrays: Mapping[str, object]) -> Checkpoint:
        """Build a checkpoint from named numeric arrays, such as a ``state_dict`` or an npz file."""
        return cls(
            spec,
            {name: np.asarray(arrays[name], np.float32, order="C") for name in arrays},
        )

    def with_preset(self, preset: str) -> Checkpoint:
        """Return a checkpoint with the same weights and a different preprocessing preset."""
        return Checkpoint(self.spec._replace(preset=preset), self.tensors)

    def with_channels(self, in_channels: int) -> Checkpoint:
        """Adapt an RGB network to greyscale (1) or RGBA (4) input by changing only its first layer.

        The greyscale channel uses the sum of the RGB kernels, and alpha uses their mean.
        """
        first_layer = next(iter(self.spec.tensor_shapes()))
        rgb_kernels = self.tensors[first_layer]
        total = rgb_kernels.sum(axis=1, keepdims=True, dtype=np.float64)
        kernels = {1: total, 4: np.hstack([rgb_kernels, total / 3])}.get(
            in_channels, rgb_kernels
        )
        spec = self.spec._replace(in_channels=in_channels)
        return Checkpoint.from_arrays(spec, {**self.tensors, first_layer: kernels})

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the checkpoint to ``folder``. An interrupted save leaves the previous one intact."""
        chunks = [
            (
                self.spec.model,
                name,
                values.shape,
                chunk_id,
                values.ravel()[offset : offset + CHUNK_VALUES],
            )
            for name, values in self.tensors.items()
            for chunk_id, offset in enumerate(range(0, values.size, CHUNK_VALUES))
        ]
        with VersionedFolder(spark, folder).replace() as version:
            for table, rows in (
                ("model_specs", [self.spec]),
                ("model_weights", chunks),
            ):
                write_small_table(f"{version}/{table}.parquet", rows, SCHEMAS[table])


def _invalid_checkpoint_error(spec: ModelSpec, reason: str) -> InvalidCheckpointError:
    return InvalidCheckpointError(f"Checkpoint {spec.model!r} has {reason}")


def resolve_tables_folder(spark: SparkSession, folder: str) -> str:
    """Return the tables' location: the latest saved version, or ``folder`` itself if none."""
    versions = VersionedFolder(spark, folder)
    return (versions.current() or [versions.root])[-1]


def _read_specs(tables: str) -> dict[str, ModelSpec]:
    rows = read_small_table(f"{tables}/model_specs.parquet")
    spec_fields = (
        {name: row[name] for name in ModelSpec._fields if name in row} for row in rows
    )
    return {fields["model"]: ModelSpec(**fields) for fields in spec_fields}


def _read_checkpoint(tables: str, spec: ModelSpec) -> Checkpoint:
    """Reassemble a model from its chunks, failing on the first one that does not fit its spec.

    For an oversized model, chunks are counted for validation but are not retained.
    """
    within_limit = 4 * spec.n_values() <= MAX_CHECKPOINT_BYTES
    shapes = spec.tensor_shapes()
    remaining_values = {name: math.prod(shape) for name, shape in shapes.items()}
    chunks: dict[str, dict[int, np.ndarray | None]] = {}
    weights = files.parquet_dataset(f"{tables}/model_weights.parquet")
    for batch in weights.to_batches(
        filter=pc.field("model") == spec.model, use_threads=False
    ):
        keys = zip(
            *(batch[column].to_pylist() for column in ("tensor", "shape", "chunk"))
        )
        for (name, shape, chunk_id), data in zip(keys, batch["data"]):
            if tuple(shape) != shapes.get(name):
                raise _invalid_checkpoint_error(
                    spec, f"the unexpected or misshapen tensor {name!r}"
                )
            if chunk_id not in chunks.setdefault(name, {}):
                remaining_values[name] -= len(data)
                if remaining_values[name] < 0 or data.values.null_count:
                    raise _invalid_checkpoint_error(
                        spec, f"surplus or null values in tensor {name!r}"
                    )
                chunks[name][chunk_id] = (
                    data.values.to_numpy() if within_limit else None
                )
    for name in shapes:
        chunk_ids = sorted(chunks.get(name, ()))
        if (
            remaining_values[name]
            or not chunk_ids
            or chunk_ids != list(range(len(chunk_ids)))
        ):
            raise _invalid_checkpoint_error(
                spec, f"the missing or incomplete tensor {name!r}"
            )
    if not within_limit:
        raise ValueError(f"Checkpoint {spec.model!r} is too large to run in one worker")

    def assemble_tensor(name: str) -> np.ndarray:
        return np.concatenate([chunks[name][n] for n in sorted(chunks[name])]).reshape(
            shapes[name]
        )

    return Checkpoint(spec, {name: assemble_tensor(name) for name in shapes})


def load_checkpoint(spark: SparkSession, folder: str, model: str) -> Checkpoint:
    """Load one checkpoint from a folder, or raise :class:`InvalidCheckpointError`."""
    tables = resolve_tables_folder(spark, folder)
    specs = _read_specs(tables)
    if model not in specs:
        raise InvalidCheckpointError(
            f"There is no checkpoint {model!r}, only {sorted(specs)}"
        )
    return _read_checkpoint(tables, specs[model])


def load_valid_checkpoints(spark: SparkSession, folder: str) -> list[Checkpoint]:
    """Load all valid checkpoints in a folder, logging a warning for each invalid one."""
    tables = resolve_tables_folder(spark, folder)
    checkpoints = []
    for spec in sorted(_read_specs(tables).values()):
        try:
            checkpoints.append(_read_checkpoint(tables, spec))
        except InvalidCheckpointError as error:
            log.warning("Skipping: %s", error)
    return checkpoints
