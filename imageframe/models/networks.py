"""ONNX models and their preprocessing settings, packaged for inference on executors."""

from __future__ import annotations

import dataclasses
import itertools
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
from pyspark import Broadcast, TaskContext
from pyspark.sql import SparkSession

from imageframe.functions.presets import INPUT_SIZE, get_preset
from imageframe.models import onnx_export
from imageframe.models.checkpoints import Checkpoint
from imageframe.models.layouts import COLOUR_CHANNELS
from imageframe.runtime import new_scratch_folder
from imageframe.storage import files

# Limit on the combined size of broadcast models; workers read the rest from shared storage.
MAX_BROADCAST_BYTES = 512 << 20


def start_session(model: bytes):
    """Create an ONNX Runtime session limited to the cores Spark allocated to the task."""
    import onnxruntime

    options = onnxruntime.SessionOptions()
    task_context = TaskContext.get()
    options.intra_op_num_threads = task_context.cpus() if task_context else 1
    return onnxruntime.InferenceSession(
        model, options, providers=["CPUExecutionProvider"]
    )


def _has_avx512() -> bool:
    """Return whether this machine supports AVX-512; executors are assumed to match."""
    extensions = np.show_config(mode="dicts").get("SIMD Extensions", {})
    names = [*extensions.get("baseline", ()), *extensions.get("found", ())]
    return any(name.startswith(("AVX512", "X86_V4")) for name in names)


@dataclass
class _Stage:
    """An ONNX model (serialised bytes or a path) and the weights fed to it as extra inputs."""

    model: bytes | str
    fed: Mapping[str, np.ndarray] = field(default_factory=dict)

    @cached_property
    def _session(self):
        """The inference session, created lazily once per Python worker."""
        is_path = isinstance(self.model, str)
        return start_session(files.read_bytes(self.model) if is_path else self.model)

    def __call__(self, rows: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
        """Yield the outputs for each row; with a fixed batch size, rows are consumed lazily."""
        input_info = self._session.get_inputs()[0]
        output_info = self._session.get_outputs()[0]
        batch_size = (
            input_info.shape[0] if isinstance(input_info.shape[0], int) else None
        )
        while batch := list(itertools.islice(rows, batch_size)):
            # Pad a fixed-size batch by repeating the last row. Pad a single-row dynamic batch too,
            # since it would otherwise use another kernel with different floating-point rounding.
            padded = batch + batch[-1:] * ((batch_size or 2) - len(batch))
            x = padded[0][None] if batch_size == 1 else np.stack(padded)
            (outputs,) = self._session.run(
                [output_info.name], {input_info.name: x, **self.fed}
            )
            yield from np.reshape(outputs, (len(padded), -1))[: len(batch)]


@dataclass(frozen=True)
class Network:
    """A lightweight handle to a model that executors can run, cheap to serialise with each task."""

    stages: Broadcast
    preset: str
    input_size: int
    mirrored: bool = False
    in_channels: int = COLOUR_CHANNELS

    def __post_init__(self) -> None:
        get_preset(self.preset)

    @classmethod
    def from_checkpoint(
        cls,
        spark: SparkSession,
        checkpoint: Checkpoint,
        *,
        features_only: bool = False,
        bytes_beside: int = 0,
    ) -> Network:
        """Distribute a checkpoint to the executors; ``features_only`` omits its last layer.

        Convolutions run one image at a time, which keeps their feature maps in the CPU cache.
        Dense layers run on the whole batch, so their weights are read once per batch.
        ``bytes_beside`` is the total size of the models that the job has already distributed.
        """
        spec = checkpoint.spec
        tensors = checkpoint.tensors
        if bytes_beside + 4 * spec.n_values() > MAX_BROADCAST_BYTES:
            location = f"{new_scratch_folder(spark, 'model')}/model.onnx"
            files.write_bytes(
                location,
                onnx_export.build_inference_model(spec, tensors, features_only),
            )
            stages = [_Stage(location)]
        else:
            export_fn = (
                onnx_export.avx512_convolutions
                if _has_avx512()
                else onnx_export.convolutions
            )
            stages = [
                _Stage(*export_fn(spec, tensors)),
                _Stage(*onnx_export.dense_layers(spec, tensors, features_only)),
            ]
        broadcast_stages = spark.sparkContext.broadcast(stages)
        return cls(
            broadcast_stages, spec.preset, spec.input_size, in_channels=spec.in_channels
        )

    @classmethod
    def from_onnx_file(
        cls,
        spark: SparkSession,
        path: str,
        preset: str,
        input_size: int = INPUT_SIZE,
        *,
        bytes_beside: int = 0,
    ) -> Network:
        """Load a pretrained model that maps float ``batch x 3 x size x size`` to class scores."""
        location = files.qualify(spark, path)
        file_info = files.stat(location)
        if not file_info.is_file:
            raise FileNotFoundError(f"There is no model file at {location}")
        can_broadcast = bytes_beside + file_info.size <= MAX_BROADCAST_BYTES
        model = files.read_bytes(location) if can_broadcast else location
        return cls(spark.sparkContext.broadcast([_Stage(model)]), preset, input_size)

    def with_preset(self, preset: str) -> Network:
        """Return a copy that uses the given preprocessing preset."""
        return dataclasses.replace(self, preset=preset)

    def on_mirror_image(self) -> Network:
        """Return a copy whose input images are flipped horizontally after resizing."""
        return dataclasses.replace(self, mirrored=True)

    def run(self, tensors: Iterable[np.ndarray]) -> np.ndarray:
        """Run inference inside a task, returning one output row per preprocessed tensor."""
        rows = iter(tensors)
        for stage in self.stages.value:
            rows = stage(rows)
        return np.array(list(rows), np.float32)

    def release(self) -> None:
        """Destroy the broadcast variable. Call only once no DataFrame depends on this network."""
        self.stages.destroy()


def distribute_networks(
    spark: SparkSession, checkpoints: Iterable[Checkpoint]
) -> dict[str, Network]:
    """Distribute checkpoints to the executors and return their networks by model name."""
    networks, total_bytes = {}, 0
    for checkpoint in checkpoints:
        networks[checkpoint.spec.model] = Network.from_checkpoint(
            spark, checkpoint, bytes_beside=total_bytes
        )
        total_bytes += 4 * checkpoint.spec.n_values()
    return networks


def export_onnx(spark: SparkSession, checkpoint: Checkpoint, path: str) -> None:
    """Write a checkpoint as a self-contained ONNX file for use outside Spark."""
    model = onnx_export.build_inference_model(checkpoint.spec, checkpoint.tensors)
    files.write_bytes(files.qualify(spark, path), model)
