"""Tensor names and shapes for the two supported network architectures.

Names follow PyTorch's ``state_dict`` convention, so PyTorch weights load unchanged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

Shape = tuple[int, ...]

COLOUR_CHANNELS = 3
CNN_CONVOLUTIONS = ("features.0", "features.3")
CNN_DENSE_LAYERS = ("classifier.1", "classifier.3")
CNN_HIDDEN_UNITS = 128
# Number of bottleneck blocks in each stage of ResNet-50 (He et al. 2016).
RESNET_STAGES = (3, 4, 6, 3)
RESNET_HEAD = "fc"
DENSE_LAYERS = {"cnn": CNN_DENSE_LAYERS, "resnet50": (RESNET_HEAD,)}
NORM_TENSORS = ("weight", "bias", "running_mean", "running_var")


class ModelSpec(NamedTuple):
    """Checkpoint metadata, excluding the weights."""

    model: str
    architecture: str
    input_size: int
    base_width: int
    preset: str
    n_classes: int = 2
    in_channels: int = COLOUR_CHANNELS

    def tensor_shapes(self) -> dict[str, Shape]:
        """Return the expected shapes by tensor name; empty for an unknown architecture."""
        layout = _LAYOUTS.get(self.architecture)
        return dict(layout(self)) if layout else {}

    def n_values(self) -> int:
        """Return the total number of tensor elements in a valid checkpoint."""
        return sum(math.prod(shape) for shape in self.tensor_shapes().values())


class ConvNorm(NamedTuple):
    """A convolution without bias, followed by batch normalisation."""

    conv: str
    norm: str
    inputs: int
    outputs: int
    side: int = 1
    stride: int = 1


class Bottleneck(NamedTuple):
    """A residual block; ``shortcut`` is None for an identity shortcut."""

    path: tuple[ConvNorm, ConvNorm, ConvNorm]
    shortcut: ConvNorm | None


def resnet_stem(spec: ModelSpec) -> ConvNorm:
    """Return the first layer of ResNet-50."""
    return ConvNorm("conv1", "bn1", spec.in_channels, spec.base_width, side=7, stride=2)


def resnet_blocks(base_width: int) -> Iterator[Bottleneck]:
    """Yield the ResNet-50 blocks in order, for a stem with ``base_width`` output channels."""
    in_channels = base_width
    for stage, n_blocks in enumerate(RESNET_STAGES):
        mid_channels = base_width << stage
        out_channels = 4 * base_width << stage
        for block in range(n_blocks):
            prefix = f"layer{stage + 1}.{block}"
            stride = 2 if stage > 0 and block == 0 else 1
            path = (
                ConvNorm(f"{prefix}.conv1", f"{prefix}.bn1", in_channels, mid_channels),
                ConvNorm(
                    f"{prefix}.conv2",
                    f"{prefix}.bn2",
                    mid_channels,
                    mid_channels,
                    side=3,
                    stride=stride,
                ),
                ConvNorm(
                    f"{prefix}.conv3", f"{prefix}.bn3", mid_channels, out_channels
                ),
            )
            shortcut = ConvNorm(
                f"{prefix}.downsample.0",
                f"{prefix}.downsample.1",
                in_channels,
                out_channels,
                stride=stride,
            )
            yield Bottleneck(path, shortcut if block == 0 else None)
            in_channels = out_channels


def resnet_layers(spec: ModelSpec) -> Iterator[tuple[ConvNorm, int]]:
    """Yield each ResNet-50 convolution in order, with its spatial output size."""
    output_size = math.ceil(spec.input_size / 2)
    yield resnet_stem(spec), output_size
    output_size = math.ceil(output_size / 2)
    for path, shortcut in resnet_blocks(spec.base_width):
        for layer in path:
            output_size = math.ceil(output_size / layer.stride)
            yield layer, output_size
        if shortcut:
            yield shortcut, output_size


def _weight_and_bias_shapes(layer: str, *shape: int) -> Iterator[tuple[str, Shape]]:
    yield f"{layer}.weight", shape
    yield f"{layer}.bias", shape[:1]


def _cnn_layout(spec: ModelSpec) -> Iterator[tuple[str, Shape]]:
    width = spec.base_width
    flattened_size = 2 * width * (spec.input_size // 4) ** 2
    yield from _weight_and_bias_shapes(
        CNN_CONVOLUTIONS[0], width, spec.in_channels, 3, 3
    )
    yield from _weight_and_bias_shapes(CNN_CONVOLUTIONS[1], 2 * width, width, 3, 3)
    yield from _weight_and_bias_shapes(
        CNN_DENSE_LAYERS[0], CNN_HIDDEN_UNITS, flattened_size
    )
    yield from _weight_and_bias_shapes(
        CNN_DENSE_LAYERS[1], spec.n_classes, CNN_HIDDEN_UNITS
    )


def _resnet_layout(spec: ModelSpec) -> Iterator[tuple[str, Shape]]:
    layers = [layer for layer, _ in resnet_layers(spec)]
    for layer in layers:
        yield f"{layer.conv}.weight", (
            layer.outputs,
            layer.inputs,
            layer.side,
            layer.side,
        )
        for name in NORM_TENSORS:
            yield f"{layer.norm}.{name}", (layer.outputs,)
        yield f"{layer.norm}.num_batches_tracked", ()
    yield from _weight_and_bias_shapes(RESNET_HEAD, spec.n_classes, layers[-1].outputs)


_LAYOUTS = {"cnn": _cnn_layout, "resnet50": _resnet_layout}
ARCHITECTURES = tuple(_LAYOUTS)
