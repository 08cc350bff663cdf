"""Express a checkpoint as an ONNX model, so that ONNX Runtime does the arithmetic in tasks."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np

from imageframe.models import layouts
from imageframe.models.layouts import ConvNorm, ModelSpec

Tensors = Mapping[str, np.ndarray]

# The runtime copies a model's own weights several times as it loads, but reads inputs in place.
# Feeding the few tensors this large halves the memory of a worker that runs ResNet-50.
EXTERNAL_WEIGHT_BYTES = 4 << 20

_NARROW_STEM_CHANNELS = 8
# Half the floats of a 512-bit vector register.
_HALF_REGISTER_CHANNELS = 8
_INPUT = "input"
_IR_VERSION = 8
_OPSET = 17
_FLOAT, _INT, _INTS = 1, 2, 7
# Field numbers of the messages in the public onnx.proto that are written here.
_FIELDS = {
    "model": {"ir_version": 1, "graph": 7, "opset_import": 8},
    "opset": {"version": 2},
    "graph": {"node": 1, "name": 2, "initializer": 5, "input": 11, "output": 12},
    "node": {"input": 1, "output": 2, "op_type": 4, "attribute": 5},
    "attribute": {"name": 1, "i": 3, "ints": 8, "type": 20},
    "tensor": {"dims": 1, "data_type": 2, "name": 8, "raw_data": 9},
    "value": {"name": 1, "type": 2},
    "type": {"tensor_type": 1},
    "tensor_type": {"elem_type": 1, "shape": 2},
    "shape": {"dim": 1},
    "dimension": {"dim_value": 1, "dim_param": 2},
}


class OnnxModel(NamedTuple):
    """A model, and the weights that it takes as further inputs instead of holding them."""

    encoded: bytes
    fed: Tensors


def _encode_varint(number: int) -> bytes:
    low, rest = number & 0x7F, number >> 7
    return bytes([low | 0x80]) + _encode_varint(rest) if rest else bytes([low])


def _encode_message(kind: str, **fields: int | str | bytes | list) -> bytes:
    """Encode one protocol buffer message; a list stands for a repeated field."""
    parts = []
    for name, values in fields.items():
        tag = _FIELDS[kind][name] << 3
        for value in values if isinstance(values, list) else [values]:
            if isinstance(value, int):
                parts += [_encode_varint(tag), _encode_varint(value)]
            else:
                payload = value.encode() if isinstance(value, str) else value
                parts += [
                    _encode_varint(tag | 2),
                    _encode_varint(len(payload)),
                    payload,
                ]
    return b"".join(parts)


def _encode_float_value_info(name: str, *sizes: int | str) -> bytes:
    dims = [
        _encode_message(
            "dimension", **{"dim_param" if isinstance(size, str) else "dim_value": size}
        )
        for size in sizes
    ]
    tensor_type = _encode_message(
        "tensor_type", elem_type=_FLOAT, shape=_encode_message("shape", dim=dims)
    )
    return _encode_message(
        "value", name=name, type=_encode_message("type", tensor_type=tensor_type)
    )


class _GraphBuilder:
    """Collects nodes; each method returns the name of the value it produces."""

    def __init__(self) -> None:
        self.nodes: list[bytes] = []
        self.used: set[str] = set()

    def add(self, op: str, *inputs: str, **settings: int | list[int]) -> str:
        output = f"{op}_{len(self.nodes)}"
        attributes = [
            (
                _encode_message("attribute", name=name, ints=value, type=_INTS)
                if isinstance(value, list)
                else _encode_message("attribute", name=name, i=value, type=_INT)
            )
            for name, value in settings.items()
        ]
        self.nodes.append(
            _encode_message(
                "node",
                input=list(inputs),
                output=output,
                op_type=op,
                attribute=attributes,
            )
        )
        self.used.update(inputs)
        return output

    def dense(self, x: str, layer: str) -> str:
        # With the weights on the left, the runtime reads them in place instead of repacking them.
        product = self.add("Gemm", f"{layer}.weight", x, transB=1)
        return self.add("Add", self.add("Transpose", product), f"{layer}.bias")

    def integers(self, *values: int) -> str:
        return self.add("Constant", value_ints=list(values))

    def reshape(self, x: str, *sizes: int) -> str:
        """A size of 0 keeps that axis as it is."""
        return self.add("Reshape", x, self.integers(*sizes))

    def conv(self, x: str, layer: ConvNorm) -> str:
        pads = [layer.side // 2] * 4
        strides = [layer.stride] * 2
        return self.add("Conv", x, f"{layer.conv}.weight", pads=pads, strides=strides)

    def conv_norm(self, x: str, layer: ConvNorm) -> str:
        return self.norm(self.conv(x, layer), layer)

    def norm(self, x: str, layer: ConvNorm) -> str:
        affine = f"{layer.norm}.weight", f"{layer.norm}.bias"
        return self.add(
            "BatchNormalization", x, *affine, *self.mean_and_variance(x, layer)
        )

    def mean_and_variance(self, x: str, layer: ConvNorm) -> tuple[str, str]:
        return f"{layer.norm}.running_mean", f"{layer.norm}.running_var"

    def stem(self, x: str, spec: ModelSpec) -> str:
        return self.conv(x, layouts.resnet_stem(spec))

    def convolutions(self, x: str, spec: ModelSpec) -> str:
        if spec.architecture == "cnn":
            for layer in layouts.CNN_CONVOLUTIONS:
                x = self.add(
                    "Conv", x, f"{layer}.weight", f"{layer}.bias", pads=[1] * 4
                )
                x = self.add(
                    "MaxPool", self.add("Relu", x), kernel_shape=[2, 2], strides=[2, 2]
                )
            return self.add("Flatten", x)
        return self.after_stem(self.stem(x, spec), spec)

    def after_stem(self, x: str, spec: ModelSpec) -> str:
        x = self.add("Relu", self.norm(x, layouts.resnet_stem(spec)))
        x = self.add("MaxPool", x, kernel_shape=[3, 3], strides=[2, 2], pads=[1] * 4)
        return self.blocks(x, spec)

    def blocks(self, x: str, spec: ModelSpec) -> str:
        for (narrow, spatial, widen), shortcut in layouts.resnet_blocks(
            spec.base_width
        ):
            kept = self.conv_norm(x, shortcut) if shortcut else x
            for layer in (narrow, spatial):
                x = self.add("Relu", self.conv_norm(x, layer))
            x = self.add("Relu", self.add("Add", self.conv_norm(x, widen), kept))
        return self.add("Flatten", self.add("GlobalAveragePool", x))

    def dense_layers(self, x: str, spec: ModelSpec, features_only: bool) -> str:
        *hidden, head = layouts.DENSE_LAYERS[spec.architecture]
        for layer in hidden:
            x = self.add("Relu", self.dense(x, layer))
        return self.add("Identity", x) if features_only else self.dense(x, head)

    def encode(
        self,
        input_shape: Sequence[int | str],
        output: str,
        tensors: Tensors,
        fed_bytes: float,
        n_outputs: int | None = None,
    ) -> OnnxModel:
        names = [name for name in tensors if name in self.used]
        used = {name: np.ascontiguousarray(tensors[name], "<f4") for name in names}
        fed = {
            name: values for name, values in used.items() if values.nbytes >= fed_bytes
        }
        inputs = [_encode_float_value_info(_INPUT, *input_shape)]
        inputs += [
            _encode_float_value_info(name, *values.shape)
            for name, values in fed.items()
        ]
        constants = [
            _encode_message(
                "tensor",
                dims=[*x.shape],
                data_type=_FLOAT,
                name=name,
                raw_data=x.tobytes(),
            )
            for name, x in used.items()
            if name not in fed
        ]
        result = _encode_float_value_info(
            output, n_outputs or input_shape[0], "outputs"
        )
        body = _encode_message(
            "graph",
            node=self.nodes,
            name="net",
            initializer=constants,
            input=inputs,
            output=result,
        )
        opset = _encode_message("opset", version=_OPSET)
        encoded = _encode_message(
            "model", ir_version=_IR_VERSION, graph=body, opset_import=opset
        )
        return OnnxModel(encoded, fed)


class _SingleImageGraphBuilder(_GraphBuilder):
    """For one picture at a time, whose planes stay in the processor's cache."""

    def stem(self, x: str, spec: ModelSpec) -> str:
        """For few channels, copying out 7 x 7 patches costs the runtime more than their products.

        The kernel is then cut into four pairs of rows, which all read the same 2 x 7 patches, and
        their results are added up one row apart.
        """
        layer, side = next(layouts.resnet_layers(spec))
        if layer.outputs > _NARROW_STEM_CHANNELS:
            return super().stem(x, spec)
        kernel = self.add(
            "Pad", f"{layer.conv}.weight", self.integers(0, 0, 0, 0, 0, 0, 1, 0)
        )
        pairs = self.add(
            "Transpose", self.reshape(kernel, 0, 0, 4, 14), perm=[0, 2, 1, 3]
        )
        pairs = self.reshape(pairs, 4 * layer.outputs, layer.inputs, 2, 7)
        parts = self.add(
            "Conv", x, pairs, pads=[3, 3, 3 + spec.input_size % 2, 3], strides=[2, 2]
        )
        parts = self.reshape(parts, 0, layer.outputs, 4 * (side + 3) * side)
        shifted = [
            self.add(
                "Slice", parts, *map(self.integers, (start, start + side * side, 2))
            )
            for start in (pair * (side + 4) * side for pair in range(4))
        ]
        return self.reshape(self.add("Sum", *shifted), 0, 0, side, side)


class _RowPairGraphBuilder(_GraphBuilder):
    """For one picture in a ResNet-50 whose first channels fill only half a vector register.

    Until the second stage doubles the channels, every two rows count as one with twice as many.
    ``rows`` says how many are so joined in a layer's input and output, and ``tensors`` gets the
    weights laid out to match.
    """

    def __init__(self, spec: ModelSpec, tensors: Tensors) -> None:
        super().__init__()
        self.tensors = dict(tensors)
        self.rows = {layouts.resnet_stem(spec): (1, 2)}
        for (narrow, spatial, widen), shortcut in layouts.resnet_blocks(
            spec.base_width
        ):
            after = 2 // spatial.stride
            self.rows |= {narrow: (2, 2), spatial: (2, after), widen: (after, after)}
            if shortcut:
                self.rows[shortcut] = 2, after
            if after == 1:
                break

    def conv(self, x: str, layer: ConvNorm) -> str:
        if layer not in self.rows:
            return super().conv(x, layer)
        name, (rows_in, rows_out) = f"{layer.conv}.weight", self.rows[layer]
        kernel = self.tensors[name]
        margin = layer.side // 2
        if (
            layer.side == layer.stride == 1
            and min(layer.inputs, layer.outputs) > _HALF_REGISTER_CHANNELS
        ):
            self.tensors[name] = np.concatenate([kernel] * rows_out)
            return self.add("Conv", x, name, group=rows_out)

        # For each output row and kernel row: the joined row that it reads, and which part of that.
        offsets = (
            layer.stride * np.arange(rows_out)[:, None] + np.arange(layer.side) - margin
        )
        joined, parts = np.divmod(offsets, rows_in)
        above = -int(joined.min())
        below = int(joined.max())
        window = above + 1 + below, layer.side
        spread = np.zeros(
            (rows_out, layer.outputs, rows_in, layer.inputs, *window), np.float32
        )
        for out, row in np.ndindex(offsets.shape):
            spread[out, :, parts[out, row], :, above + joined[out, row]] = kernel[
                :, :, row
            ]
        self.tensors[name] = spread.reshape(rows_out * layer.outputs, -1, *window)
        step = layer.stride * rows_out // rows_in
        pads = [above, margin, below + 1 - step, margin]
        return self.add("Conv", x, name, pads=pads, strides=[step, layer.stride])

    def norm(self, x: str, layer: ConvNorm) -> str:
        _, rows_out = self.rows.get(layer, (1, 1))
        for name in (f"{layer.norm}.{kind}" for kind in layouts.NORM_TENSORS):
            self.tensors[name] = np.tile(self.tensors[name], rows_out)
        return super().norm(x, layer)

    def after_stem(self, x: str, spec: ModelSpec) -> str:
        """Pools across first, which halves what has to be parted and joined again to pool down."""
        width = spec.base_width
        side = spec.input_size // 4
        x = self.add("Relu", self.norm(x, layouts.resnet_stem(spec)))
        x = self.add(
            "MaxPool", x, kernel_shape=[1, 3], strides=[1, 2], pads=[0, 1, 0, 1]
        )
        x = self.add(
            "Transpose", self.reshape(x, 2, width * side, side), perm=[1, 0, 2]
        )
        x = self.reshape(x, 1, width, 2 * side, side)
        x = self.add(
            "MaxPool", x, kernel_shape=[3, 1], strides=[2, 1], pads=[1, 0, 1, 0]
        )
        x = self.add(
            "Transpose", self.reshape(x, width * side // 2, 2, side), perm=[1, 0, 2]
        )
        return self.blocks(self.reshape(x, 1, 2 * width, side // 2, side), spec)


class _TrainingGraphBuilder(_GraphBuilder):
    """Normalises with the batch's own statistics, and remembers them by the name of the norm."""

    def __init__(self, spec: ModelSpec) -> None:
        super().__init__()
        self.sides = dict(layouts.resnet_layers(spec))
        self.measured: dict[str, tuple[str, str]] = {}

    def per_channel(self, x: str) -> str:
        pooled = self.add("ReduceMean", x, axes=[2, 3])
        return self.add("ReduceMean", pooled, axes=[0])

    def mean_and_variance(self, x: str, layer: ConvNorm) -> tuple[str, str]:
        mean = self.per_channel(x)
        centred = self.add("Sub", x, mean)
        variance = self.per_channel(self.add("Mul", centred, centred))
        mean, variance = (
            self.reshape(values, layer.outputs) for values in (mean, variance)
        )
        self.measured[layer.norm] = mean, variance
        return mean, variance

    def conv_norm(self, x: str, layer: ConvNorm) -> str:
        """Measures a 1 x 1 convolution that widens on its input, which is the smaller side.

        The input's mean and covariance give the output's statistics exactly. As they are known
        ahead, the norm folds into the weights and takes no pass over the output.
        """
        if layer.side > 1 or layer.stride > 1 or layer.outputs <= layer.inputs:
            return super().conv_norm(x, layer)
        n_positions = self.sides[layer] ** 2
        input_mean = self.per_channel(x)
        centred = self.add("Sub", x, input_mean)
        lines = self.reshape(centred, 0, 0, n_positions)
        products = self.add(
            "MatMul", lines, self.add("Transpose", lines, perm=[0, 2, 1])
        )
        count = self.add("Cast", self.integers(n_positions), to=_FLOAT)
        covariance = self.add(
            "Div", self.add("ReduceMean", products, axes=[0], keepdims=0), count
        )

        kernel = f"{layer.conv}.weight"
        matrix = self.add("Flatten", kernel)
        mean = self.add("MatMul", matrix, self.reshape(input_mean, layer.inputs))
        shares = self.add("Mul", self.add("MatMul", matrix, covariance), matrix)
        variance = self.add(
            "Relu", self.add("ReduceSum", shares, self.integers(1), keepdims=0)
        )
        self.measured[layer.norm] = mean, variance

        zeros = self.add("ConstantOfShape", self.integers(layer.outputs))
        rows = self.reshape(kernel, 1, layer.outputs, layer.inputs)
        rows = self.add(
            "BatchNormalization", rows, f"{layer.norm}.weight", zeros, zeros, variance
        )
        folded = self.reshape(rows, layer.outputs, layer.inputs, 1, 1)
        return self.add("Conv", centred, folded, f"{layer.norm}.bias")


def _input_shape(spec: ModelSpec, batch: int | str) -> tuple[int | str, ...]:
    return batch, spec.in_channels, spec.input_size, spec.input_size


def build_inference_model(
    spec: ModelSpec, tensors: Tensors, features_only: bool = False
) -> bytes:
    """A model from a batch of prepared pictures to their logits, or to the last layer's input."""
    graph = _GraphBuilder()
    output = graph.dense_layers(graph.convolutions(_INPUT, spec), spec, features_only)
    return graph.encode(
        _input_shape(spec, "batch"), output, tensors, fed_bytes=math.inf
    ).encoded


def convolutions(spec: ModelSpec, tensors: Tensors) -> OnnxModel:
    """A model from one prepared picture to the input of the first dense layer."""
    graph = _SingleImageGraphBuilder()
    return graph.encode(
        _input_shape(spec, 1),
        graph.convolutions(_INPUT, spec),
        tensors,
        EXTERNAL_WEIGHT_BYTES,
    )


def avx512_convolutions(spec: ModelSpec, tensors: Tensors) -> OnnxModel:
    """:func:`convolutions` in a form that fills 512-bit registers; it runs on any processor."""
    is_narrow_resnet = (
        spec.architecture == "resnet50" and spec.base_width == _HALF_REGISTER_CHANNELS
    )
    # Rows must still pair up after the stem and its pool have each halved them.
    if not is_narrow_resnet or spec.input_size % 8:
        return convolutions(spec, tensors)
    graph = _RowPairGraphBuilder(spec, tensors)
    output = graph.convolutions(_INPUT, spec)
    return graph.encode(
        _input_shape(spec, 1), output, graph.tensors, EXTERNAL_WEIGHT_BYTES
    )


def stem(spec: ModelSpec, tensors: Tensors) -> bytes:
    """A model from one prepared picture to the input of ResNet-50's first norm."""
    graph = _SingleImageGraphBuilder()
    output = graph.add("Flatten", graph.stem(_INPUT, spec))
    return graph.encode(_input_shape(spec, 1), output, tensors, math.inf).encoded


def build_batch_stats_model(
    spec: ModelSpec, tensors: Tensors, norms: Sequence[str]
) -> bytes:
    """A model from a batch's :func:`stem` planes to a row: the ``norms``' means, then variances."""
    graph, (layer, side) = _TrainingGraphBuilder(spec), next(
        layouts.resnet_layers(spec)
    )
    graph.after_stem(_INPUT, spec)
    means, variances = zip(*map(graph.measured.get, norms))
    output = graph.add(
        "Flatten", graph.add("Concat", *means, *variances, axis=0), axis=0
    )
    planes = "batch", layer.outputs, side, side
    return graph.encode(planes, output, tensors, math.inf, n_outputs=1).encoded


def dense_layers(spec: ModelSpec, tensors: Tensors, features_only: bool) -> OnnxModel:
    """The rest of the network, for a batch of the results of :func:`convolutions`."""
    graph = _GraphBuilder()
    output = graph.dense_layers(_INPUT, spec, features_only)
    return graph.encode(("batch", "features"), output, tensors, EXTERNAL_WEIGHT_BYTES)
