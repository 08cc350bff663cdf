"""Tests for the row-pair layout that lets a narrow ResNet-50 fill the CPU's SIMD registers."""

import numpy as np
import pytest

from imageframe.models import networks, onnx_export
from imageframe.models.layouts import ModelSpec
from tests import brute_force as brute
from tests import builders


@pytest.mark.parametrize("size, channels", [(8, 3), (24, 1), (40, 4), (224, 3)])
def test_row_pair_features_match_reference(size, channels):
    spec = ModelSpec("m", "resnet50", size, 8, "eval", in_channels=channels)
    tensors = builders.checkpoint(spec).tensors
    model = onnx_export.avx512_convolutions(spec, tensors)
    assert model.encoded != onnx_export.convolutions(spec, tensors).encoded
    inputs = np.random.default_rng(0).standard_normal(
        (1, channels, size, size), np.float32
    )
    session = networks.start_session(model.encoded)
    ((features,),) = session.run(None, {"input": inputs, **model.fed})
    expected = brute.resnet_features(tensors, inputs[0].astype(float))
    np.testing.assert_allclose(features, expected, rtol=1e-5, atol=1e-5)


def test_conv_output_channels_are_multiples_of_simd_width():
    spec = ModelSpec("m", "resnet50", 32, 8, "eval")
    graph = onnx_export._RowPairGraphBuilder(spec, builders.checkpoint(spec).tensors)
    graph.convolutions("input", spec)
    kernels = [tensor for tensor in graph.tensors.values() if tensor.ndim == 4]
    assert len(kernels) == 53 and all(len(kernel) % 16 == 0 for kernel in kernels)


@pytest.mark.parametrize(
    "shape", [("cnn", 16, 8), ("resnet50", 36, 8), ("resnet50", 32, 16)]
)
def test_ineligible_networks_fall_back_to_default_layout(shape):
    spec = ModelSpec("m", *shape, "eval")
    tensors = builders.checkpoint(spec).tensors
    assert onnx_export.avx512_convolutions(spec, tensors) == onnx_export.convolutions(
        spec, tensors
    )


@pytest.mark.parametrize(
    "extensions, export",
    [
        ({"baseline": ["SSE2"], "found": ["AVX2", "AVX512F"]}, "avx512_convolutions"),
        ({"baseline": ["X86_V4"]}, "avx512_convolutions"),
        (
            {"baseline": ["SSE2"], "found": ["AVX2"], "not found": ["AVX512F"]},
            "convolutions",
        ),
        ({"baseline": ["NEON", "ASIMD"]}, "convolutions"),
    ],
)
def test_network_selects_export_by_simd_support(spark, monkeypatch, extensions, export):
    monkeypatch.setattr(np, "show_config", lambda mode: {"SIMD Extensions": extensions})
    checkpoint = builders.checkpoint(ModelSpec("m", "resnet50", 32, 8, "eval"))
    conv_stage, _ = networks.Network.from_checkpoint(spark, checkpoint).stages.value
    assert (
        conv_stage.model
        == getattr(onnx_export, export)(checkpoint.spec, checkpoint.tensors).encoded
    )
