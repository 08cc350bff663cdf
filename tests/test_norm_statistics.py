"""Test that batch norm statistics derived from a layer's input match those of its output."""

import numpy as np
import pytest

from imageframe.models import onnx_export
from imageframe.models.layouts import ModelSpec, resnet_layers
from imageframe.models.networks import start_session
from tests import builders


@pytest.mark.parametrize("n_pictures", [1, 5])
def test_expansion_layer_stats_derived_from_input_match_measured_stats(
    n_pictures, monkeypatch
):
    spec = ModelSpec("m", "resnet50", 128, 4, "eval")
    tensors = builders.checkpoint(spec).tensors
    norms = [layer.norm for layer, _ in resnet_layers(spec)]
    derived = onnx_export.build_batch_stats_model(spec, tensors, norms)
    monkeypatch.setattr(
        onnx_export._TrainingGraphBuilder,
        "conv_norm",
        onnx_export._GraphBuilder.conv_norm,
    )
    measured = onnx_export.build_batch_stats_model(spec, tensors, norms)
    assert b"MatMul" in derived and b"MatMul" not in measured
    inputs = np.random.default_rng(0).random((n_pictures, 4, 64, 64), np.float32)
    inputs[:, 0] = 0
    results = [
        start_session(model).run(None, {"input": inputs})
        for model in (derived, measured)
    ]
    np.testing.assert_allclose(*results, rtol=1e-4, atol=1e-4)
