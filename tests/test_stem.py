"""Tests for the width-dependent ONNX export of the ResNet-50 stem convolution."""

import numpy as np
import pytest

from imageframe.models import onnx_export
from imageframe.models.layouts import ModelSpec
from imageframe.models.networks import start_session
from tests import brute_force as brute
from tests import builders


@pytest.mark.parametrize("width, size", [(2, 1), (2, 33), (8, 32), (16, 32)])
def test_splitting_narrow_stem_kernel_into_row_pairs_preserves_features(width, size):
    checkpoint = builders.checkpoint(ModelSpec("m", "resnet50", size, width, "eval"))
    model = onnx_export.convolutions(checkpoint.spec, checkpoint.tensors)
    assert (b"Slice" in model.encoded) == (width <= 8)
    inputs = np.random.default_rng(0).random((1, 3, size, size), np.float32)
    ((features,),) = start_session(model.encoded).run(
        None, {"input": inputs, **model.fed}
    )
    expected = brute.resnet_features(checkpoint.tensors, inputs[0].astype(float))
    np.testing.assert_allclose(features, expected, rtol=1e-5, atol=1e-5)
