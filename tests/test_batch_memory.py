"""Tests that multi-network batch scoring keeps images as bytes, with few tensors in memory."""

import numpy as np

from imageframe.models.layouts import ModelSpec
from imageframe.models.networks import Network
from imageframe.operators.scoring import _run_networks
from tests import builders
from tests.memory import measure_peak_bytes


def test_batching_preserves_outputs_and_bounds_peak_memory(spark):
    checkpoint = builders.checkpoint(ModelSpec("m", "resnet50", 224, 2, "serve_resnet"))
    network = Network.from_checkpoint(spark, checkpoint)
    networks = [network, network.with_preset("serve_cnn"), network.on_mirror_image()]
    images = [builders.make_noise_image(seed) for seed in range(32)]
    unbatched_outputs = np.concatenate(
        [list(_run_networks([image], networks)) for image in images], axis=1
    )
    np.testing.assert_allclose(
        list(_run_networks(images, networks)), unbatched_outputs, rtol=1e-6, atol=1e-6
    )
    input_bytes_per_network = len(images) * 3 * 224 * 224 * 4
    assert (
        measure_peak_bytes(list, _run_networks(images, networks))
        < input_bytes_per_network / 2
    )
