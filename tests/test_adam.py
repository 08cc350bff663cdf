"""Tests that the Adam update runs in place and matches the reference formula."""

import numpy as np

from imageframe.training.adam import Adam
from tests.memory import measure_peak_bytes


def test_update_allocates_at_most_one_temporary_array():
    gradient = np.ones(30_000, np.float32)
    assert (
        measure_peak_bytes(Adam.fresh(gradient).update, [gradient], 1e-3)
        < 2 * gradient.nbytes
    )


def test_update_matches_reference_for_large_and_tiny_gradients():
    gradients = np.random.default_rng(0).normal(size=(3, 4)) * [10, 1e-3, 1e-9, 0]
    adam = Adam.fresh(np.zeros(4))
    weights = 0
    first_moment = 0
    second_moment = 0
    for step, gradient in enumerate(gradients, start=1):
        adam.update([gradient], 0.01)
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.999 * second_moment + 0.001 * gradient**2
        weights -= (
            0.01
            * first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8)
        )
        np.testing.assert_allclose(adam.weights, weights, rtol=1e-12)
