"""The Adam optimiser (Kingma and Ba 2015) for a flat weight vector."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

BETA_1, BETA_2, EPSILON = 0.9, 0.999, 1e-8

# Updating one slice at a time keeps a large model's temporary arrays in the CPU cache.
_SLICE_SIZE = 1 << 15


def iter_slices(chunks: Iterable[np.ndarray]) -> Iterator[tuple[slice, np.ndarray]]:
    """Split consecutive chunks of a flat vector into small ``(slice, values)`` pairs.

    Each slice gives the position of its values in the full vector.
    """
    start = 0
    for chunk in map(np.ravel, chunks):
        for offset in range(0, len(chunk), _SLICE_SIZE):
            values = chunk[offset : offset + _SLICE_SIZE]
            yield slice(start + offset, start + offset + len(values)), values
        start += len(chunk)


@dataclass
class Adam:
    """Optimiser state: weights and first and second moment estimates after ``step`` updates."""

    weights: np.ndarray
    mean: np.ndarray
    square: np.ndarray
    step: int = 0

    @classmethod
    def fresh(cls, weights: np.ndarray) -> Adam:
        """Create an optimiser with zeroed moments and a copy of ``weights``."""
        return cls(weights.copy(), np.zeros_like(weights), np.zeros_like(weights))

    def update(
        self, grad_chunks: Iterable[np.ndarray], learning_rate: float | np.ndarray
    ) -> None:
        """Apply one bias-corrected update in place, given the gradient in consecutive chunks.

        ``learning_rate`` may be a scalar or a per-weight array.
        """
        self.step += 1
        bias_correction = math.sqrt(1 - BETA_2**self.step)
        step_size = np.asarray(
            learning_rate * bias_correction / (1 - BETA_1**self.step),
            self.weights.dtype,
        )
        step_sizes = np.broadcast_to(step_size, self.weights.shape)
        for indices, grad in iter_slices(grad_chunks):
            first_moment = self.mean[indices]
            second_moment = self.square[indices]
            delta = grad - first_moment
            delta *= 1 - BETA_1
            first_moment += delta
            np.square(grad, out=delta)
            delta -= second_moment
            delta *= 1 - BETA_2
            second_moment += delta
            np.sqrt(second_moment, out=delta)
            delta += EPSILON * bias_correction
            np.divide(first_moment, delta, out=delta)
            delta *= step_sizes[indices]
            self.weights[indices] -= delta
