"""Forward and backward passes of a one-layer causal self-attention model on a batch of windows.

Each position attends to the earlier positions in its window, with a learned relative position bias.
A ReLU layer combines the context vector with the position's own embedding, followed by a softmax
over subword *classes*. Arrays are laid out as [features, positions] so that every softmax is
vectorised over long rows.

Exact exponentials would take a third of the runtime, so in float32 they are approximated by
interpolating between powers of two (Schraudolph 1999): the matmuls produce each logit as a
fixed-point number whose bits, reinterpreted as a float, give its exponential. Softmax normalises
these approximations by their own sum, so the probabilities still add up to 1.
"""

from __future__ import annotations

import math
import threading
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

Weights = dict[str, np.ndarray]

# The bit pattern of float32 1.0, and the increment that corresponds to multiplying by e.
_FIXED_ZERO = 127 << 23
_FIXED_UNIT = 2**23 / math.log(2)
# Clip logits at this value so that sums of exponentials cannot overflow.
_MAX_LOGIT = 60
# Matmuls on narrow blocks fit in the CPU cache and take half the time.
_N_BLOCKS = 12
_TINY = np.finfo(np.float32).tiny


def _exp_in_place(logits: np.ndarray) -> None:
    """Overwrite fixed-point logits with their exponentials."""
    flat = logits.clip(0, _FIXED_ZERO + _MAX_LOGIT * _FIXED_UNIT, out=logits).ravel()
    if flat.dtype == np.float32:
        flat.view(np.int32)[:] = flat
    else:
        flat[:] = np.exp((flat - _FIXED_ZERO) / _FIXED_UNIT) * (flat > 0)


def _view_as_blocks(matrix: np.ndarray) -> np.ndarray:
    """View a wide matrix as a stack of narrow column blocks."""
    return matrix.reshape(
        len(matrix), math.gcd(matrix.shape[1], _N_BLOCKS), -1
    ).swapaxes(0, 1)


def _view_as_records(rows: np.ndarray, width: int) -> np.ndarray:
    """View every ``width`` consecutive elements as one void record for faster copying."""
    return rows.view(f"V{width * rows.itemsize}")


@dataclass(frozen=True)
class Architecture:
    """Model dimensions.

    Each window has ``window`` positions. The last ``stride`` predict their next token; the rest
    were scored by the previous window and serve only as context. Tokens are mapped to the
    ``n_embeddings`` input rows and ``n_classes`` outputs by :class:`~.language_model.Vocabulary`.
    """

    window: int = 32
    stride: int = 24
    width: int = 16
    hidden: int = 16
    n_embeddings: int = 2048
    n_classes: int = 64

    def __post_init__(self) -> None:
        if not 0 < self.stride <= self.window:
            raise ValueError("The stride must lie between 1 and the window's length")
        if self.width % 2:
            raise ValueError("The width must be even")

    def initial_weights(self, class_log_priors: np.ndarray, seed: int) -> Weights:
        """Initialise weights so that the model predicts the class priors for any context."""
        normal = np.random.default_rng(seed).normal
        weights = {
            "embedding": normal(0, 0.3, (self.n_embeddings, self.width)),
            # With a single head, the query and key projections can be fused into one matrix.
            "query_key": normal(0, 0.1, (self.width, self.width)),
            "distance": -np.log1p(np.arange(self.window)),
            "hidden": normal(0, self.width**-0.5, (self.hidden, 2 * self.width)),
            "output": np.zeros((self.n_classes, self.hidden)),
            "output_bias": class_log_priors,
        }
        return {name: values.astype(np.float32) for name, values in weights.items()}

    def log_likelihoods(
        self, weights: Weights, inputs: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return natural log probabilities of ``targets`` [n, stride] given ``inputs`` [n, window]."""
        return self._workspace(weights, inputs).log_likelihoods(
            weights, inputs, targets
        )

    def gradients(
        self,
        weights: Weights,
        inputs: np.ndarray,
        targets: np.ndarray,
        loss_mask: np.ndarray,
    ) -> Weights:
        """Return gradients of the cross-entropy summed over the positions in ``loss_mask``."""
        return self._workspace(weights, inputs).gradients(
            weights, inputs, targets, loss_mask
        )

    def _workspace(self, weights: Weights, inputs: np.ndarray) -> _Workspace:
        return _get_cached_workspace(
            self, len(inputs), weights["embedding"].dtype, threading.get_ident()
        )


class _Workspace:
    """Preallocated buffers and matmul views for a fixed batch size.

    Batches are small enough that per-batch allocation would add significant overhead. Attributes
    ending in ``_stack`` view a buffer as one matrix per window.
    """

    def __init__(self, sizes: Architecture, n_windows: int, dtype: np.dtype) -> None:
        window = sizes.window
        stride = sizes.stride
        width = sizes.width
        self.sizes = sizes
        n_positions = n_windows * stride
        self.window, self.d_window = np.empty((2, n_windows, window, width), dtype)
        self.attention = np.empty((window, n_positions), dtype)
        self.queries, self.spare = np.empty((2, n_positions, width), dtype)
        hidden_input = np.empty((n_positions, 2 * width), dtype)
        self.own = hidden_input[:, :width]
        self.own_rows = _view_as_records(hidden_input, width)[:, 0].reshape(
            n_windows, stride
        )
        self.predicting_rows = _view_as_records(self.window, width)[:, -stride:, 0]
        # An extra hidden unit fixed at 1 folds the output bias into the matmul.
        hidden_with_bias = np.ones((sizes.hidden + 1, n_positions), dtype)
        self.hidden = hidden_with_bias[:-1]
        self.d_hidden = np.empty_like(hidden_with_bias[:-1])
        self.output = np.empty((sizes.n_classes, sizes.hidden + 1), dtype)
        # Later gradients reuse the ``odds`` buffer to reduce the CPU cache footprint.
        shared = np.empty(
            (max(sizes.n_classes, window + 2 * width), n_positions), dtype
        )
        self.odds = shared[: sizes.n_classes]
        self.d_affinity = shared[:window]
        self.d_own, self.d_context = shared[-2 * width :].reshape(2, n_positions, width)

        self.attention_stack, self.d_affinity_stack = (
            columns.reshape(window, n_windows, stride).swapaxes(0, 1)
            for columns in (self.attention, self.d_affinity)
        )
        (
            self.context_stack,
            self.queries_stack,
            self.spare_stack,
            self.d_context_stack,
        ) = (
            rows.reshape(n_windows, stride, width)
            for rows in (
                hidden_input[:, width:],
                self.queries,
                self.spare,
                self.d_context,
            )
        )
        self.both_blocks = _view_as_blocks(hidden_input.T)
        self.with_one_blocks = _view_as_blocks(hidden_with_bias)
        self.odds_blocks, self.d_hidden_blocks = _view_as_blocks(
            self.odds
        ), _view_as_blocks(self.d_hidden)

        # Query-to-key distances. Future positions index the last bias (-inf), the causal mask.
        distances = np.arange(window - stride, window) - np.arange(window)[:, None]
        self.bias = np.full(window + 1, -np.inf, dtype)
        self.distances = distances.clip(0).ravel()
        self.bias_places = np.tile(distances.clip(-1), math.gcd(n_windows, 8))[:, None]
        self.attention_runs = self.attention.reshape(
            window, -1, self.bias_places.shape[-1]
        )
        self.positions = np.arange(n_positions)
        self.ones = np.ones(max(window, sizes.n_classes, n_windows), dtype)
        # View embedding gradients as complex numbers to accumulate two values at a time.
        self.d_pairs = self.d_window.view(np.result_type(dtype, np.complex64)).ravel()
        self.pair_cells = np.arange(sizes.n_embeddings * width // 2).reshape(
            -1, width // 2
        )

    def _against_window(self, stack: np.ndarray, scale: float, out: np.ndarray) -> None:
        transposed = self.spare.reshape(stack.mT.shape)
        transposed[:] = stack.mT
        transposed *= scale
        np.matmul(self.window, transposed, out=out)

    def _forward(self, weights: Weights, inputs: np.ndarray) -> np.ndarray:
        """Fill ``odds`` with exponentiated logits and return each position's softmax denominator."""
        # Check bounds separately, since NumPy's default ``take`` mode buffers its output in a copy.
        if inputs.max() >= self.sizes.n_embeddings:
            raise IndexError(f"There are only {self.sizes.n_embeddings} input rows")
        weights["embedding"].take(inputs, axis=0, out=self.window, mode="wrap")
        self.own_rows[:] = self.predicting_rows
        np.matmul(self.own, weights["query_key"], out=self.queries)
        self._against_window(self.queries_stack, _FIXED_UNIT, out=self.attention_stack)
        self.bias[:-1] = weights["distance"] * _FIXED_UNIT + _FIXED_ZERO
        self.attention_runs += self.bias.take(self.bias_places)
        _exp_in_place(self.attention)
        self.attention *= 1 / (self.ones[: self.sizes.window] @ self.attention + _TINY)
        np.matmul(self.attention_stack.mT, self.window, out=self.context_stack)
        np.matmul(weights["hidden"], self.both_blocks, out=self.with_one_blocks[:, :-1])
        self.hidden.clip(0, math.inf, out=self.hidden)
        # Centred weights give zero-mean logits, so the softmax can skip max subtraction.
        output = self.output
        output[:, :-1], output[:, -1] = weights["output"], weights["output_bias"]
        output -= np.add.reduce(output) / len(output)
        output *= _FIXED_UNIT
        output[:, -1] += _FIXED_ZERO
        np.matmul(output, self.with_one_blocks, out=self.odds_blocks)
        _exp_in_place(self.odds)
        return self.ones[: len(output)] @ self.odds

    def log_likelihoods(
        self, weights: Weights, inputs: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        exp_sums = self._forward(weights, inputs)
        probs = (
            self.odds.take(targets.ravel() * targets.size + self.positions) / exp_sums
        )
        return np.log(np.maximum(probs, np.finfo(probs.dtype).tiny)).reshape(
            targets.shape
        )

    def gradients(
        self,
        weights: Weights,
        inputs: np.ndarray,
        targets: np.ndarray,
        loss_mask: np.ndarray,
    ) -> Weights:
        width, grads = self.sizes.width, {}
        # The logit gradients are errors * scales; apply the scales to the smaller matrix.
        errors = self.odds
        exp_sums = self._forward(weights, inputs)
        errors.ravel()[targets.ravel() * targets.size + self.positions] -= exp_sums
        scales = loss_mask.ravel() / exp_sums
        grads["output_bias"] = errors @ scales
        scaled_hidden = _view_as_blocks(
            np.multiply(self.hidden, scales, out=self.d_hidden)
        )
        grads["output"] = np.add.reduce(
            self.odds_blocks @ np.ascontiguousarray(scaled_hidden.mT)
        )

        np.matmul(weights["output"].T, self.odds_blocks, out=self.d_hidden_blocks)
        self.d_hidden *= scales
        self.d_hidden *= self.hidden > 0
        grads["hidden"] = np.add.reduce(self.d_hidden_blocks @ self.both_blocks.mT)
        np.matmul(self.d_hidden.T, weights["hidden"][:, :width], out=self.d_own)
        np.matmul(self.d_hidden.T, weights["hidden"][:, width:], out=self.d_context)

        self._against_window(self.d_context_stack, 1, out=self.d_affinity_stack)
        np.matmul(self.attention_stack, self.d_context_stack, out=self.d_window)
        self.d_affinity -= np.einsum("ij,ij->j", self.d_affinity, self.attention)
        self.d_affinity *= self.attention
        d_bias = self.ones[: len(inputs)] @ self.d_affinity_stack.swapaxes(0, 1)
        grads["distance"] = np.bincount(self.distances, d_bias.ravel())

        d_queries = self.spare
        np.matmul(self.d_affinity_stack.mT, self.window, out=self.spare_stack)
        grads["query_key"] = self.own.T @ d_queries
        # Reuse the window and query buffers once their values are no longer needed.
        self.d_window += np.matmul(
            self.d_affinity_stack, self.queries_stack, out=self.window
        )
        self.d_own += np.matmul(d_queries, weights["query_key"].T, out=self.queries)
        self.d_window[:, -self.sizes.stride :] += self.d_own.reshape(
            self.queries_stack.shape
        )
        d_embedding = np.zeros(self.pair_cells.shape, self.d_pairs.dtype)
        np.add.at(
            d_embedding.ravel(),
            self.pair_cells.take(inputs, axis=0).ravel(),
            self.d_pairs,
        )
        return {"embedding": d_embedding.view(self.window.dtype), **grads}


@lru_cache(maxsize=2)
def _get_cached_workspace(
    sizes: Architecture, n_windows: int, dtype: np.dtype, _thread: int
) -> _Workspace:
    """Return a per-thread workspace, caching one for full batches and one for the partial batch."""
    return _Workspace(sizes, n_windows, dtype)
