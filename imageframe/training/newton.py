"""Fit an L2-regularised logistic regression per group, in parallel, using Newton's method.

Rows are range-partitioned by group and packed into blocks of bounded size. The first pass fits each
block independently, which fully solves any single-block group. Larger groups start from the mean of
their blocks' solutions and take exact Newton steps in shared passes: tasks sum gradients and
Hessians per block, and Spark aggregates the partial sums per group. No single node has to hold a
very large group or a very large number of groups.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, get, lit, spark_partition_id, xxhash64

from imageframe.operators.batches import flat_map_rows, map_batches
from imageframe.runtime import truncate_lineage
from imageframe.storage.tables import to_arrow_table, as_struct_type
from imageframe.training.sums import PARTIAL_COLUMNS, reduce_partials, make_partial_row

BLOCK_ROWS = 16_384
MAX_BROADCAST_BYTES = 128 << 20

_MAX_STEPS = 100
# Newton's method converges quadratically, so the remaining error is about this value squared.
_STEP_TOLERANCE = 1e-5
_SEARCH_STATE_SCHEMA = "n_rows bigint, objective double, coefficients array<double>, step array<double>, done boolean"


class _SearchState(NamedTuple):
    """Line search state: the best coefficients so far (bias last) and the next step to try."""

    n_rows: int
    objective: float
    coefficients: np.ndarray
    step: np.ndarray
    done: bool = False

    @classmethod
    def starting_at(cls, coefficients: np.ndarray, n_rows: int) -> _SearchState:
        return cls(n_rows, math.inf, coefficients, np.zeros_like(coefficients))

    def advance(self, sums: np.ndarray, l2: float) -> _SearchState:
        """Halve the step if the objective increased; otherwise accept it and compute the next one.

        ``sums`` is the result of :func:`_sum_loss_and_derivatives` at the candidate coefficients.
        """
        candidate = np.add(self.coefficients, self.step)
        ridge = np.append(np.full(len(candidate) - 1, 2 * l2), 1e-12)
        loss, gradient, hessian = np.split(sums / self.n_rows, [1, 1 + len(candidate)])
        objective = loss[0] + l2 * candidate[:-1] @ candidate[:-1]
        if objective > self.objective + 1e-14:
            return self._replace(step=np.divide(self.step, 2))
        gradient = gradient + ridge * candidate
        step = -np.linalg.solve(
            hessian.reshape(len(candidate), -1) + np.diag(ridge), gradient
        )
        if abs(step).max() < _STEP_TOLERANCE:
            return _SearchState(
                self.n_rows,
                objective + gradient @ step / 2,
                candidate + step,
                step,
                True,
            )
        return _SearchState(self.n_rows, objective, candidate, step)


def _sum_loss_and_derivatives(
    signed_features: np.ndarray, coefficients: np.ndarray
) -> np.ndarray:
    """Return the logistic loss, gradient and Hessian, summed over rows, as one flat array.

    Each row of ``signed_features`` holds the features and a trailing 1, all negated for cats.
    """
    margins = signed_features @ coefficients
    losses = np.logaddexp(0, -margins)
    error_probs = np.exp(-margins - losses)
    scaled = signed_features * np.sqrt(error_probs * np.exp(-losses))[:, None]
    return np.concatenate(
        [[losses.sum()], -error_probs @ signed_features, (scaled.T @ scaled).ravel()]
    )


def _pack_blocks(vectors_df: DataFrame, n_features: int, block_rows: int) -> DataFrame:
    """Return rows of ``group``, ``block`` (signed float32 features) and ``task`` (partition ID)."""
    schema = as_struct_type("group string, block binary")

    def iter_group_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[str, np.ndarray]]:
        for batch in filter(len, batches):
            signed_features = np.ones((len(batch), n_features + 1), np.float32)
            signed_features[:, :-1] = (
                batch["features"].flatten().to_numpy().reshape(-1, n_features)
            )
            signed_features[batch["label"].to_numpy() == 0] *= -1
            groups = pc.run_end_encode(batch["group"])
            yield from zip(
                groups.values.to_pylist(),
                np.split(signed_features, groups.run_ends.to_numpy()),
            )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group, chunks in itertools.groupby(
            iter_group_chunks(batches), itemgetter(0)
        ):
            buffer = np.empty((0, n_features + 1), np.float32)
            for _, chunk in chunks:
                buffer = np.concatenate([buffer, chunk])
                while len(buffer) > block_rows:
                    block, buffer = np.split(buffer, [block_rows])
                    yield from to_arrow_table(
                        [(group, block.tobytes())], schema
                    ).to_batches()
            yield from to_arrow_table([(group, buffer.tobytes())], schema).to_batches()

    if "group" in vectors_df.columns:
        sort_keys = ["group", xxhash64("key")]
        sorted_df = vectors_df.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
    else:
        sorted_df = vectors_df.withColumn("group", lit(""))
    blocks_df = map_batches(
        sorted_df.select("group", "features", "label"), pack_partition, schema
    )
    return blocks_df.withColumn("task", spark_partition_id())


@dataclass(frozen=True)
class _NewtonSolver:
    """Runs the initial and iterative solver passes over blocks in ``n_tasks`` partitions."""

    width: int
    l2: float
    n_tasks: int

    def _per_group(
        self, blocks_df: DataFrame, block_fn: Callable[[np.ndarray, dict], np.ndarray]
    ) -> DataFrame:
        """Sum ``block_fn`` over each group's blocks, returning float64 bytes in ``values``."""
        schema = as_struct_type(f"group string, {PARTIAL_COLUMNS}")

        def evaluate_block(row: dict) -> np.ndarray:
            signed_features = np.frombuffer(row["block"], np.float32).reshape(
                -1, self.width
            )
            return block_fn(signed_features.astype(np.float64), row)

        def sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rows = (row for batch in batches for row in batch.to_pylist())
            for group, group_rows in itertools.groupby(rows, itemgetter("group")):
                total = sum(map(evaluate_block, group_rows))
                yield from to_arrow_table(
                    [(group, *make_partial_row(total))], schema
                ).to_batches()

        partials_df = map_batches(blocks_df, sum_blocks, schema)
        return reduce_partials(partials_df, ["group"], self.n_tasks).select(
            "group", "values"
        )

    def _solve_block(self, signed_features: np.ndarray, _: dict) -> np.ndarray:
        """Fit one block and return its statistics as a flat array.

        The array holds the counts of blocks, rows, dogs and solved rows, then the objective, then
        the optimal coefficients weighted by row count.
        """
        n_rows = len(signed_features)
        n_dogs = np.count_nonzero(signed_features[:, -1] > 0)
        if n_dogs in (0, n_rows):
            return np.concatenate([[1, n_rows, n_dogs, 0, 0], np.zeros(self.width)])
        state = _SearchState.starting_at(np.zeros(self.width), n_rows)
        for _ in range(_MAX_STEPS):
            state = state.advance(
                _sum_loss_and_derivatives(
                    signed_features, state.coefficients + state.step
                ),
                self.l2,
            )
            if state.done:
                stats = [1, n_rows, n_dogs, n_rows, state.objective]
                return np.concatenate([stats, n_rows * state.coefficients])
        raise ArithmeticError(f"No optimum within {_MAX_STEPS} Newton steps")

    def first_pass(self, blocks_df: DataFrame) -> DataFrame:
        """Initialise a search state per group with both labels; mark single-block groups done."""

        def init_state(values: bytes) -> Iterator[_SearchState]:
            totals = np.frombuffer(values)
            n_blocks, n_rows, n_dogs, n_solved, objective = totals[:5]
            if 0 < n_dogs < n_rows:
                state = _SearchState.starting_at(
                    totals[5:] / max(1, n_solved), int(n_rows)
                )
                yield (
                    state._replace(objective=objective, done=True)
                    if n_blocks == 1
                    else state
                )

        return flat_map_rows(
            self._per_group(blocks_df, self._solve_block),
            init_state,
            ["values"],
            _SEARCH_STATE_SCHEMA,
        )

    def next_pass(
        self, blocks_df: DataFrame, states_df: DataFrame, n_active: int
    ) -> DataFrame:
        """Advance each group's search state by one iteration."""

        def evaluate_candidate(signed_features: np.ndarray, row: dict) -> np.ndarray:
            return _sum_loss_and_derivatives(
                signed_features, np.add(row["coefficients"], row["step"])
            )

        def advance_state(values: bytes, *state_fields: object) -> list[_SearchState]:
            return [_SearchState(*state_fields).advance(np.frombuffer(values), self.l2)]

        candidates_df = states_df.select("group", "coefficients", "step")
        if n_active * 16 * self.width <= MAX_BROADCAST_BYTES:
            joined_df = blocks_df.join(broadcast(candidates_df), "group")
        else:
            # Include the task in the join key to avoid skew from very large groups.
            task_candidates_df = (
                blocks_df.select("group", "task")
                .distinct()
                .join(candidates_df.hint("merge"), "group")
            )
            joined_df = blocks_df.join(
                task_candidates_df.hint("merge"), ["group", "task"]
            )
            joined_df = joined_df.repartitionById(
                self.n_tasks, "task"
            ).sortWithinPartitions("group")
        evaluated_df = states_df.join(
            self._per_group(joined_df, evaluate_candidate).hint("merge"), "group"
        )
        return flat_map_rows(
            evaluated_df,
            advance_state,
            ["values", *_SearchState._fields],
            _SEARCH_STATE_SCHEMA,
        )


def fit_logistic_per_group(
    vectors_df: DataFrame, n_features: int, l2: float, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Minimise mean logistic loss plus ``l2`` times the squared weights, independently per group.

    Expects ``features``, a ``label`` of 0 or 1, and optionally a string ``group`` with a unique
    ``key``. Without the last two, all rows form one group and are not shuffled. Returns ``group``,
    ``n_rows``, the final ``objective``, ``weights`` and the unpenalised ``bias``. Single-class
    groups have no optimum and are omitted.
    """
    if l2 <= 0:
        raise ValueError("l2 must be positive, or the optimum may not exist")
    blocks_df = truncate_lineage(_pack_blocks(vectors_df, n_features, block_rows))
    solver = _NewtonSolver(n_features + 1, l2, blocks_df.rdd.getNumPartitions())
    states_df = truncate_lineage(solver.first_pass(blocks_df))
    converged_df = states_df.filter("done")
    for _ in range(_MAX_STEPS):
        states_df = states_df.filter(~col("done"))
        n_active = states_df.count()
        if n_active == 0:
            weights = F.slice("coefficients", 1, n_features).alias("weights")
            bias = get("coefficients", n_features).alias("bias")
            return converged_df.select("group", "n_rows", "objective", weights, bias)
        states_df = truncate_lineage(solver.next_pass(blocks_df, states_df, n_active))
        converged_df = converged_df.unionByName(states_df.filter("done"))
    raise ArithmeticError(f"No optimum within {_MAX_STEPS} Newton steps")
