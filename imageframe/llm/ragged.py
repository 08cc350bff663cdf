"""Ragged arrays: variable-length lists stored in one flat NumPy array for batch processing."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


@dataclass(frozen=True)
class Ragged:
    """Ragged array where list ``i`` is ``values[offsets[i] : offsets[i + 1]]``.

    Offsets start at 0.
    """

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> Ragged:
        """Split ``values`` into consecutive lists of the given lengths."""
        return cls(values, lengths_to_offsets(lengths))

    @classmethod
    def from_lists(cls, column: pa.Array | pa.ChunkedArray) -> Ragged:
        """Build a ragged array from an Arrow list column, treating nulls as empty lists."""
        lengths = pc.list_value_length(column).fill_null(0).to_numpy()
        return cls.of_lengths(pc.list_flatten(column).to_numpy(), lengths)

    @classmethod
    def from_binary(cls, column: pa.Array | pa.ChunkedArray, dtype: np.dtype) -> Ragged:
        """Deserialize an Arrow binary column produced by :meth:`to_binary`."""
        values = np.frombuffer(b"".join(column.to_pylist()), dtype)
        return cls.of_lengths(
            values, pc.binary_length(column).to_numpy() // values.itemsize
        )

    @classmethod
    def concatenate(cls, parts: Sequence[Ragged]) -> Ragged:
        """Concatenate one or more ragged arrays in order."""
        values = np.concatenate([part.values for part in parts])
        return cls.of_lengths(values, np.concatenate([part.lengths for part in parts]))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    @property
    def lengths(self) -> np.ndarray:
        """The length of each list."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the parent list index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def with_values(self, values: np.ndarray) -> Ragged:
        """Return a ragged array with the same offsets and the given values."""
        return Ragged(values, self.offsets)

    def take(self, indices: np.ndarray) -> Ragged:
        """Select the lists at the given indices."""
        lengths = self.lengths[indices]
        return Ragged.of_lengths(
            self.values[concat_ranges(self.offsets[indices], lengths)], lengths
        )

    def keep(self, mask: np.ndarray) -> Ragged:
        """Filter the values by a boolean ``mask``, preserving the number of lists."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def reduce(self, operation: np.ufunc = np.add) -> np.ndarray:
        """Reduce each list to a double with ``operation`` (default: sum); empty lists give 0."""
        result = np.zeros(len(self))
        non_empty = self.lengths > 0
        result[non_empty] = operation.reduceat(
            self.values, self.offsets[:-1][non_empty], dtype=float
        )
        return result

    def to_binary(self) -> pa.Array:
        """Serialize to an Arrow binary column, which Spark transfers faster than arrays."""
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32()).buffers()[1]
        data = pa.py_buffer(np.ascontiguousarray(self.values))
        return pa.Array.from_buffers(pa.binary(), len(self), [None, offsets, data])


def top_k_per_group(
    groups: np.ndarray, sort_keys: tuple[np.ndarray, ...], k: int
) -> np.ndarray:
    """Return the indices of the first ``k`` entries per group, ordered by ``sort_keys``."""
    sorted_indices = np.lexsort((*reversed(sort_keys), groups))
    return sorted_indices[concat_ranges(0, np.bincount(groups)) < k]
