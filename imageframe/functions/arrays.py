"""Picture and tensor columns, and Arrow UDFs that see their cells as NumPy arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, DataType, FloatType, IntegerType, StructType
from pyspark.sql.pandas.types import to_arrow_type

from imageframe.functions.pixels import to_interleaved
from imageframe.runtime import prepare_session

# 8-bit samples row by row from the top left, with red, green and blue within a pixel.
IMAGE_SCHEMA = (
    StructType().add("height", "integer").add("width", "integer").add("rgb", "binary")
)
# Values in row-major order of ``shape``.
TENSOR_SCHEMA = (
    StructType()
    .add("shape", ArrayType(IntegerType()))
    .add("data", ArrayType(FloatType()))
)

# A step may turn a few bytes into megabytes, so results are sent back by size, not by row count.
OUTPUT_BATCH_BYTES = 1 << 20


def _iter_byte_arrays(column: pa.Array) -> Iterator[np.ndarray | None]:
    for cell in column:
        yield np.frombuffer(cell.as_buffer(), np.uint8) if cell.is_valid else None


def _read_images(column: pa.StructArray, field: str) -> Iterator[np.ndarray | None]:
    heights, widths = (column.field(side).to_pylist() for side in ("height", "width"))
    samples = _iter_byte_arrays(column.flatten()[column.type.get_field_index(field)])
    for height, width, data in zip(heights, widths, samples):
        yield None if data is None else data.reshape(height, width, -1)


def _frame_as_rgb(frame: np.ndarray | None) -> np.ndarray | None:
    if frame is None:
        return None
    return frame.repeat(3, axis=2) if frame.shape[2] == 1 else frame[..., 2::-1]


def read_native_frames(column: pa.StructArray) -> Iterator[np.ndarray]:
    """Valid frames with the channels that they have: grey, RGB, or RGB and alpha."""
    for frame in _read_images(column, "data"):
        yield (
            frame if frame.shape[2] == 1 else frame[..., [2, 1, 0, 3][: frame.shape[2]]]
        )


def read_cells(column: pa.Array) -> Iterable[Any]:
    """The cells of an Arrow column as Python values, without copying pixels or tensors.

    Images, and grey, BGR or BGRA frames, become height x width x 3 RGB arrays. Tensors become
    arrays of their shape, and any other struct a dict of its fields.
    """
    if pa.types.is_list(column.type) and pa.types.is_struct(column.type.value_type):
        return (
            list(read_cells(cell.values)) if cell.is_valid else None for cell in column
        )
    if not pa.types.is_struct(column.type):
        return column.to_pylist()
    names = column.type.names
    if names == IMAGE_SCHEMA.names:
        return _read_images(column, "rgb")
    if {"height", "width", "n_channels", "data"} <= set(names):
        return map(_frame_as_rgb, _read_images(column, "data"))
    if names == TENSOR_SCHEMA.names:
        shapes, data = column.flatten()
        return (
            cell.values.to_numpy().reshape(shape) if cell.is_valid else None
            for shape, cell in zip(shapes.to_pylist(), data)
        )
    rows = zip(*map(read_cells, column.flatten()))
    present = column.is_valid().to_pylist()
    return (
        dict(zip(names, row)) if there else None for row, there in zip(rows, present)
    )


def _flatten_cells(
    cells: Sequence[np.ndarray | None], dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Arrow's layout for cells of varying length: offsets and all values end to end."""
    flat = [np.empty(0, dtype) if cell is None else cell.ravel() for cell in cells]
    offsets = np.cumsum([0, *map(len, flat)], dtype=np.int32)
    return offsets, np.concatenate(flat, dtype=dtype)


def _missing(cells: Sequence[Any]) -> pa.Array:
    return pa.array([cell is None for cell in cells], pa.bool_())


def write_cells(cells: Sequence[Any], data_type: DataType) -> pa.Array:
    """The inverse of :func:`read_cells` for a column of the given Spark type."""
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, StructType
    ):
        items = write_cells(
            [item for cell in cells for item in cell or ()], data_type.elementType
        )
        offsets = np.cumsum([0, *(len(cell or ()) for cell in cells)], dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, items, mask=_missing(cells))
    if not isinstance(data_type, StructType) or not cells:
        return pa.array(cells, to_arrow_type(data_type))
    if data_type == IMAGE_SCHEMA:
        sizes = np.int32([(0, 0) if cell is None else cell.shape[:2] for cell in cells])
        packed = [None if cell is None else to_interleaved(cell) for cell in cells]
        buffers = [None, *map(pa.py_buffer, _flatten_cells(packed, np.uint8))]
        fields = [
            *map(pa.array, sizes.T),
            pa.Array.from_buffers(pa.binary(), len(cells), buffers),
        ]
    elif data_type == TENSOR_SCHEMA:
        shapes = [() if cell is None else cell.shape for cell in cells]
        values = pa.ListArray.from_arrays(*_flatten_cells(cells, np.float32))
        fields = [pa.array(shapes, pa.list_(pa.int32())), values]
    else:
        fields = [
            write_cells([cell and cell[field.name] for cell in cells], field.dataType)
            for field in data_type
        ]
    return pa.StructArray.from_arrays(fields, data_type.names, mask=_missing(cells))


def _n_bytes(cell: Any) -> int:
    if isinstance(cell, (dict, list)):
        return sum(map(_n_bytes, cell.values() if isinstance(cell, dict) else cell))
    return getattr(cell, "nbytes", 0)


def batch_udf(function: Callable, result_type: DataType) -> Callable[..., Column]:
    """An Arrow UDF for a function, hinted as such, from one iterator of arrays to another."""
    prepare_session(SparkSession.active())
    return arrow_udf(function, result_type)


def array_udf(function: Callable, result_type: DataType | str) -> Callable[..., Column]:
    """Lift a function over cells to columns; a null first argument gives null.

    Spark runs nested one-argument calls in the same Python worker, so the tensors between them
    never travel back to the JVM.
    """
    if isinstance(result_type, str):
        result_type = DataType.fromDDL(result_type)

    def over_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            results, n_bytes = [], 0
            for cells in zip(
                *map(read_cells, batch if isinstance(batch, tuple) else [batch])
            ):
                results.append(None if cells[0] is None else function(*cells))
                n_bytes += _n_bytes(results[-1])
                if n_bytes >= OUTPUT_BATCH_BYTES:
                    yield write_cells(results, result_type)
                    results, n_bytes = [], 0
            if results:
                yield write_cells(results, result_type)

    over_batches.__name__ = getattr(function, "__name__", "array_udf")
    return batch_udf(over_batches, result_type)
