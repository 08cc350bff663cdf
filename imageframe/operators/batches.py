"""Run Python over a table's rows in Arrow batches, for work that no built-in function can do."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from imageframe.runtime import ARROW_BATCH_BYTES, prepare_session
from imageframe.storage.tables import to_arrow_table, as_struct_type

BatchFunction = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def map_batches(
    rows: DataFrame, function: BatchFunction, schema: StructType | str
) -> DataFrame:
    """``mapInArrow`` for a function that uses this package."""
    prepare_session(rows.sparkSession)
    return rows.mapInArrow(function, schema)


def flat_map_rows(
    rows: DataFrame,
    function: Callable[..., Iterable[tuple]],
    arguments: Sequence[str],
    added: str,
    *,
    keep_arguments: bool = False,
) -> DataFrame:
    """Call ``function`` on each row's ``arguments`` and give one row per tuple that it yields.

    The tuples fill the columns declared in ``added``; the other columns are repeated. Results leave
    the task in batches of bounded size, however many or large the tuples of one row are.
    """
    kept = [
        field for field in rows.schema if keep_arguments or field.name not in arguments
    ]
    kept_names = [field.name for field in kept]
    new_fields = as_struct_type(added)

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch[name] for name in arguments]
            results = (
                (*result, at)
                for at in range(len(batch))
                for result in function(*(column[at].as_py() for column in columns))
            )
            for group in _batch_by_size(results):
                origins = pa.array([result[-1] for result in group])
                table = to_arrow_table(group, new_fields)
                for name in reversed(kept_names):
                    table = table.add_column(0, name, batch[name].take(origins))
                yield from table.to_batches()

    expand.__name__ = function.__name__.lstrip("_")
    return map_batches(rows, expand, StructType([*kept, *new_fields]))


def _batch_by_size(rows: Iterable[tuple]) -> Iterator[list[tuple]]:
    group, n_bytes = [], 0
    for row in rows:
        group.append(row)
        n_bytes += sum(
            len(value) if isinstance(value, (bytes, str)) else 8 for value in row
        )
        if n_bytes >= ARROW_BATCH_BYTES:
            yield group
            group, n_bytes = [], 0
    if group:
        yield group
