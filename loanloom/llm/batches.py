"""Running numpy code over the Arrow batches of a DataFrame.

Tasks work on slices of a few megabytes, so their memory follows the longest single text and not the
size of the partition.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loanloom.llm.arrays import lengths_to_bounds, run_start_mask, find_runs
from loanloom.runtime.shipping import ship_library

Batches = Iterable[pa.RecordBatch]
# The columns of one batch of results: Arrow arrays, numpy arrays or lists.
Columns = Sequence

SLICE_BYTES = 1 << 20


def map_partitions(
    rows: DataFrame, function: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``function`` to the batches of each partition; it yields columns in the order of ``schema``."""
    ship_library(rows.sparkSession)
    struct = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(struct)

    def typed(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in function(batches):
            yield pa.RecordBatch.from_arrays(list(columns), schema=arrow_schema)

    return rows.mapInArrow(typed, struct)


def map_slices(
    rows: DataFrame,
    function: Callable[[pa.RecordBatch], Columns],
    schema: str,
    column: str = "text",
) -> DataFrame:
    """Apply ``function`` to slices of ``rows`` that hold a bounded number of bytes in ``column``."""
    return map_partitions(
        rows, lambda batches: map(function, slice_batches(batches, column)), schema
    )


def slice_batches(
    batches: Batches, column: str = "text", n_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in non-empty slices of at most ``n_bytes`` of ``column``, not counting each slice's last row."""
    for batch in batches:
        before = lengths_to_bounds(
            pc.binary_length(batch[column]).fill_null(0).to_numpy()
        )[:-1]
        for start, length in zip(*find_runs(run_start_mask(before // n_bytes))):
            yield batch.slice(start, length)


def map_groups(
    rows: DataFrame,
    key: str,
    function: Callable[[Batches], Iterable[Columns]],
    schema: str,
    *order: str
) -> DataFrame:
    """Like ``map_partitions``, but each batch is all the rows of one ``key``, sorted by ``order``.

    The caller must keep the groups bounded. Unlike with ``applyInArrow``, tiny groups cost next to nothing.
    """

    def parts(batches: Batches) -> Iterator[tuple[object, pa.RecordBatch]]:
        for batch in batches:
            keys = batch[key].to_numpy(zero_copy_only=False)
            for start, end in pairwise(
                [*np.flatnonzero(run_start_mask(keys)), len(keys)]
            ):
                yield keys[start], batch.slice(start, end - start)

    def groups(batches: Batches) -> Iterator[pa.RecordBatch]:
        for _, group in groupby(parts(batches), lambda part: part[0]):
            yield pa.concat_batches([batch for _, batch in group])

    arranged = rows.repartition(key).sortWithinPartitions(key, *order)
    return map_partitions(arranged, lambda batches: function(groups(batches)), schema)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column end to end, and each value's bounds in them. Null is empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The inverse of ``flat_bytes``."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """A column of lists of the given lengths, filled from ``values`` in order."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_bounds(lengths), pa.int32()), values
    )
