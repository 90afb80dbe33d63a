"""Run NumPy code over Arrow batches of a bounded size."""

import sys
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# Sized so that the intermediate arrays for one slice of text fit in the CPU cache.
SLICE_BYTES = 2**18


def make_task(func: Callable, *args: object) -> Callable:
    """Bind leading arguments and pickle the package by value, so executors need not import it."""
    cloudpickle.register_pickle_by_value(sys.modules[__name__.partition(".")[0]])
    return partial(func, *args)


def make_group_task(func: Callable, *args: object) -> Callable[[pa.Table], pa.Table]:
    """Wrap ``make_task`` for ``applyInArrow``, which needs a plain function to read type hints."""
    bound_func = make_task(func, *args)

    def apply(group: pa.Table) -> pa.Table:
        return bound_func(group)

    return apply


def slices(values: pa.Array, budget: int = SLICE_BYTES) -> Iterator[slice]:
    """Slice a string or list array, exceeding ``budget`` bytes or items by less than one value."""
    is_list = pa.types.is_list(values.type)
    sizes = (
        (pc.list_value_length if is_list else pc.binary_length)(values)
        .fill_null(0)
        .to_numpy()
    )
    slice_ids = (np.cumsum(sizes) - sizes) // budget
    boundaries = [*np.flatnonzero(run_start_mask(slice_ids)), len(values)]
    return (slice(int(start), int(end)) for start, end in pairwise(boundaries))


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row where any key changes."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return is_start


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sum_by_run(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each run, returning 0 for an empty run."""
    return np.diff(sizes_to_offsets(values)[offsets])


def matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def lists_to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def with_computed_columns(
    df: DataFrame,
    source: str,
    compute: Callable[[pa.Array], Sequence[pa.Array | np.ndarray]],
    schema: str,
    budget: int = SLICE_BYTES,
    drop_source: bool = False,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to slices of the ``source`` column.

    Spark cannot prune the columns that a Python task returns, so set ``drop_source`` when the
    source column is no longer needed.
    """
    added_schema = StructType.fromDDL(schema)
    dropped_names = [*added_schema.names, source] if drop_source else added_schema.names
    names = [name.lower() for name in df.columns]
    kept = [i for i, name in enumerate(names) if name not in dropped_names]
    renamed_df = df.toDF(*(f"column_{i}" for i in range(len(names))))
    output_schema = StructType([*(renamed_df.schema[i] for i in kept), *added_schema])
    append_columns = make_task(
        _append_batch_columns,
        compute,
        names.index(source),
        kept,
        output_schema.names,
        budget,
    )
    original_names = (df.columns[i] for i in kept)
    return renamed_df.mapInArrow(append_columns, output_schema).toDF(
        *original_names, *added_schema.names
    )


def _append_batch_columns(
    compute: Callable,
    source: int,
    kept: list[int],
    names: list[str],
    budget: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slices(batch[source], budget):
            chunk = batch[row_slice]
            yield pa.record_batch(
                [*chunk.select(kept).columns, *compute(chunk[source])], names=names
            )
