"""Split Arrow batches by data size. Spark batches by row count, but text rows can vary in size by 1000x."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_BYTES = 4 << 20

Kernel = Callable[..., pa.Array]


def lengths(values: pa.Array) -> np.ndarray:
    """Return the byte length of each binary value or the element count of each list, with 0 for nulls."""
    is_list = pa.types.is_list(values.type) or pa.types.is_large_list(values.type)
    length_fn = pc.list_value_length if is_list else pc.binary_length
    return length_fn(values).fill_null(0).to_numpy().astype(np.int64)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive row slices with a total size of at most `limit`. An oversized row gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
            start + 1,
        )
        yield slice(start, end)
        start = end


def apply_kernel(
    make_kernel: Callable[[], Kernel],
    return_type: str,
    *inputs: Column,
    limit: int = SLICE_BYTES,
) -> Column:
    """Apply a kernel to `inputs` as an Arrow UDF and return a column of `return_type`.

    Each task calls `make_kernel` once. The kernel maps Arrow arrays to an Arrow array. Inputs are sliced so that the
    first contains at most `limit` bytes or list elements, unless a single row is larger.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = make_kernel()
        for batch in batches:
            arrays = batch.flatten()
            for row_slice in slice_by_size(lengths(arrays[0]), limit):
                yield kernel(*[array[row_slice] for array in arrays])

    return F.arrow_udf(process_batches, return_type)(
        F.struct(*[column.alias(f"input_{n}") for n, column in enumerate(inputs)])
    )


def struct_array(**fields: pa.Array) -> pa.StructArray:
    """Build a struct array from named field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
