"""Split Arrow data into smaller batches to limit task memory usage.

Spark sizes batches by row count. Derived data, such as Python strings or double-precision matrices,
is several times larger, and a reused worker retains its peak memory allocation.
"""

import math
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc

MAX_TEXT_BATCH_BYTES = 1 << 18
MAX_TABLE_BATCH_BYTES = 1 << 21

# Overhead added to each string's size, since even an empty string produces a result.
_BYTES_PER_RESULT = 128


def iter_text_batches(batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """Yield all strings in order, in zero-copy slices of at most ``MAX_TEXT_BATCH_BYTES``.

    A string that exceeds the limit is yielded intact in its own slice.
    """
    for batch in batches:
        start = slice_bytes = 0
        for index, length in enumerate(pc.binary_length(batch).to_pylist()):
            row_bytes = (length or 0) + _BYTES_PER_RESULT
            if slice_bytes and slice_bytes + row_bytes > MAX_TEXT_BATCH_BYTES:
                yield batch[start:index]
                start, slice_bytes = index, 0
            slice_bytes += row_bytes
        if slice_bytes:
            yield batch[start:]


def get_row_batch_slices(table: pa.Table) -> list[slice]:
    """Return consecutive slices covering the table, averaging at most ``MAX_TABLE_BATCH_BYTES`` each."""
    num_batches = max(1, math.ceil(table.nbytes / MAX_TABLE_BATCH_BYTES))
    batch_size = max(1, math.ceil(len(table) / num_batches))
    return [
        slice(start, start + batch_size) for start in range(0, len(table), batch_size)
    ]
