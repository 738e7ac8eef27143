"""Arrow batches cut so that a worker holds few texts as Python objects at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text that a worker holds as Python objects, with what it makes of them, at a time.
AT_A_TIME = 6_000_000


def bounded_parts(batches: Iterator[pa.RecordBatch], column: int, at_a_time: int = AT_A_TIME) -> Iterator[pa.RecordBatch]:
    """Runs of neighbouring rows whose texts in `column` hold about `at_a_time` bytes together."""
    for batch in batches:
        if batch.num_rows:
            sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
            starts = np.flatnonzero(np.diff(np.cumsum(sizes.astype(np.int64)) // at_a_time, prepend=-1))
            for start, length in zip(starts.tolist(), np.diff(starts, append=batch.num_rows).tolist(), strict=True):
                yield batch.slice(start, length)
