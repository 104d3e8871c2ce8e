"""Cutting Arrow batches so that a worker's memory does not depend on the length of texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def by_bytes(batch: pa.RecordBatch, column: int, max_rows: int, max_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Slices of at most `max_rows` rows in which the texts of a column take about
    `max_bytes`, or one longer text at the end.  A null text has no bytes."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    ends, at = np.cumsum(sizes), 0
    while at < batch.num_rows:
        before = ends[at] - sizes[at]
        stop = min(at + max_rows, 1 + int(np.searchsorted(ends, before + max_bytes)))
        yield batch.slice(at, stop - at)
        at = min(stop, batch.num_rows)
