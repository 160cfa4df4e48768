"""Blocks of rows whose texts take bounded memory together."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_ROWS = 2000
BLOCK_BYTES = 8_000_000


def text_blocks(
    batches: Iterable[pa.RecordBatch], column: int, most_bytes: int = BLOCK_BYTES, most_rows: int = BLOCK_ROWS
) -> Iterator[pa.RecordBatch]:
    """Cut ``batches`` into blocks of up to ``most_rows`` rows with about ``most_bytes`` of text in ``column``.

    A longer text makes a block with the rows before it.
    """
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        ends, start = np.cumsum(size, dtype=np.int64), 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = min(int(np.searchsorted(ends, before + most_bytes)) + 1, start + most_rows, batch.num_rows)
            yield batch.slice(start, stop - start)
            start = stop
