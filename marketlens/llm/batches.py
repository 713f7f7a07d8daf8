"""Arrow batches of rows with texts, cut to a size that tasks can work on at once."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 8 << 20


def slices(batches: Iterable[pa.RecordBatch], size: int = BATCH_BYTES,
           column: str = "text") -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in parts with about ``size`` bytes of ``column`` each."""
    for batch in batches:
        start = total = 0
        lengths = pc.fill_null(pc.binary_length(batch[column]), 0).to_pylist()
        for i, n_bytes in enumerate(lengths):
            total += n_bytes
            if total >= size:
                yield batch.slice(start, i + 1 - start)
                start, total = i + 1, 0
        if start < len(batch):
            yield batch.slice(start)
