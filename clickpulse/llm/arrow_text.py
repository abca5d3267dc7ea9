"""Text columns of Arrow batches as flat byte buffers."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Words are runs of digits, letters and non-ASCII characters; in UTF-8 every
# byte of a non-ASCII character is 0x80 or more.
_WORD_BYTES = bytes(range(0x30, 0x3A)) + bytes(range(0x61, 0x7B)) + bytes(range(0x80, 0x100))
LOWER_WORDS = bytes(
    c if c in _WORD_BYTES else c + 32 if 0x41 <= c <= 0x5A else 0x20 for c in range(256)
)


def flat_text(column: pa.Array) -> tuple[memoryview, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its rows; null is empty."""
    if column.null_count:
        column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    kind = np.int64 if wide else np.int32
    bounds = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1]
    return memoryview(data if data is not None else b""), bounds.astype(np.int64)


def small_batches(batches: Iterable[pa.RecordBatch], text: int, most_bytes: int) -> Iterator[pa.RecordBatch]:
    """Slices of the batches whose text column ``text`` holds at most ``most_bytes``, or one row."""
    for batch in batches:
        _, bounds = flat_text(batch.column(text))
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(bounds, bounds[start] + most_bytes, side="right")) - 1
            end = min(max(end, start + 1), batch.num_rows)
            yield batch.slice(start, end - start)
            start = end
